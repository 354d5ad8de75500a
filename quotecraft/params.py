"""Default parameters shared by the history, costing and summary jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

# The moment the reports are computed for.  Look-back windows count back from it.
AS_OF = datetime(2026, 12, 1, 0, 0, 0)
# History and sales windows, in years before AS_OF.
HISTORY_YEARS = 5
# Job order history window, in days before AS_OF (by due date).
JOB_ORDER_DAYS = 1500
# Costing window for bill-of-material explosions, in days before AS_OF.
BOM_COST_DAYS = 730
# Number of latest qualifying jobs per part that enter the cost trim.
RECENT_JOBS = 10
# Cost ranks (1-based, ascending by unit cost) that survive the outlier trim.
KEEP_RANKS = (2, 9)
# Number of latest sales lines shown in a part summary.
RECENT_SALES = 5
# Revision assumed when the RFQ gives none.
DEFAULT_REVISION = "05"
# Deepest bill-of-material level a walk may reach before it is treated as a cycle.
MAX_BOM_DEPTH = 100


def years_before(moment: datetime, years: int) -> datetime:
    """The same calendar moment ``years`` earlier (29 February falls back to the 28th)."""
    try:
        return moment.replace(year=moment.year - years)
    except ValueError:
        return moment.replace(year=moment.year - years, day=28)


def days_before(moment: datetime, days: int) -> datetime:
    return moment - timedelta(days=days)

"""Normalising ERP and RFQ codes.

ERP codes come from fixed-width fields: they may carry trailing spaces and
differ in case, and the ERP compares them ignoring both.  Normalising once at
load time makes every later join and grouping an exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code(c: Column | str) -> Column:
    """Trailing spaces trimmed, upper-cased (part, revision, job, order, status, flag codes)."""
    return F.upper(F.rtrim(F.col(c) if isinstance(c, str) else c))


def facility_code(c: Column | str) -> Column:
    """Facility names: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def optional_code(c: Column | str) -> Column:
    """Like :func:`code`, but a value that is empty after trimming becomes NULL (text typed by people)."""
    norm = code(c)
    return F.when(norm != F.lit(""), norm)

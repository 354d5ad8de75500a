"""Cost, price and quantity arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six actual-cost parts of a job, in report order.
COST_PARTS = ("labor", "material", "overhead", "setup", "subcontract", "other_cost")

# A quantity typed on an RFQ is a number when it is an optional minus sign,
# digits, and optionally a dot followed by digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def total_of(parts: tuple[str, ...] = COST_PARTS) -> Column:
    """Sum of decimal cost parts, added exactly; one NULL part makes the total NULL."""
    total = F.col(parts[0])
    for name in parts[1:]:
        total = total + F.col(name)
    return total


def unit_cost(total: Column, quantity: Column) -> Column:
    """Total over quantity as a double; NULL when the quantity is 0 or NULL."""
    return F.try_divide(total.cast("double"), quantity.cast("double"))


def sales_unit_price(total: Column, quantity: Column) -> Column:
    """Line value over quantity: 0 at zero quantity, NULL when either side is NULL."""
    return F.when(quantity == 0, F.lit(0.0)).otherwise(
        F.try_divide(total.cast("double"), quantity.cast("double")))


def round2(x: Column) -> Column:
    """Two decimals, halves rounded away from zero."""
    return F.round(x, 2)


def parse_quantity(text: Column) -> Column:
    """Decimal value of a typed quantity (trimmed), or NULL when it is not a plain number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("decimal(17,5)"))


def whole_quantity(text: Column) -> Column:
    """A typed quantity truncated toward zero; 0 when missing or not a plain number."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("decimal(38,6)"))
    return F.coalesce(value.try_cast("bigint"), F.lit(0).cast("bigint"))

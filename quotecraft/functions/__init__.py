"""Column expressions used inside the jobs; all are built-in Spark functions."""

from quotecraft.functions.codes import code, facility_code, optional_code
from quotecraft.functions.money import (
    COST_PARTS,
    parse_quantity,
    round2,
    sales_unit_price,
    total_of,
    unit_cost,
)
from quotecraft.functions.times import ts_literal

__all__ = [
    "COST_PARTS", "code", "facility_code", "optional_code", "parse_quantity", "round2",
    "sales_unit_price", "total_of", "unit_cost",
    "ts_literal",
]

"""Declared schemas of the ERP extracts and RFQ lines, and which columns hold codes."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(17, 5)
S = StringType()
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RFQ_LINES = _schema(("rfq_row", LongType()), ("quote_number", S), ("part_number", S),
                    ("revision", S), ("quantity", S))

ITEM_MASTER = _schema(
    ("part_number", S), ("revision", S), ("facility", S), ("description", S),
    ("base_price", MONEY), ("standard_cost", MONEY), ("on_hand", MONEY), ("on_order", MONEY),
    ("booked", MONEY), ("labor_cost", MONEY), ("material_cost", MONEY), ("overhead_cost", MONEY),
    ("purchased", S))

JOBS = _schema(
    ("job_number", S), ("part_number", S), ("revision", S), ("due_date", TS),
    ("quantity", MONEY), ("customer_number", S), ("status", S), ("release_date", TS))

JOB_COSTS = _schema(
    ("job_number", S), ("labor", MONEY), ("material", MONEY), ("overhead", MONEY),
    ("setup", MONEY), ("subcontract", MONEY), ("other_cost", MONEY))

SO_HEADERS = _schema(("so_number", S), ("customer_number", S), ("customer_name", S),
                     ("order_date", TS))

SO_LINES = _schema(("so_number", S), ("line_number", S), ("part_number", S), ("revision", S),
                   ("item_status", S), ("quantity", MONEY), ("price", MONEY))

SO_RELEASES = _schema(("so_number", S), ("line_number", S), ("release_number", S),
                      ("net_price", MONEY))

BOM_EDGES = _schema(("parent_part", S), ("parent_revision", S), ("component_part", S),
                    ("component_revision", S), ("quantity", MONEY))

RFQ_OUTCOMES = _schema(("outcome_id", LongType()), ("quote_number", S), ("part_number", S), ("customer_number", S),
                       ("quantity", MONEY), ("quoted_price", MONEY), ("outcome", S), ("decision_date", TS))

JOB_OPERATIONS = _schema(("job_number", S), ("operation_number", S), ("work_center", S), ("setup_hours", MONEY),
                         ("run_hours", MONEY))

ERP_SCHEMAS: dict[str, StructType] = {
    "item_master": ITEM_MASTER,
    "jobs": JOBS,
    "job_costs": JOB_COSTS,
    "so_headers": SO_HEADERS,
    "so_lines": SO_LINES,
    "so_releases": SO_RELEASES,
    "bom_edges": BOM_EDGES,
}

ALL_SCHEMAS: dict[str, StructType] = {"rfq_lines": RFQ_LINES, "rfq_outcomes": RFQ_OUTCOMES,
                                      "job_operations": JOB_OPERATIONS, **ERP_SCHEMAS}

# Code columns: trailing spaces trimmed and upper-cased at load.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "rfq_lines": ("part_number", "revision"),
    "rfq_outcomes": ("quote_number", "part_number", "customer_number", "outcome"),
    "job_operations": ("job_number", "operation_number", "work_center"),
    "item_master": ("part_number", "revision", "purchased"),
    "jobs": ("job_number", "part_number", "revision", "customer_number", "status"),
    "job_costs": ("job_number",),
    "so_headers": ("so_number", "customer_number"),
    "so_lines": ("so_number", "line_number", "part_number", "revision", "item_status"),
    "so_releases": ("so_number", "line_number", "release_number"),
    "bom_edges": ("parent_part", "parent_revision", "component_part", "component_revision"),
}

# Facility columns: trimmed and lower-cased at load.
FACILITY_COLUMNS: dict[str, tuple[str, ...]] = {"item_master": ("facility",)}

# Business keys of the ERP extracts (after normalising).
KEYS: dict[str, tuple[str, ...]] = {
    "item_master": ("part_number", "revision", "facility"),
    "jobs": ("job_number",),
    "job_costs": ("job_number",),
    "so_headers": ("so_number",),
    "so_lines": ("so_number", "line_number"),
    "so_releases": ("so_number", "line_number", "release_number"),
}

"""Reading ERP extracts and RFQ lines, and writing reports."""

from quotecraft.sources.erp import ErpTables, conform, read_jdbc_table, read_table
from quotecraft.sources.rfq import read_rfq, rfq_lines_checked
from quotecraft.sources.sinks import (
    write_csv,
    write_report,
    write_summary_json,
    write_summary_text,
)

__all__ = [
    "ErpTables", "conform", "read_jdbc_table", "read_table", "read_rfq", "rfq_lines_checked",
    "write_csv", "write_report", "write_summary_json", "write_summary_text",
]

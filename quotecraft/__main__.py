"""Run one job from the command line and save its result.

    python -m quotecraft part_summary --base /data/erp --out /data/reports/summary
    python -m quotecraft single_part_summary --base /data/erp --out /tmp/p --param part=0012-00001

The result is written as Parquet to ``<out>/result``; jobs that also write
their own formats put those in ``<out>/files``.  ``--param name=value`` passes keyword
parameters; ``--as-of`` sets the report moment.  ``--rfq-csv`` takes the RFQ lines from a CSV
file with a header, and ``--rfq-column`` names its part-number column.
"""

from __future__ import annotations

import argparse
import inspect

from quotecraft.functions.times import as_datetime
from quotecraft.plans import (
    approx,
    bom,
    checks,
    history,
    prediction,
    refresh,
    reports,
    rfq,
    screening,
    summaries,
    trends,
    worksheet,
)
from quotecraft.session import build_session
from quotecraft.sources.erp import ErpTables
from quotecraft.sources.rfq import read_rfq

MODULES = (rfq, checks, history, summaries, reports, bom, approx, prediction, refresh, trends, screening, worksheet)


_PARAMETER_TYPES = {"int": int, "float": float, "datetime": as_datetime, "bool": lambda text: text.strip().lower() in ("1", "true", "yes")}


def jobs() -> dict[str, object]:
    """Every public job: functions of the plan modules whose first parameters are (spark, base)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="quotecraft", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--base", required=True, help="folder holding <table>.parquet extracts")
    parser.add_argument("--out", required=True, help="folder for the result")
    parser.add_argument("--as-of", help="report moment, e.g. 2026-12-01T00:00:00")
    parser.add_argument("--rfq-csv", help="CSV file to take the RFQ lines from")
    parser.add_argument("--rfq-column", default="part_number", help="its part-number column")
    parser.add_argument("--param", action="append", default=[], help="extra name=value")
    args = parser.parse_args(argv)

    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = dict(p.split("=", 1) for p in args.param)
    if args.as_of and "as_of" in accepted:
        kwargs["as_of"] = as_datetime(args.as_of)
    for name, value in list(kwargs.items()):
        kind = str(accepted[name].annotation).split(" |")[0] if name in accepted else "str"
        if isinstance(value, str) and kind in _PARAMETER_TYPES:
            kwargs[name] = _PARAMETER_TYPES[kind](value)
    if "out" in accepted:
        kwargs.setdefault("out", f"{args.out.rstrip('/')}/files")
    spark = build_session(f"quotecraft {args.job}")
    base = args.base
    if args.rfq_csv:
        base = ErpTables(spark, base, overrides={
            "rfq_lines": read_rfq(spark, args.rfq_csv, "csv", args.rfq_column)})
    fn(spark, base, **kwargs).write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/result")


if __name__ == "__main__":
    main()

"""Part summaries: builds, costs, recent sales, yearly revenue, quote value and risk.

Each input is first reduced to one row per part (partial aggregates and
rank-limited windows, so a hot part never lands whole in one task), and only
then are the per-part rows joined to the key set.  Joining raw jobs to raw
sales would multiply rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.functions.money import round2, whole_quantity
from quotecraft.functions.tiers import risk_by_avg_annual, risk_by_potential
from quotecraft.params import AS_OF, DEFAULT_REVISION, HISTORY_YEARS, RECENT_SALES

SUMMARY_COLUMNS = ("part_number", "current_revision", "total_builds", "builds_by_revision",
                   "recent_sales_orders", "annual_revenue", "avg_annual_revenue", "rfq_qty",
                   "recent_so_qty", "recent_so_date", "recent_unit_price", "avg_cost",
                   "standard_cost", "potential_revenue", "estimated_margin",
                   "risk_by_potential", "risk_by_avg_annual", "sales_line_count")

SALE_FIELDS = ("order_date", "qty", "so_number", "unit_price")


def _empty_map(key_type: str, value_type: str) -> Column:
    return F.create_map().cast(f"map<{key_type},{value_type}>")


def first_lines(rfq: DataFrame, by: tuple[str, ...] = ("part_number",)) -> DataFrame:
    """Quoted revision and quantity of each part from its first RFQ line(s).

    current_revision is the revision of the lowest-``rfq_row`` line that has
    one ('05' when none does); rfq_qty comes from the lowest-``rfq_row`` line
    only, truncated toward zero, 0 when missing or not a number.  Quantities
    of repeated lines are never summed.
    """
    first_rev = F.min(F.when(F.col("revision").isNotNull(), F.struct("rfq_row", "revision")))
    first_row = F.min(F.struct("rfq_row", "quantity"))
    return (rfq.where(F.col("part_number").isNotNull()).groupBy(*by)
            .agg(first_rev.alias("fr"), first_row.alias("f"))
            .select(*by,
                    F.coalesce(F.col("fr.revision"), F.lit(DEFAULT_REVISION)).alias("current_revision"),
                    whole_quantity(F.col("f.quantity")).alias("rfq_qty")))


def part_builds(jobs: DataFrame) -> DataFrame:
    """Per part: number of history jobs, and a map of revision to job count (NULL revisions only in the total)."""
    per_rev = jobs.groupBy("part_number", "revision").agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col("revision").isNotNull(), F.struct("revision", "n"))
    return per_rev.groupBy("part_number").agg(
        F.sum("n").alias("total_builds"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("builds_by_revision"))


def recent_sales(sales: DataFrame, n: int = RECENT_SALES) -> DataFrame:
    """Per part: the ``n`` latest sales lines and the latest priced sale among them.

    Lines are ordered by order date, order number and line number, all
    descending.  Each element carries the quantity truncated toward zero and
    the line value over that quantity, rounded to cents (0 unless the
    quantity is positive).  The rank limit runs on both sides of the shuffle.
    """
    order = Window.partitionBy("part_number").orderBy(
        F.col("order_date").desc(), F.col("so_number").desc(), F.col("line_number").desc())
    qty = F.coalesce(F.col("ordered_qty").try_cast("bigint"), F.lit(0).cast("bigint"))
    top = (sales.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
           .select("part_number", "rank", F.col("order_date").cast("date").alias("order_date"),
                   qty.alias("qty"), "so_number", "total_value"))
    # Divided as decimals: a double may fall just short of half a cent.
    price = F.coalesce("total_value", F.lit(0)).cast("decimal(17,5)") / F.col("qty").cast("decimal(20,0)")
    top = top.withColumn("unit_price", F.when(F.col("qty") > 0, round2(price).cast("double")).otherwise(0.0))
    collected = top.groupBy("part_number").agg(F.sort_array(F.collect_list(
        F.struct("rank", *SALE_FIELDS, F.coalesce(F.col("total_value").cast("double"),
                                                  F.lit(0.0)).alias("total_value")))).alias("s"))
    priced = F.try_element_at(F.filter(F.col("s"), lambda e: e["unit_price"] > 0), F.lit(1))
    return collected.select(
        "part_number",
        F.transform(F.col("s"), lambda e: F.struct(*[e[f].alias(f) for f in SALE_FIELDS]))
        .alias("recent_sales_orders"),
        priced.alias("p"),
    ).select("part_number", "recent_sales_orders",
             F.coalesce(F.col("p.qty"), F.lit(0).cast("bigint")).alias("recent_so_qty"),
             F.col("p.order_date").alias("recent_so_date"),
             F.coalesce(F.col("p.unit_price"), F.lit(0.0)).alias("recent_unit_price"),
             F.coalesce(F.col("p.total_value"), F.lit(0.0)).alias("recent_total_value"))


def sales_totals(sales: DataFrame, as_of: datetime = AS_OF,
                 years: int = HISTORY_YEARS) -> DataFrame:
    """Per part, in one aggregate pass: the sales line count and a map of year to line value.

    The map covers the years from ``as_of - years`` to ``as_of``; lines in
    later years count as lines but add no revenue.
    """
    last, first = as_of.year, as_of.year - years
    year = F.year("order_date")
    per_year = sales.groupBy("part_number", year.alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_value").cast("double").alias("revenue"))
    entry = F.when(F.col("year").between(first, last),
                   F.struct("year", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    return per_year.groupBy("part_number").agg(
        F.sum("n").alias("sales_line_count"),
        F.map_from_entries(F.collect_list(entry)).alias("by_year"))


def zero_filled_years(by_year: Column, as_of: datetime = AS_OF,
                      years: int = HISTORY_YEARS) -> Column:
    """A map over every year from ``as_of - years`` to ``as_of``, 0 where a year had no sales."""
    span = F.sequence(F.lit(as_of.year - years), F.lit(as_of.year))
    return F.map_from_arrays(span, F.transform(
        span, lambda y: F.coalesce(F.try_element_at(by_year, y), F.lit(0.0))))


def cost_figures(costs: DataFrame) -> DataFrame:
    """Per part: mean of the non-NULL trimmed averages of its item rows, and a standard cost.

    The standard cost is that of the lowest (revision, facility) with one.
    """
    std = F.min(F.when(F.col("standard_cost").isNotNull(),
                       F.struct("revision", "facility", "standard_cost")))
    return costs.groupBy("part_number").agg(
        F.avg("average_cost").alias("avg_cost"), std.alias("std")
    ).select("part_number", "avg_cost", F.col("std.standard_cost").cast("double").alias("standard_cost"))


def _with_defaults(df: DataFrame, as_of: datetime, years: int) -> DataFrame:
    """Fill the per-part defaults for parts with no data, in one projection."""
    zero = F.lit(0).cast("bigint")
    sales_type = ("array<struct<order_date:date,qty:bigint,so_number:string,"
                  "unit_price:double>>")
    defaults = {
        "current_revision": F.lit(DEFAULT_REVISION),
        "rfq_qty": zero,
        "total_builds": zero,
        "builds_by_revision": _empty_map("string", "bigint"),
        "recent_sales_orders": F.array().cast(sales_type),
        "recent_so_qty": zero,
        "recent_unit_price": F.lit(0.0),
        "recent_total_value": F.lit(0.0),
        "sales_line_count": zero,
        "avg_cost": F.lit(0.0),
        "standard_cost": F.lit(0.0),
    }
    cols = [F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c)
            for c in df.columns if c != "by_year"]
    cols.append(zero_filled_years(F.col("by_year"), as_of, years).alias("annual_revenue"))
    return df.select(cols)


def assemble(keys: DataFrame, firsts: DataFrame, jobs: DataFrame, sales: DataFrame,
             costs: DataFrame, as_of: datetime = AS_OF, years: int = HISTORY_YEARS,
             n_recent: int = RECENT_SALES, key_columns: tuple[str, ...] = ("part_number",)
             ) -> DataFrame:
    """Unrounded per-key facts: every summary input joined to the key set, with defaults.

    ``keys`` holds ``key_columns`` (part_number, optionally with a quote);
    ``firsts`` holds the quoted revision and quantity per key.  The other
    inputs are per part and are joined on part_number alone.
    """
    joined = (keys.join(firsts, on=list(key_columns), how="left")
              .join(part_builds(jobs), on="part_number", how="left")
              .join(recent_sales(sales, n_recent), on="part_number", how="left")
              .join(sales_totals(sales, as_of, years), on="part_number", how="left")
              .join(cost_figures(costs), on="part_number", how="left"))
    facts = _with_defaults(joined, as_of, years)
    total = F.aggregate(F.map_values("annual_revenue"), F.lit(0.0), lambda acc, x: acc + x)
    price = F.col("recent_unit_price")
    return facts.select(
        "*", (total / F.lit(float(years + 1))).alias("avg_annual_revenue"),
        (F.col("rfq_qty").cast("double") * price).alias("potential_revenue"),
        F.when(price > 0, 1 - F.col("avg_cost") / price).otherwise(F.lit(0.0))
        .alias("estimated_margin"))


def finish_summary(facts: DataFrame, key_columns: tuple[str, ...] = ("part_number",)) -> DataFrame:
    """Decide tiers on unrounded values, then round top-level doubles to cents."""
    extra = [c for c in key_columns if c != "part_number"]
    return facts.select(
        *extra, "part_number", "current_revision", "total_builds", "builds_by_revision",
        "recent_sales_orders", "annual_revenue", round2(F.col("avg_annual_revenue")).alias("avg_annual_revenue"),
        "rfq_qty", "recent_so_qty", "recent_so_date", round2(F.col("recent_unit_price")).alias("recent_unit_price"),
        round2(F.col("avg_cost")).alias("avg_cost"), round2(F.col("standard_cost")).alias("standard_cost"),
        round2(F.col("potential_revenue")).alias("potential_revenue"),
        round2(F.col("estimated_margin")).alias("estimated_margin"),
        risk_by_potential(F.col("potential_revenue")).alias("risk_by_potential"),
        risk_by_avg_annual(F.col("avg_annual_revenue")).alias("risk_by_avg_annual"),
        "sales_line_count")


def summary_text(summary: DataFrame, years: int = HISTORY_YEARS,
                 n_recent: int = RECENT_SALES) -> DataFrame:
    """A short plain-text block per part: builds, average cost and recent sales orders."""
    tab = "\t"

    def sale_line(e: Column) -> Column:
        return F.concat(
            F.coalesce(F.date_format(e["order_date"], "yyyy-MM-dd"), F.lit("N/A")), F.lit(tab),
            e["qty"].cast("string"), F.lit(tab * 2),
            F.coalesce(e["so_number"], F.lit("N/A")), F.lit(tab * 3),
            F.format_string("%.2f", e["unit_price"]), F.lit("\n"))

    text = F.concat(
        F.lit("Part # "), F.col("part_number"), F.lit("\n"),
        F.lit("Built "), F.col("total_builds").cast("string"),
        F.lit(f" times in the past {years} years for an avg cost of $"),
        F.format_string("%.2f", F.col("avg_cost")), F.lit("\n"),
        F.lit(f"The previous {n_recent} sales orders (out of "),
        F.col("sales_line_count").cast("string"), F.lit(" total) were:\n"),
        F.lit(f"OrderDate{tab}OrderedQty{tab}SalesOrderNumber{tab}UnitPrice\n"),
        F.array_join(F.transform(F.col("recent_sales_orders"), sale_line), ""))
    return summary.select("part_number", text.alias("summary_text"))


def latest_unit_costs(manufacturing: DataFrame) -> DataFrame:
    """Per part, the unit cost of its latest history job that has one (ties: highest job number)."""
    latest = F.max(F.when(F.col("unit_cost").isNotNull(),
                          F.struct("release_date", "job_number", "unit_cost")))
    return (manufacturing.groupBy("part_number").agg(latest.alias("l"))
            .select("part_number", F.col("l.unit_cost").alias("recent_unit_cost")))


def cost_at_revision(costs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per part, the mean trimmed average of its item rows at the quoted revision."""
    at_rev = costs.join(firsts.select("part_number", F.col("current_revision").alias("revision")),
                        on=["part_number", "revision"], how="inner")
    return at_rev.groupBy("part_number").agg(
        F.avg("average_cost").alias("avg_cost_current_revision"))


def extended_fields(facts: DataFrame, manufacturing: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost at the quoted revision, latest unit cost, latest sale value and the two margins."""
    firsts = facts.select("part_number", "current_revision")
    joined = (facts.join(cost_at_revision(costs, firsts), on="part_number", how="left")
              .join(latest_unit_costs(manufacturing), on="part_number", how="left"))
    unit = F.col("recent_unit_cost")
    return joined.select(
        "part_number",
        round2(F.col("avg_cost_current_revision")).alias("avg_cost_current_revision"),
        round2(unit).alias("recent_unit_cost"),
        round2(F.col("recent_total_value")).alias("recent_total_value"),
        round2(F.col("recent_unit_price") - unit).alias("unit_margin"),
        round2(F.col("potential_revenue") - unit * F.col("rfq_qty").cast("double")).alias("total_margin"))


def summary_json(summary: DataFrame) -> DataFrame:
    """Each summary row rendered as one JSON object, NULL fields written out explicitly."""
    fields = [c for c in summary.columns]
    return summary.select(
        "part_number",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("summary_json"))

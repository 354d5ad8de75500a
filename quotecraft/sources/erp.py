"""ERP extracts: read with a declared schema, then conform the codes.

Tables are read from Parquet (one file or folder per table) or from a SQL
database over JDBC.  Either way the result has exactly the declared columns
and types; a source that lacks a declared column is an error rather than a
silent column of NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecraft.functions.codes import code, facility_code, optional_code
from quotecraft.schemas import ALL_SCHEMAS, CODE_COLUMNS, FACILITY_COLUMNS


class MissingColumnError(ValueError):
    """A source lacks a column the declared schema needs."""


def _check_columns(available: list[str], schema: StructType, source: str) -> None:
    present = {c.lower() for c in available}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"{source} lacks column(s) {missing}; available columns: {sorted(available)}")


def _select_declared(df: DataFrame, schema: StructType) -> DataFrame:
    lookup = {c.lower(): c for c in df.columns}
    return df.select([F.col(lookup[f.name.lower()]).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: StructType | str,
               fmt: str = "parquet") -> DataFrame:
    """Read one extract with a declared schema (a schema or a known table name)."""
    if isinstance(schema, str):
        schema = ALL_SCHEMAS[schema]
    df = spark.read.format(fmt).load(path)
    _check_columns(df.columns, schema, path)
    return _select_declared(df, schema)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: StructType | str,
                    properties: dict[str, str] | None = None,
                    predicates: list[str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read one extract from a SQL database.

    Large tables should be split, either by ``predicates`` (one partition per
    predicate, e.g. one per range of job numbers) or by a numeric
    ``partition_column`` with bounds, so that executors read in parallel.
    """
    if isinstance(schema, str):
        schema = ALL_SCHEMAS[schema]
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    _check_columns(df.columns, schema, f"{url} {table}")
    return _select_declared(df, schema)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Normalise the code columns of one table; other columns pass unchanged."""
    codes = set(CODE_COLUMNS.get(table, ()))
    facilities = set(FACILITY_COLUMNS.get(table, ()))
    normalise = optional_code if table == "rfq_lines" else code
    cols = []
    for name in df.columns:
        if name in codes:
            cols.append(normalise(name).alias(name))
        elif name in facilities:
            cols.append(facility_code(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(cols)


@dataclass
class ErpTables:
    """The conformed inputs of one run, read lazily from a folder of extracts.

    ``path_template`` maps a table name to its location; the default expects
    ``<base>/<table>.parquet``.  ``overrides`` replaces individual tables with
    ready DataFrames (already read with the declared schema), e.g. from JDBC.
    """

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    path_template: str = "{base}/{name}.parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _loaded: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def path(self, name: str) -> str:
        return self.path_template.format(base=self.base.rstrip("/"), name=name)

    def raw(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.path(name), name, self.fmt)

    def table(self, name: str) -> DataFrame:
        """The conformed table, built once per run so every use shares one plan."""
        if name not in self._loaded:
            self._loaded[name] = conform(self.raw(name), name)
        return self._loaded[name]

    @property
    def rfq(self) -> DataFrame:
        return self.table("rfq_lines")

    @property
    def items(self) -> DataFrame:
        return self.table("item_master")

    @property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @property
    def job_costs(self) -> DataFrame:
        return self.table("job_costs")

    @property
    def headers(self) -> DataFrame:
        return self.table("so_headers")

    @property
    def lines(self) -> DataFrame:
        return self.table("so_lines")

    @property
    def releases(self) -> DataFrame:
        return self.table("so_releases")

    @property
    def bom(self) -> DataFrame:
        return self.table("bom_edges")

    @property
    def outcomes(self) -> DataFrame:
        return self.table("rfq_outcomes")

    @property
    def operations(self) -> DataFrame:
        return self.table("job_operations")

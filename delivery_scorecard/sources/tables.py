"""Typed readers for the operational tables, the business calendar and the rule tables.

Each table is read lazily and cast to its declared schema at the source, so Catalyst still
prunes columns and pushes filters into the parquet scan (a no-op cast is removed by the
optimizer).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from .. import schemas
from ..rules import CALENDAR_CUTOFF

# A number as a sheet export writes it: decimal point, optional sign and exponent, or an infinity.
SHEET_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?[Ii]nf(inity)?\s*$"


class SheetError(ValueError):
    """A sheet holds a cell that does not fit its column."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns of `schema` from `df`, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.<fmt>` (a file or a folder of part files)."""
    schema = schema or schemas.ALL_TABLES[name]
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    return conform(spark.read.format(fmt).load(path), schema)


class Tables:
    """The scorecard's input tables under one folder, read on first use.

    Any table can be replaced by an existing DataFrame through `overrides`, which is how a
    caller feeds JDBC reads, snapshots or streams into the same plans.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} has no source")
            self._frames[name] = read_table(self.spark, self.folder, name, fmt=self.fmt)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> Tables:
        """A copy of this set with some tables replaced."""
        out = Tables(self.spark, self.folder, {**self._frames, **frames}, self.fmt)
        return out

    purchase_order = property(lambda self: self["purchase_order"])
    po_line = property(lambda self: self["po_line"])
    delivery = property(lambda self: self["delivery"])
    delivery_line = property(lambda self: self["delivery_line"])
    stock_adjustment = property(lambda self: self["stock_adjustment"])
    qc_sample = property(lambda self: self["qc_sample"])
    business_calendar = property(lambda self: self["business_calendar"])
    ot_scores = property(lambda self: self["ot_scores"])
    if_scores = property(lambda self: self["if_scores"])
    uk_ot_scores = property(lambda self: self["uk_ot_scores"])
    uk_if_scores = property(lambda self: self["uk_if_scores"])
    supplier_master = property(lambda self: self["supplier_master"])


def scan_calendar(calendar: DataFrame, since: str = CALENDAR_CUTOFF) -> DataFrame:
    """Days of the business calendar from `since` on (plain text comparison), with their week."""
    return calendar.where(F.col("date_key") >= F.lit(since)).select("date_key", "business_week")


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, schema: StructType | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table or a query from a database over JDBC.

    With `partition_column` the read is split into `num_partitions` parallel range slices of a
    numeric, date or timestamp column; a query (text starting with SELECT or WITH) is wrapped as a
    derived table so it can be sliced too.
    """
    text = table_or_query.strip()
    source = f"({text}) AS src" if text.lower().startswith(("select", "with")) else text
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    return conform(df, schema) if schema is not None else df


def read_score_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Load a rule table kept as a sheet export (CSV with a header) or any Spark format.

    Every cell of a sheet is text. Columns are found by name, extra ones are ignored, and an empty
    cell is NULL. A cell that is no number, or a label that is not whole (1.5), raises SheetError:
    a rule table with a silently changed label would score every line of that bin wrongly.
    """
    if fmt != "csv":
        return conform(spark.read.format(fmt).load(path), schema)
    sheet = spark.read.option("header", True).csv(path)
    cells = sheet.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in schema.fields])
    faults = []
    for f in schema.fields:
        number = F.when(F.col(f.name).rlike(SHEET_NUMBER), F.col(f.name).try_cast("double"))
        fits = number.isNotNull()
        if isinstance(f.dataType, IntegralType):
            fits &= F.coalesce(number == number.try_cast(f.dataType), F.lit(False))
        faults.append(F.when(F.col(f.name).isNotNull() & ~fits, F.concat(F.lit(f"{f.name} = "), f.name)))
    found = cells.select(F.explode(F.array_compact(F.array(*faults))).alias("cell")).limit(10).collect()
    if found:
        raise SheetError(f"{path}: {', '.join(sorted(r['cell'] for r in found))}")
    return cells.select(*[F.col(f.name).cast("double").cast(f.dataType).alias(f.name) for f in schema.fields])


def job_over_tables(fn: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a function of the input tables into a job of (spark, folder of the tables)."""
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Tables(spark, folder))
    run.__name__ = run.__qualname__ = f"{fn.__name__}_job"
    run.__doc__ = f"{(fn.__doc__ or '').strip()} Reads the tables under `folder`."
    return run

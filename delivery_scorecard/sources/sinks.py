"""Sinks: tab-separated run copies, analyst reports and fully replaced tables.

All writes are distributed: every task writes its own part file, nothing is gathered on the
driver or funnelled through one task. Paths are any Hadoop URI (file://, hdfs://, s3a://).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Option under which a deployment names the lake folder that jobs publish into; without it the
# session's warehouse folder is used.
LAKE_ROOT_OPTION = "spark.delivery_scorecard.lake"

BOM = "\ufeff"

# File that marks a completely written table; readers skip names that begin with an underscore.
COMPLETE_MARK = "_complete"

# Rows per part file of the analyst report, the row limit of common spreadsheet tools.
REPORT_ROWS_PER_FILE = 1_000_000


def lake_root(spark: SparkSession) -> str:
    """Folder the jobs publish into: the lake option if set, else the warehouse folder.

    On a cluster all executors must share it; a mounted network folder has a plain file path.
    """
    root = spark.conf.get(LAKE_ROOT_OPTION, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (spark.checkpoint.dir).

    Streaming progress and lineage cuts go below it. Where the session names none, the
    `_checkpoints` folder of the lake is set as the session's checkpoint folder, so lineage
    cuts land in the same shared storage as the published tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{lake_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at a Hadoop URI."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist); one listing call."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` names a single file (not a folder) at a Hadoop URI."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark the table at `path` as completely written, whatever the storage's own success files do."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{COMPLETE_MARK}")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether `mark_complete` was called for the table at `path`."""
    return path_exists(spark, f"{path.rstrip('/')}/{COMPLETE_MARK}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write `df` as a parquet table, replacing earlier contents by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _times_as_text(df: DataFrame) -> DataFrame:
    """Timestamps as yyyy-MM-dd HH:mm:ss, with the fraction of a second where there is one."""
    return df.withColumns({c: F.col(c).cast("string") for c, kind in df.dtypes if kind.startswith("timestamp")})


def write_tsv(df: DataFrame, path: str) -> str:
    """Tab-separated export: header, UTF-8 with a byte-order mark, NULL as \\N, no index.

    Each part file starts with the header; the byte-order mark is the first character of the
    first column name. Quotes inside values are doubled, blanks are kept, empty text is quoted,
    which tells it from NULL, and timestamps keep their microseconds. Rows end in a line feed.
    """
    first, *rest = df.columns
    out = _times_as_text(df).select(F.col(first).alias(BOM + first), *rest)
    (out.write.mode("overwrite")
     .option("sep", "\t").option("header", True).option("nullValue", "\\N")
     .option("emptyValue", '""').option("quote", '"').option("escape", '"').option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .option("extension", "txt")
     .csv(path))
    return path


def write_report(df: DataFrame, path: str, rows_per_file: int = REPORT_ROWS_PER_FILE,
                 one_per: str | None = None) -> str:
    """Comma-separated report with a header, split into spreadsheet-sized part files.

    With `one_per` every value of that column gets a report, a folder `<column>=<value>`, of its own.
    """
    writer = (_times_as_text(df).write.mode("overwrite").option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("maxRecordsPerFile", rows_per_file))
    (writer.partitionBy(one_per) if one_per else writer).csv(path)
    return path


def run_stamp(run_ts: datetime) -> tuple[int, str]:
    """Epoch seconds and yyyyMMdd (UTC) of a run instant; naive instants are taken as UTC."""
    ts = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=timezone.utc)
    ts = ts.astimezone(timezone.utc)
    return int(ts.timestamp()), ts.strftime("%Y%m%d")


def run_copy_path(root: str, table: str, market: str, run_ts: datetime) -> str:
    """Folder of a run copy: <root>/<table>/scorecard_<market>_<yyyyMMdd>_<epoch>."""
    epoch, day = run_stamp(run_ts)
    return f"{root.rstrip('/')}/{table}/scorecard_{market}_{day}_{epoch}"


def publish_run(df: DataFrame, root: str, table: str, market: str, run_ts: datetime) -> str:
    """Write the dated tab-separated run copy of `df` under the table's folder and mark it complete."""
    path = write_tsv(df, run_copy_path(root, table, market, run_ts))
    mark_complete(df.sparkSession, path)
    return path


def refresh_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Replace all rows of a table (a parquet folder) with `df`."""
    return write_table(df, target, partition_by, mode="overwrite")


def refresh_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace all rows of a database table: truncate, then load, keeping the table's DDL."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", True)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

"""One warehouse table with the scorecards of both markets, each refreshed on its own schedule.

Every refresh writes the market's rows into a new run folder and then marks it complete. Readers
take each market's newest complete run, so a refresh takes effect at once and as a whole, a stopped
one changes nothing, and the other market's files are never touched. Earlier runs stay until the
lake's lifecycle rules remove them.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..functions import distribution_centre, repair_supplier_name
from ..operators.cleaning import tag_country
from ..rules import DE, UK
from ..schemas import MARKETS_SCORECARD
from ..sources.sinks import is_complete, lake_root, list_folders, mark_complete, write_table
from ..sources.tables import Tables
from .de import de_scorecard
from .publishing import stamp_updated_at
from .uk import uk_scorecard


def _uk_rows(tables: Tables) -> DataFrame:
    scored = uk_scorecard(tables).withColumnsRenamed({
        "original_expected_qty": "total_ordered_units", "received_qty": "total_received_units",
        "rejected_qty": "rejected_units", "received_perc": "delivered_perc"})
    return (tag_country(scored, UK.country).withColumn("dc", distribution_centre("po_number"))
            .withColumn("supplier", repair_supplier_name("supplier")))


#: How each market's rows are made; all have the columns of the shared table but updated_at.
SCORECARDS = {DE.country: de_scorecard, UK.country: _uk_rows}


def _complete_runs(spark: SparkSession, target: str, country: str) -> dict[int, str]:
    folder = f"{target.rstrip('/')}/country={country}"
    runs = {int(name.removeprefix("run=")): f"{folder}/{name}" for name in list_folders(spark, folder) if name.startswith("run=")}
    return {number: path for number, path in runs.items() if is_complete(spark, path)}


def refresh_market(tables: Tables, target: str, country: str, run_ts: datetime) -> DataFrame:
    """Replace all rows of one market in the shared table at `target`; returns the table's rows.

    `updated_at` is the run time in whole epoch seconds. A market scored to no rows at all ends up
    with none.
    """
    spark = tables.spark
    path = f"{target.rstrip('/')}/country={country}/run={max(_complete_runs(spark, target, country), default=0) + 1}"
    rows = stamp_updated_at(SCORECARDS[country](tables), run_ts).select(*MARKETS_SCORECARD.fieldNames())
    write_table(rows, path)
    mark_complete(spark, path)
    return read_markets_scorecard(spark, target)


def read_markets_scorecard(spark: SparkSession, target: str) -> DataFrame:
    """The shared table: the rows of each market's newest complete refresh."""
    runs = [_complete_runs(spark, target, country) for country in SCORECARDS]
    rows = [spark.read.schema(MARKETS_SCORECARD).parquet(found[max(found)]) for found in runs if found]
    return reduce(DataFrame.unionByName, rows or [spark.createDataFrame([], MARKETS_SCORECARD)])


def markets_scorecard_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both markets in the lake's shared table, one after the other."""
    tables, target = Tables(spark, folder), f"{lake_root(spark)}/markets_scorecard"
    for country in SCORECARDS:
        published = refresh_market(tables, target, country, datetime.now(timezone.utc))
    return published

"""Jobs over the business calendar and the score rule tables, and the import of rule sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.binning import interval_rows, ot_scores_long, rule_problems, validated_bins
from ..rules import CALENDAR_CUTOFF
from ..schemas import RULE_TABLES
from ..sources.tables import Tables, read_score_table, scan_calendar


def calendar_weeks(tables: Tables, since: str = CALENDAR_CUTOFF) -> DataFrame:
    """Days of the business calendar from the reporting cutoff on, with their week label."""
    return scan_calendar(tables.business_calendar, since)


def ot_rules_long(tables: Tables) -> DataFrame:
    """One row per time bin and category with the score and the interval the bin covers."""
    ot = tables.ot_scores
    validated_bins(ot, "ot_scores", "ot_bin", "time_dev")
    edges = interval_rows(ot.select("ot_bin", "time_dev"), "time_dev").select(
        "ot_bin", "lower_edge", "upper_edge")
    return (ot_scores_long(ot).join(F.broadcast(edges), "ot_bin", "inner")
            .select("ot_bin", "category_abbr", "ot_score", "lower_edge", "upper_edge"))


def if_rules_bins(tables: Tables) -> DataFrame:
    """One row per fill bin with its score and the fill-ratio interval it covers."""
    fill = tables.if_scores
    validated_bins(fill, "if_scores", "if_bin", "delivered_perc")
    return interval_rows(fill, "delivered_perc").select("if_bin", "if_score", "lower_edge", "upper_edge")


def rule_table_validation(tables: Tables) -> DataFrame:
    """Every problem of both rule tables, one row each; no rows means both are valid."""
    return rule_problems(tables.ot_scores, tables.if_scores)


def import_rule_sheets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The rule tables of both markets from their sheet exports `<folder>/<table>.csv`, typed.

    A cell that is no number, a label that is not whole, and NULL or repeated edges or labels stop
    the import. `Tables(...).with_tables(**import_rule_sheets(...))` scores by the imported rules.
    """
    sheets = {name: read_score_table(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
              for name, schema in RULE_TABLES.items()}
    for name, sheet in sheets.items():
        label, edge, *_ = sheet.columns
        validated_bins(sheet, name, label, edge)
    return sheets


def rule_rows(rule_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, rule row and score column, NULL scores kept."""
    def long(name: str, table: DataFrame) -> DataFrame:
        label, edge, *scores = table.columns
        cells = table.unpivot([label, edge], scores, "score_column", "score")
        return cells.select(F.lit(name).alias("table_name"), F.col(label).alias("bin_label"),
                            F.col(edge).alias("lower_edge"), "score_column", "score")

    return reduce(DataFrame.unionByName, [long(*item) for item in rule_tables.items()])


def calendar_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reported calendar days with their business week."""
    return calendar_weeks(Tables(spark, folder))


def ot_rules_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """The on-time rule table as (bin, category) rows with intervals."""
    return ot_rules_long(Tables(spark, folder))


def if_rules_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    """The in-full rule table as labelled intervals."""
    return if_rules_bins(Tables(spark, folder))


def rule_table_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the rule tables under `folder`."""
    return rule_table_validation(Tables(spark, folder))


CALENDAR_WEEKS_SQL = """
SELECT date_key, business_week FROM business_calendar WHERE date_key >= '2018-01-01'
"""

OT_RULES_LONG_SQL = """
WITH e AS (
    SELECT ot_bin, time_dev AS lower_edge,
           coalesce(lead(time_dev) OVER (ORDER BY time_dev), CAST('inf' AS DOUBLE)) AS upper_edge
    FROM ot_scores
), l AS (
    SELECT ot_bin, 'BAK' AS category_abbr, BAK AS ot_score FROM ot_scores UNION ALL
    SELECT ot_bin, 'DAI', DAI FROM ot_scores UNION ALL
    SELECT ot_bin, 'PHF', PHF FROM ot_scores UNION ALL
    SELECT ot_bin, 'PTN', PTN FROM ot_scores UNION ALL
    SELECT ot_bin, 'PRO', PRO FROM ot_scores UNION ALL
    SELECT ot_bin, 'SPI', SPI FROM ot_scores UNION ALL
    SELECT ot_bin, 'DRY', DRY FROM ot_scores
)
SELECT l.ot_bin, l.category_abbr, l.ot_score, e.lower_edge, e.upper_edge
FROM l JOIN e ON l.ot_bin = e.ot_bin
"""

IF_RULES_BINS_SQL = """
SELECT if_bin, if_score, delivered_perc AS lower_edge,
       coalesce(lead(delivered_perc) OVER (ORDER BY delivered_perc), CAST('inf' AS DOUBLE)) AS upper_edge
FROM if_scores
"""

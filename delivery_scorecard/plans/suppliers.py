"""Suppliers by their id in the supplier master, and the review report each of them gets.

Orders carry names as typed. A name is matched with the master after undoing mis-decoded letters,
dropping outer blanks and lower-casing, so all spellings of a name share one id. The master is reduced
to one row per name first: a supplier entered twice never doubles an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DE_SCORECARD_COLUMNS
from ..sources.sinks import checkpoint_root, lake_root, write_report, write_table
from ..sources.tables import Tables
from .de import de_scorecard

#: Mis-decoded or typographic characters and what they stand for, replaced in this order.
NAME_SPELLINGS = (("Ã¼", "ü"), ("Ã¤", "ä"), ("Ã¶", "ö"), ("Â´", "'"), ("´", "'"))


def name_key(name: str) -> Column:
    """The supplier name in the spelling by which orders and master are matched; NULL stays NULL."""
    key = F.col(name)
    for typed, meant in NAME_SPELLINGS:
        key = F.replace(key, F.lit(typed), F.lit(meant))
    return F.lower(F.trim(key))


def master_by_name(supplier_master: DataFrame) -> DataFrame:
    """One row per name of the master: its smallest supplier id with that row's name and country,
    and how many rows share the name."""
    first = F.min(F.struct("supplier_id", "country", "canonical_name")).alias("first")
    return (supplier_master.withColumn("name_key", name_key("canonical_name")).where(F.col("name_key").isNotNull())
            .groupBy("name_key").agg(first, F.count(F.lit(1)).alias("match_count"))
            .select("name_key", "first.*", "match_count"))


def supplier_master_match(tables: Tables) -> DataFrame:
    """Every purchase order with its supplier's id and country from the master.

    `match_count` is the number of master rows of that name; without any, or without a name, it is 0
    and id and country are NULL.
    """
    orders = tables.purchase_order.withColumn("name_key", name_key("supplier"))
    return (orders.join(master_by_name(tables.supplier_master), "name_key", "left")
            .select(F.col("po_id").alias("po_number"), "supplier", "supplier_id", "country",
                    F.coalesce("match_count", F.lit(0)).alias("match_count")))


def unmatched_names(matches: DataFrame) -> DataFrame:
    """Worklist for the keepers of the master: each name it lacks, with its number of orders."""
    return (matches.where("match_count = 0 and supplier is not null")
            .groupBy(name_key("supplier").alias("supplier_name")).agg(F.count(F.lit(1)).alias("order_count")))


def supplier_review_reports(tables: Tables, target: str) -> DataFrame:
    """Write one comma-separated scorecard report per supplier id below `target`, replacing those of
    earlier runs, and return one row per report.

    The reports lie in folders `supplier_id=<id>` and hold the scorecard's 22 columns. Lines of
    suppliers that the master lacks go to one further report, so each line is in exactly one. Rows are
    gathered by supplier before writing; a supplier with very many is written by several tasks, as
    further files of the same report.
    """
    checkpoint_root(tables.spark)
    names = master_by_name(tables.supplier_master).select("name_key", "supplier_id", "canonical_name")
    lines = (de_scorecard(tables).withColumn("name_key", name_key("supplier")).join(names, "name_key", "left")
             .drop("name_key").checkpoint())
    write_report(lines.select("supplier_id", *DE_SCORECARD_COLUMNS).hint("rebalance", "supplier_id"), target, one_per="supplier_id")
    return lines.groupBy("supplier_id", "canonical_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.avg("composite_score").alias("avg_composite_score"))


def supplier_master_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match the orders under `folder` with the master, and write the names it lacks to the lake's
    `supplier_worklist`."""
    matches = supplier_master_match(Tables(spark, folder))
    write_table(unmatched_names(matches), f"{lake_root(spark)}/supplier_worklist")
    return matches


def supplier_review_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the review reports into the lake's `reports/suppliers`."""
    return supplier_review_reports(Tables(spark, folder), f"{lake_root(spark)}/reports/suppliers")


# Reference SQL (DuckDB dialect) of the match between orders and supplier master.
SUPPLIER_MASTER_MATCH_SQL = """
WITH spelt AS (
    SELECT *, lower(trim(replace(replace(replace(replace(replace(canonical_name,
        'Ã¼', 'ü'), 'Ã¤', 'ä'), 'Ã¶', 'ö'), 'Â´', ''''), '´', ''''), ' ')) AS name FROM supplier_master
), ranked AS (
    SELECT name, supplier_id, country, count(*) OVER (PARTITION BY name) AS match_count,
           row_number() OVER (PARTITION BY name ORDER BY supplier_id) AS place
    FROM spelt WHERE name IS NOT NULL
)
SELECT po_id AS po_number, supplier, supplier_id, r.country, coalesce(match_count, 0) AS match_count
FROM purchase_order LEFT JOIN ranked r ON place = 1 AND name = lower(trim(replace(replace(replace(replace(replace(supplier,
        'Ã¼', 'ü'), 'Ã¤', 'ä'), 'Ã¶', 'ö'), 'Â´', ''''), '´', ''''), ' '))
"""

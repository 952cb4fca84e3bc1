"""Reports over the UK receipts metrics and the raw delivery lines behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import distribution_centre, ratio
from ..operators.cleaning import filter_has_reject_reason, has_reject_reason
from ..sources.tables import Tables, job_over_tables
from .de import de_extract
from .sql_parts import ratio_sql
from .uk import UK_METRICS_SQL, UK_REJECTIONS_SQL, uk_extract, uk_metrics, uk_rejections


def _count() -> Column:
    return F.count(F.lit(1))


def uk_supplier_week_metrics(tables: Tables) -> DataFrame:
    """Receipts totals and ratios per supplier and business week."""
    agg = uk_metrics(tables).groupBy("supplier", "business_week").agg(
        _count().alias("line_count"),
        F.sum("received_qty").alias("received_qty"),
        F.sum("rejected_qty").alias("rejected_qty"),
        F.sum("usable_qty").alias("usable_qty"),
        F.sum("original_expected_qty").alias("expected_qty"),
        F.sum("iq_reference").alias("reference_qty"),
        F.count_if(F.col("time_dev_hours") == 0).alias("on_time"),
        F.count("time_dev_hours").alias("timed"))
    return agg.select(
        "supplier", "business_week", "line_count", "received_qty", "rejected_qty", "usable_qty",
        "expected_qty",
        ratio("received_qty", "expected_qty").alias("received_share"),
        ratio("rejected_qty", "reference_qty").alias("rejected_share"),
        F.when(F.col("timed") > 0, F.col("on_time") / F.col("timed")).alias("on_time_share"))


def reject_reason_summary(tables: Tables) -> DataFrame:
    """Rejection bookings, rejected units and deliveries per reject reason as typed."""
    return (filter_has_reject_reason(tables.delivery_line)
            .groupBy("reject_reason")
            .agg(_count().alias("row_count"), F.sum("rejected_qty").alias("rejected_units"),
                 F.countDistinct("delivery_id").alias("delivery_count")))


def uk_sku_rejections(tables: Tables) -> DataFrame:
    """Rejected and received units per SKU with the rejected share."""
    agg = uk_metrics(tables).groupBy("sku_code").agg(
        _count().alias("line_count"), F.sum("received_qty").alias("received_qty"),
        F.sum("rejected_qty").alias("rejected_qty"))
    return agg.withColumn("rejected_share", ratio("rejected_qty", "received_qty"))


def uk_supplier_rejections(tables: Tables) -> DataFrame:
    """Per supplier: receipts lines with rejections, rejected units, worst share and SKUs."""
    return uk_rejections(tables).groupBy("supplier").agg(
        _count().alias("rejection_lines"), F.sum("rejected_qty").alias("rejected_qty"),
        F.max("rejected_perc").alias("worst_rejected_perc"),
        F.countDistinct("sku_code").alias("sku_count"))


def received_method_comparison(tables: Tables) -> DataFrame:
    """Received units per order line by goods-in acceptance versus summed delivery lines."""
    accepted = de_extract(tables).groupBy("po_number", "sku_code").agg(
        F.sum("total_received_units").alias("accepted_units"))
    lines = uk_extract(tables).groupBy("po_number", "sku_code").agg(
        F.sum("received_qty").alias("line_received_units"))
    return (accepted.join(lines, ["po_number", "sku_code"], "inner")
            .withColumn("difference", F.col("line_received_units") - F.col("accepted_units")))


def uk_late_receipts(tables: Tables) -> DataFrame:
    """Receipts lines whose last arrival came after the window, with how late."""
    return (uk_metrics(tables).where(F.col("time_dev_hours") > 0)
            .select("po_number", "supplier", "sku_code", "business_week",
                    "actual_delivery_date_time", "time_dev_hours"))


def uk_week_totals(tables: Tables) -> DataFrame:
    """Market-wide receipts totals per business week."""
    return uk_metrics(tables).groupBy("business_week").agg(
        _count().alias("line_count"), F.countDistinct("supplier").alias("supplier_count"),
        F.sum("received_qty").alias("received_qty"), F.sum("usable_qty").alias("usable_qty"),
        F.sum("rejected_qty").alias("rejected_qty"))


def uk_inflated_groups(tables: Tables) -> DataFrame:
    """Delivery and SKU groups whose units the receipts extract multiplies.

    A surviving row (received ≠ 0 or palletised ≤ 0) pairs with every rejected row of its
    group, so received units count m times and rejected units n times.
    """
    dl = tables.delivery_line
    surviving = (F.col("received_qty") != 0) | (F.col("palletised_usable_qty") <= 0)
    rejected = has_reject_reason()
    g = dl.groupBy("delivery_id", "prod_code").agg(
        F.count_if(surviving).alias("surviving_rows"),
        F.count_if(rejected).alias("reject_rows"),
        F.sum(F.when(surviving, F.col("received_qty"))).alias("received_raw"),
        F.sum(F.when(rejected, F.col("rejected_qty"))).alias("rejected_raw"))
    n, m = F.col("surviving_rows"), F.col("reject_rows")
    return (g.where((n >= 1) & ((m >= 2) | ((m == 1) & (n >= 2))))
            .select("delivery_id", "prod_code", "surviving_rows", "reject_rows", "received_raw",
                    (F.col("received_raw") * m).alias("received_extract"), "rejected_raw",
                    (F.col("rejected_raw") * n).alias("rejected_extract")))


def daily_receiving_volume(tables: Tables) -> DataFrame:
    """Deliveries, line rows and units received and rejected per centre and arrival day.

    Lines are summed per delivery before the join, so the join carries one row per delivery
    and counting deliveries needs no distinct aggregation.
    """
    per_delivery = tables.delivery_line.groupBy("delivery_id").agg(
        _count().alias("line_rows"), F.sum("received_qty").alias("received_units"),
        F.sum("rejected_qty").alias("rejected_units"))
    heads = (tables.delivery.where(F.col("delivery_date").isNotNull() & F.col("po_id").isNotNull())
             .select("delivery_id", distribution_centre("po_id").alias("dc"),
                     F.to_date("delivery_date").alias("arrival_date")))
    return (per_delivery.join(heads, "delivery_id", "inner")
            .groupBy("dc", "arrival_date")
            .agg(_count().alias("deliveries"), F.sum("line_rows").alias("line_rows"),
                 F.sum("received_units").alias("received_units"),
                 F.sum("rejected_units").alias("rejected_units")))


uk_supplier_week_metrics_job = job_over_tables(uk_supplier_week_metrics)
reject_reason_summary_job = job_over_tables(reject_reason_summary)
uk_sku_rejections_job = job_over_tables(uk_sku_rejections)
uk_supplier_rejections_job = job_over_tables(uk_supplier_rejections)
received_method_comparison_job = job_over_tables(received_method_comparison)
uk_late_receipts_job = job_over_tables(uk_late_receipts)
uk_week_totals_job = job_over_tables(uk_week_totals)
uk_inflated_groups_job = job_over_tables(uk_inflated_groups)
daily_receiving_volume_job = job_over_tables(daily_receiving_volume)


_UKM = f"WITH um AS ({UK_METRICS_SQL})"

UK_SUPPLIER_WEEK_METRICS_SQL = f"""{_UKM},
a AS (SELECT supplier, business_week, count(*) AS line_count,
             CAST(sum(received_qty) AS BIGINT) AS received_qty, CAST(sum(rejected_qty) AS BIGINT) AS rejected_qty,
             CAST(sum(usable_qty) AS BIGINT) AS usable_qty, CAST(sum(original_expected_qty) AS BIGINT) AS expected_qty,
             sum(iq_reference) AS ref, count(*) FILTER (WHERE time_dev_hours = 0) AS on_time,
             count(time_dev_hours) AS timed
      FROM um GROUP BY ALL)
SELECT supplier, business_week, line_count, received_qty, rejected_qty, usable_qty, expected_qty,
       {ratio_sql('received_qty', 'expected_qty')} AS received_share,
       {ratio_sql('rejected_qty', 'ref')} AS rejected_share,
       CASE WHEN timed > 0 THEN CAST(on_time AS DOUBLE) / timed END AS on_time_share
FROM a"""
REJECT_REASON_SUMMARY_SQL = """
SELECT reject_reason, count(*) AS row_count, CAST(sum(rejected_qty) AS BIGINT) AS rejected_units,
       count(DISTINCT delivery_id) AS delivery_count
FROM delivery_line WHERE reject_reason != '' GROUP BY reject_reason"""
UK_SKU_REJECTIONS_SQL = f"""{_UKM},
a AS (SELECT sku_code, count(*) AS line_count, CAST(sum(received_qty) AS BIGINT) AS received_qty,
             CAST(sum(rejected_qty) AS BIGINT) AS rejected_qty FROM um GROUP BY sku_code)
SELECT *, {ratio_sql('rejected_qty', 'received_qty')} AS rejected_share FROM a"""
UK_SUPPLIER_REJECTIONS_SQL = f"""
SELECT supplier, count(*) AS rejection_lines, CAST(sum(rejected_qty) AS BIGINT) AS rejected_qty,
       max(rejected_perc) AS worst_rejected_perc, count(DISTINCT sku_code) AS sku_count
FROM ({UK_REJECTIONS_SQL}) GROUP BY supplier"""
RECEIVED_METHOD_COMPARISON_SQL = f"""
WITH a AS (SELECT po_number, sku_code, CAST(sum(total_received_units) AS BIGINT) AS accepted_units
           FROM de_extract GROUP BY ALL),
b AS (SELECT po_number, sku_code, CAST(sum(received_qty) AS BIGINT) AS line_received_units
      FROM uk_extract GROUP BY ALL)
SELECT a.po_number, a.sku_code, accepted_units, line_received_units,
       line_received_units - accepted_units AS difference
FROM a JOIN b ON a.po_number = b.po_number AND a.sku_code = b.sku_code"""
UK_LATE_RECEIPTS_SQL = f"""{_UKM}
SELECT po_number, supplier, sku_code, business_week, actual_delivery_date_time, time_dev_hours
FROM um WHERE time_dev_hours > 0"""
UK_WEEK_TOTALS_SQL = f"""{_UKM}
SELECT business_week, count(*) AS line_count, count(DISTINCT supplier) AS supplier_count,
       CAST(sum(received_qty) AS BIGINT) AS received_qty, CAST(sum(usable_qty) AS BIGINT) AS usable_qty,
       CAST(sum(rejected_qty) AS BIGINT) AS rejected_qty
FROM um GROUP BY business_week"""
UK_INFLATED_GROUPS_SQL = """
WITH g AS (
    SELECT delivery_id, prod_code,
           count(*) FILTER (WHERE received_qty <> 0 OR palletised_usable_qty <= 0) AS surviving_rows,
           count(*) FILTER (WHERE reject_reason != '') AS reject_rows,
           CAST(sum(received_qty) FILTER (WHERE received_qty <> 0 OR palletised_usable_qty <= 0) AS BIGINT)
               AS received_raw,
           CAST(sum(rejected_qty) FILTER (WHERE reject_reason != '') AS BIGINT) AS rejected_raw
    FROM delivery_line GROUP BY ALL)
SELECT delivery_id, prod_code, surviving_rows, reject_rows, received_raw,
       received_raw * reject_rows AS received_extract, rejected_raw,
       rejected_raw * surviving_rows AS rejected_extract
FROM g WHERE surviving_rows >= 1 AND (reject_rows >= 2 OR (reject_rows = 1 AND surviving_rows >= 2))"""
DAILY_RECEIVING_VOLUME_SQL = """
SELECT substring(d.po_id, 5, 2) AS dc, CAST(d.delivery_date AS DATE) AS arrival_date,
       count(DISTINCT d.delivery_id) AS deliveries, count(*) AS line_rows,
       CAST(sum(dl.received_qty) AS BIGINT) AS received_units,
       CAST(sum(dl.rejected_qty) AS BIGINT) AS rejected_units
FROM delivery_line dl JOIN delivery d ON dl.delivery_id = d.delivery_id
WHERE d.delivery_date IS NOT NULL AND d.po_id IS NOT NULL
GROUP BY 1, 2"""

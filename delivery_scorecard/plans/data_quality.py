"""Data-quality and master-data jobs over the raw operational tables.

They find what the scorecard silently drops or multiplies: orphans, repeated rows, broken
windows, unparsable sample ids, mis-spelt suppliers and SKUs with several descriptions. All of
them group with partial aggregation first, so a hot SKU or supplier is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (
    deviation_status,
    distribution_centre,
    exact_hours_between,
    extract_order_id,
    repair_supplier_name,
    time_deviation,
    within_window,
)
from ..operators.cleaning import filter_by_label, is_palletising_error
from ..operators.facts import agg_damaged_stock, agg_out_of_spec, last_arrival_per_line
from ..rules import DAMAGED_GOODS_LABEL, SCORECARD_CHECK_LABEL
from ..schemas import OPERATIONAL_TABLES, QC_SAMPLE
from ..sources.sinks import lake_root, write_table
from ..sources.tables import Tables, job_over_tables


def _count() -> Column:
    return F.count(F.lit(1))


def last_arrival_per_line_report(tables: Tables) -> DataFrame:
    """Latest arrival and number of deliveries per order line across split deliveries."""
    return last_arrival_per_line(tables.delivery, tables.delivery_line)


def damaged_units_per_line(tables: Tables, label: str = DAMAGED_GOODS_LABEL) -> DataFrame:
    """Net damaged units per order line from stock movements with the damaged-goods label."""
    return agg_damaged_stock(tables.stock_adjustment, label).drop("movement_count")


def out_of_spec_per_line(tables: Tables, label: str = SCORECARD_CHECK_LABEL) -> DataFrame:
    """Out-of-spec units per order line from scorecard quality checks."""
    return agg_out_of_spec(tables.qc_sample, label)


def delivery_deviation(delivery: DataFrame) -> DataFrame:
    """Each delivery's arrival against its own slot: hours early or late and a status."""
    dev = time_deviation("delivery_date", "delivery_start_time", "delivery_end_time")
    return delivery.select("delivery_id", "po_id", F.col("delivery_date").alias("arrival"),
                           dev.alias("time_dev_hours")).withColumn(
        "status", deviation_status("time_dev_hours"))


def delivery_time_deviation(tables: Tables) -> DataFrame:
    """How early or late each delivery arrived against its slot."""
    return delivery_deviation(tables.delivery)


def supplier_name_repair(tables: Tables) -> DataFrame:
    """Each raw supplier name with its repaired spelling and number of orders."""
    po = tables.purchase_order.where(F.col("supplier").isNotNull())
    return (po.groupBy(F.col("supplier").alias("supplier_raw")).agg(_count().alias("po_count"))
            .select("supplier_raw", repair_supplier_name("supplier_raw").alias("supplier_repaired"),
                    "po_count"))


def split_deliveries(tables: Tables) -> DataFrame:
    """Orders delivered in two or more deliveries, with the spread of their arrivals."""
    agg = (tables.delivery.where(F.col("po_id").isNotNull()).groupBy("po_id")
           .agg(_count().alias("delivery_count"), F.count("delivery_date").alias("arrived_count"),
                F.min("delivery_date").alias("first_arrival"), F.max("delivery_date").alias("last_arrival")))
    return (agg.where(F.col("delivery_count") >= 2)
            .withColumn("spread_hours", exact_hours_between("first_arrival", "last_arrival")))


def duplicate_po_lines(tables: Tables) -> DataFrame:
    """Order lines booked more than once for the same order and SKU."""
    pl = tables.po_line
    distinct_rows = pl.groupBy(*pl.columns).agg(_count().alias("copies"))
    return (distinct_rows.groupBy("po_id", "prod_code")
            .agg(F.sum("copies").alias("row_count"), _count().alias("distinct_rows"),
                 F.countDistinct("original_expected_qty").alias("ordered_values"))
            .where(F.col("row_count") >= 2)
            .select("po_id", "prod_code", "row_count", "distinct_rows",
                    (F.col("row_count") - F.col("distinct_rows")).alias("exact_copies"), "ordered_values"))


def table_repeats(name: str, df: DataFrame) -> DataFrame:
    """One row: the table's rows, distinct rows (NULLs equal), repeats and NULL first keys."""
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(_count().alias("copies"))
    return per_row.agg(
        F.sum("copies").alias("row_count"), _count().alias("distinct_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("copies")).otherwise(0)).alias("null_key_rows"),
    ).select(F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"),
             "distinct_rows",
             (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).alias("repeated_rows"),
             F.coalesce("null_key_rows", F.lit(0)).alias("null_key_rows"))


def repeated_rows_report(tables: Tables) -> DataFrame:
    """Rows, distinct rows, repeated rows and NULL-key rows of each operational table."""
    return reduce(DataFrame.unionByName, [table_repeats(t, tables[t]) for t in OPERATIONAL_TABLES])


def orphan_deliveries(tables: Tables) -> DataFrame:
    """Deliveries that point at no purchase order."""
    po_ids = tables.purchase_order.select("po_id")
    orphans = tables.delivery.join(po_ids, "po_id", "left_anti")
    reason = F.when(F.col("po_id").isNull(), "missing_po_id").otherwise("unknown_po")
    return orphans.select("delivery_id", "po_id", "delivery_date", reason.alias("reason"))


def orphan_delivery_lines(tables: Tables) -> DataFrame:
    """Delivery-line bookings whose delivery does not exist, per delivery id."""
    per_sku = tables.delivery_line.groupBy("delivery_id", "prod_code").agg(
        _count().alias("rows"), F.sum("received_qty").alias("received"))
    orphans = per_sku.join(tables.delivery.select("delivery_id"), "delivery_id", "left_anti")
    return orphans.groupBy("delivery_id").agg(
        F.sum("rows").alias("row_count"), F.sum("received").alias("received_units"),
        F.count("prod_code").alias("sku_count"))


def unparsable_qc_samples(tables: Tables) -> DataFrame:
    """Quality samples whose id holds no order id, with all their columns."""
    return tables.qc_sample.where(extract_order_id("sample_delivery_id").isNull())


def quarantine_qc_samples(qc_sample: DataFrame, path: str) -> str:
    """Write quality samples to one table at `path`, split by whether the id holds an order id.

    One scan and one write: partition has_order_id=true holds the clean rows and
    has_order_id=false the quarantined ones. The table is replaced on every run.
    """
    flagged = qc_sample.withColumn("has_order_id", extract_order_id("sample_delivery_id").isNotNull())
    return write_table(flagged, path, partition_by=["has_order_id"])


def window_anomalies(tables: Tables) -> DataFrame:
    """Purchase orders whose delivery window is missing or ends before it starts."""
    s, e = F.col("delivery_start_time"), F.col("delivery_end_time")
    problem = (F.when(s.isNull(), "missing_start").when(e.isNull(), "missing_end")
               .when(e < s, "end_before_start"))
    return (tables.purchase_order.select("po_id", "supplier", "delivery_start_time",
                                         "delivery_end_time", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def palletising_errors(tables: Tables) -> DataFrame:
    """Delivery-line rows palletised as usable although nothing was received."""
    return tables.delivery_line.where(is_palletising_error())


def negative_damage_lines(tables: Tables, label: str = DAMAGED_GOODS_LABEL) -> DataFrame:
    """Order lines whose net damaged units are negative (corrections outweigh damage)."""
    return agg_damaged_stock(tables.stock_adjustment, label).where(F.col("rejected_qty") < 0)


def late_recorded_delivery_lines(tables: Tables, lag_days: int = 7) -> DataFrame:
    """Delivery-line rows recorded more than `lag_days` days after their delivery arrived."""
    heads = tables.delivery.where(F.col("delivery_date").isNotNull()).select("delivery_id", "delivery_date")
    rows = tables.delivery_line.select("delivery_id", "created_at").join(heads, "delivery_id", "inner")
    late = rows.where(F.col("created_at") > F.col("delivery_date") + F.make_dt_interval(F.lit(lag_days)))
    return (late.groupBy(F.to_date("delivery_date").alias("arrival_date"))
            .agg(_count().alias("late_rows"),
                 F.max(exact_hours_between("delivery_date", "created_at")).alias("max_lag_hours")))


def supplier_sku_count_approx(tables: Tables, rsd: float = 0.02) -> DataFrame:
    """Order lines and approximate distinct SKUs per raw supplier name (HyperLogLog++)."""
    lines = tables.purchase_order.select("po_id", "supplier").join(
        tables.po_line.select("po_id", "prod_code"), "po_id", "inner")
    return lines.groupBy("supplier").agg(
        _count().alias("line_count"), F.approx_count_distinct("prod_code", rsd).alias("sku_count_approx"))


def arrival_hour_profile(tables: Tables) -> DataFrame:
    """Deliveries per centre and arrival hour, split into early, on time and late."""
    dev = delivery_deviation(tables.delivery).where(
        F.col("arrival").isNotNull() & F.col("po_id").isNotNull())
    status = F.col("status")
    return dev.groupBy(distribution_centre("po_id").alias("dc"),
                       F.hour("arrival").alias("arrival_hour")).agg(
        _count().alias("deliveries"), F.count_if(status == "early").alias("early_count"),
        F.count_if(status == "on_time").alias("on_time_count"),
        F.count_if(status == "late").alias("late_count"))


def dc_slot_utilisation(tables: Tables) -> DataFrame:
    """Per centre and hour of day: delivery slots booked to start in that hour, deliveries that
    arrived in it, and how many of those arrived inside their own slot, for sizing docks.

    Slot starts and arrivals are unioned as events and counted in one aggregation, so there is
    a single shuffle on (centre, hour) and no join.
    """
    d = tables.delivery.where(F.col("po_id").isNotNull())
    dc = distribution_centre("po_id").alias("dc")
    one, zero = F.lit(1), F.lit(0)
    slots = d.where(F.col("delivery_start_time").isNotNull()).select(
        dc, F.hour("delivery_start_time").alias("hour"), one.alias("slot"), zero.alias("arrival"),
        zero.alias("in_slot"))
    inside = within_window("delivery_date", "delivery_start_time", "delivery_end_time")
    arrivals = d.where(F.col("delivery_date").isNotNull()).select(
        dc, F.hour("delivery_date").alias("hour"), zero.alias("slot"), one.alias("arrival"),
        F.coalesce(inside.cast("int"), zero).alias("in_slot"))
    return (slots.unionByName(arrivals).groupBy("dc", "hour")
            .agg(F.sum("slot").cast("long").alias("booked_slots"),
                 F.sum("arrival").cast("long").alias("arrivals"),
                 F.sum("in_slot").cast("long").alias("arrived_in_slot")))


def canonical_supplier_name(raw: Column) -> Column:
    """Repaired, trimmed (Unicode white space) and lower-cased supplier name."""
    return F.lower(F.regexp_replace(repair_supplier_name(raw), r"(?U)^\s+|\s+$", ""))


def supplier_name_variants(tables: Tables) -> DataFrame:
    """Raw supplier spellings that name the same supplier once repaired and normalised."""
    spellings = (tables.purchase_order.where(F.col("supplier").isNotNull())
                 .groupBy("supplier").agg(_count().alias("rows"))
                 .withColumn("canonical_name", canonical_supplier_name(F.col("supplier"))))
    return (spellings.groupBy("canonical_name")
            .agg(_count().alias("variant_count"), F.sum("rows").alias("po_count"),
                 F.array_sort(F.collect_list("supplier")).alias("variants"))
            .where(F.col("variant_count") >= 2))


def sku_description_variants(tables: Tables) -> DataFrame:
    """SKUs recorded with two or more descriptions, with their most used description."""
    per_desc = tables.delivery_line.groupBy("prod_code", "prod_description").agg(_count().alias("rows"))
    d = F.col("prod_description")
    rank_key = F.when(d.isNotNull(), F.struct((-F.col("rows")).alias("neg_rows"), d.alias("text")))
    return (per_desc.groupBy("prod_code")
            .agg(_count().alias("description_count"), F.sum("rows").alias("row_count"),
                 F.min_by("prod_description", rank_key).alias("top_description"))
            .where(F.col("description_count") >= 2))


def stock_reason_summary(tables: Tables, label: str = DAMAGED_GOODS_LABEL) -> DataFrame:
    """Stock movements and net units per movement reason, and whether it counts as damage."""
    reason = F.col("stock_sla_reason")
    return tables.stock_adjustment.groupBy("stock_sla_reason").agg(
        _count().alias("row_count"), F.countDistinct("po_id").alias("po_count"),
        F.sum(F.col("from_value") - F.col("to_value")).alias("net_units"),
    ).withColumn("counted_as_damaged", F.coalesce(reason == F.lit(label), F.lit(False)))


def qc_check_summary(tables: Tables, label: str = SCORECARD_CHECK_LABEL) -> DataFrame:
    """Quality checks and out-of-spec units per check type, and how many carry an order id."""
    desc = F.col("vm_check_description")
    return tables.qc_sample.groupBy("vm_check_description").agg(
        _count().alias("row_count"), F.sum("vm_check_value").alias("out_of_spec_units"),
        F.count(extract_order_id("sample_delivery_id")).alias("with_order_id"),
    ).withColumn("used_by_scorecard", F.coalesce(desc == F.lit(label), F.lit(False)))


def frequent_skus(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """SKUs holding at least `min_share` of all delivery-line rows, with their row counts.

    Counts are exact: a per-SKU count combines map-side to one partial row per SKU and task,
    so even a SKU holding a third of the rows is cheap. The total is a scalar subquery.
    """
    dl = tables.delivery_line
    total = dl.select(_count()).scalar()
    per_sku = dl.groupBy("prod_code").agg(_count().alias("row_count_approx"))
    return (per_sku.where(F.col("row_count_approx") >= F.lit(min_share) * total)
            .withColumn("share_approx", F.col("row_count_approx") / total))


last_arrival_per_line_job = job_over_tables(last_arrival_per_line_report)
damaged_units_per_line_job = job_over_tables(damaged_units_per_line)
out_of_spec_per_line_job = job_over_tables(out_of_spec_per_line)
delivery_time_deviation_job = job_over_tables(delivery_time_deviation)
supplier_name_repair_job = job_over_tables(supplier_name_repair)
split_deliveries_job = job_over_tables(split_deliveries)
duplicate_po_lines_job = job_over_tables(duplicate_po_lines)
repeated_rows_report_job = job_over_tables(repeated_rows_report)
orphan_deliveries_job = job_over_tables(orphan_deliveries)
orphan_delivery_lines_job = job_over_tables(orphan_delivery_lines)
window_anomalies_job = job_over_tables(window_anomalies)
palletising_errors_job = job_over_tables(palletising_errors)
negative_damage_lines_job = job_over_tables(negative_damage_lines)
late_recorded_delivery_lines_job = job_over_tables(late_recorded_delivery_lines)
supplier_sku_count_approx_job = job_over_tables(supplier_sku_count_approx)
arrival_hour_profile_job = job_over_tables(arrival_hour_profile)
dc_slot_utilisation_job = job_over_tables(dc_slot_utilisation)
supplier_name_variants_job = job_over_tables(supplier_name_variants)
sku_description_variants_job = job_over_tables(sku_description_variants)
stock_reason_summary_job = job_over_tables(stock_reason_summary)
qc_check_summary_job = job_over_tables(qc_check_summary)
frequent_skus_approx_job = job_over_tables(frequent_skus)


def qc_sample_rematch(tables: Tables, label: str = SCORECARD_CHECK_LABEL) -> DataFrame:
    """Scorecard quality samples whose order is not found, with the order named inside their id.

    `found_po_number` is the longest order id that stands anywhere within the sample id, unchanged; of
    equally long ones the one that starts first, NULL if there is none. `has_line` tells whether that
    order has a line of the sample's SKU. Distinct sample ids are cut into pieces as long as order ids
    are, and the pieces joined with the orders, so no id is compared with every order.
    """
    orders = tables.purchase_order.select("po_id").where("po_id != ''")
    lost = (filter_by_label(tables.qc_sample, "vm_check_description", label)
            .withColumn("po_id", extract_order_id("sample_delivery_id"))
            .join(tables.purchase_order.select("po_id"), "po_id", "left_anti")
            .select("sample_delivery_id", "prod_code", "vm_check_value", "checked_at"))
    # Bounded: one number per length that an order id has.
    lengths = [r[0] for r in orders.select(F.length("po_id")).distinct().collect()]
    long_enough = (lost.select("sample_delivery_id").distinct()
                   .withColumn("n", F.explode(F.lit(lengths).cast("array<int>")))
                   .where(F.length("sample_delivery_id") >= F.col("n")))
    last_start = F.length("sample_delivery_id") - F.col("n") + 1
    pieces = (long_enough.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
              .withColumn("po_id", F.substring("sample_delivery_id", F.col("start"), F.col("n"))))
    found = (pieces.join(orders, "po_id", "left_semi").groupBy("sample_delivery_id")
             .agg(F.max(F.struct("n", -F.col("start"), "po_id"))["po_id"].alias("found_po_number")))
    lines = tables.po_line.select(F.col("po_id").alias("found_po_number"), "prod_code", F.lit(True).alias("has_line")).distinct()
    return (lost.join(found, "sample_delivery_id", "left").join(lines, ["found_po_number", "prod_code"], "left")
            .select("sample_delivery_id", "prod_code", "vm_check_value", "checked_at", "found_po_number",
                    F.coalesce("has_line", F.lit(False)).alias("has_line")))


qc_sample_rematch_job = job_over_tables(qc_sample_rematch)


def unparsable_qc_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split quality samples into clean and quarantined tables in the lake; return the
    quarantined rows as written."""
    path = quarantine_qc_samples(Tables(spark, folder).qc_sample, f"{lake_root(spark)}/qc_sample_checked")
    written = spark.read.parquet(path)
    return written.where(~F.col("has_order_id")).select(*QC_SAMPLE.fieldNames())


_ORDER_ID = "nullif(regexp_extract(sample_delivery_id, '^.+_[EO][0-9]+'), '')"

LAST_ARRIVAL_PER_LINE_SQL = """
SELECT d.po_id, dl.prod_code, max(d.delivery_date) AS last_arrival,
       count(DISTINCT d.delivery_id) AS delivery_count
FROM delivery_line dl JOIN delivery d ON dl.delivery_id = d.delivery_id GROUP BY 1, 2"""
DAMAGED_UNITS_PER_LINE_SQL = """
SELECT po_id, prod_code, CAST(sum(from_value - to_value) AS BIGINT) AS rejected_qty
FROM stock_adjustment WHERE stock_sla_reason = 'Ware beschaedigt' GROUP BY 1, 2"""
OUT_OF_SPEC_PER_LINE_SQL = f"""
SELECT {_ORDER_ID} AS po_id, prod_code, sum(vm_check_value) AS out_of_spec_qty
FROM qc_sample WHERE vm_check_description = 'SCORECARD' AND {_ORDER_ID} IS NOT NULL GROUP BY 1, 2"""
DELIVERY_TIME_DEVIATION_SQL = """
WITH t AS (
  SELECT delivery_id, po_id, delivery_date AS arrival,
         CASE WHEN delivery_date BETWEEN delivery_start_time AND delivery_end_time THEN 0.0
              WHEN delivery_date < delivery_start_time
                   THEN floor((epoch_us(delivery_date) - epoch_us(delivery_start_time)) / 60000000.0) / 60.0
              ELSE floor((epoch_us(delivery_date) - epoch_us(delivery_end_time)) / 60000000.0) / 60.0
         END AS time_dev_hours
  FROM delivery)
SELECT *, CASE WHEN time_dev_hours < 0 THEN 'early' WHEN time_dev_hours = 0 THEN 'on_time'
               WHEN time_dev_hours > 0 THEN 'late' END AS status
FROM t"""
SUPPLIER_NAME_REPAIR_SQL = """
SELECT supplier AS supplier_raw,
       replace(replace(replace(supplier, 'Ã¼', 'ü'), 'Ã¤', 'ä'), 'Â´', '''') AS supplier_repaired,
       count(*) AS po_count
FROM purchase_order WHERE supplier IS NOT NULL GROUP BY supplier"""
SPLIT_DELIVERIES_SQL = """
SELECT po_id, count(*) AS delivery_count, count(delivery_date) AS arrived_count,
       min(delivery_date) AS first_arrival, max(delivery_date) AS last_arrival,
       (epoch_us(max(delivery_date)) - epoch_us(min(delivery_date))) / 3600000000.0 AS spread_hours
FROM delivery WHERE po_id IS NOT NULL GROUP BY po_id HAVING count(*) >= 2"""
DUPLICATE_PO_LINES_SQL = """
WITH d AS (SELECT po_id, prod_code, original_expected_qty, accepted_qty, count(*) AS copies
           FROM po_line GROUP BY ALL)
SELECT po_id, prod_code, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS exact_copies,
       count(DISTINCT original_expected_qty) AS ordered_values
FROM d GROUP BY po_id, prod_code HAVING sum(copies) >= 2"""
REPEATED_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM {t} WHERE {cols[0]} IS NULL) AS null_key_rows"""
    for t, cols in ((t, s.fieldNames()) for t, s in OPERATIONAL_TABLES.items()))
ORPHAN_DELIVERIES_SQL = """
SELECT delivery_id, po_id, delivery_date,
       CASE WHEN po_id IS NULL THEN 'missing_po_id' ELSE 'unknown_po' END AS reason
FROM delivery d WHERE NOT EXISTS (SELECT 1 FROM purchase_order p WHERE p.po_id = d.po_id)"""
ORPHAN_DELIVERY_LINES_SQL = """
SELECT delivery_id, count(*) AS row_count, CAST(sum(received_qty) AS BIGINT) AS received_units,
       count(DISTINCT prod_code) AS sku_count
FROM delivery_line dl WHERE NOT EXISTS (SELECT 1 FROM delivery d WHERE d.delivery_id = dl.delivery_id)
GROUP BY delivery_id"""
UNPARSABLE_QC_SAMPLES_SQL = f"SELECT * FROM qc_sample WHERE {_ORDER_ID} IS NULL"
QC_SAMPLE_REMATCH_SQL = f"""
WITH lost AS (
    SELECT * FROM qc_sample WHERE vm_check_description = 'SCORECARD'
    AND NOT EXISTS (SELECT 1 FROM purchase_order p WHERE p.po_id = {_ORDER_ID})),
found AS (
    SELECT s.sample_delivery_id,
           arg_max(p.po_id, length(p.po_id) * 1000000 - strpos(s.sample_delivery_id, p.po_id)) AS found_po_number
    FROM (SELECT DISTINCT sample_delivery_id FROM lost) s
    JOIN purchase_order p ON p.po_id != '' AND contains(s.sample_delivery_id, p.po_id) GROUP BY 1)
SELECT sample_delivery_id, prod_code, vm_check_value, checked_at, found_po_number,
       EXISTS (SELECT 1 FROM po_line l WHERE l.po_id = found_po_number AND l.prod_code = lost.prod_code) AS has_line
FROM lost LEFT JOIN found USING (sample_delivery_id)"""
WINDOW_ANOMALIES_SQL = """
SELECT po_id, supplier, delivery_start_time, delivery_end_time,
       CASE WHEN delivery_start_time IS NULL THEN 'missing_start'
            WHEN delivery_end_time IS NULL THEN 'missing_end' ELSE 'end_before_start' END AS problem
FROM purchase_order
WHERE delivery_start_time IS NULL OR delivery_end_time IS NULL OR delivery_end_time < delivery_start_time"""
PALLETISING_ERRORS_SQL = "SELECT * FROM delivery_line WHERE received_qty = 0 AND palletised_usable_qty > 0"
NEGATIVE_DAMAGE_LINES_SQL = """
SELECT po_id, prod_code, CAST(sum(from_value - to_value) AS BIGINT) AS rejected_qty, count(*) AS movement_count
FROM stock_adjustment WHERE stock_sla_reason = 'Ware beschaedigt'
GROUP BY 1, 2 HAVING sum(from_value - to_value) < 0"""
LATE_RECORDED_DELIVERY_LINES_SQL = """
SELECT CAST(d.delivery_date AS DATE) AS arrival_date, count(*) AS late_rows,
       max((epoch_us(dl.created_at) - epoch_us(d.delivery_date)) / 3600000000.0) AS max_lag_hours
FROM delivery_line dl JOIN delivery d ON dl.delivery_id = d.delivery_id
WHERE d.delivery_date IS NOT NULL AND dl.created_at > d.delivery_date + INTERVAL 7 DAY
GROUP BY 1"""
ARRIVAL_HOUR_PROFILE_SQL = f"""
WITH t AS ({DELIVERY_TIME_DEVIATION_SQL})
SELECT substring(po_id, 5, 2) AS dc, CAST(hour(arrival) AS INT) AS arrival_hour, count(*) AS deliveries,
       count(*) FILTER (WHERE status = 'early') AS early_count,
       count(*) FILTER (WHERE status = 'on_time') AS on_time_count,
       count(*) FILTER (WHERE status = 'late') AS late_count
FROM t WHERE arrival IS NOT NULL AND po_id IS NOT NULL GROUP BY 1, 2"""
DC_SLOT_UTILISATION_SQL = """
WITH d AS (SELECT * FROM delivery WHERE po_id IS NOT NULL),
e AS (
  SELECT substring(po_id, 5, 2) AS dc, hour(delivery_start_time) AS hour, 1 AS slot, 0 AS arrival, 0 AS in_slot
  FROM d WHERE delivery_start_time IS NOT NULL
  UNION ALL
  SELECT substring(po_id, 5, 2), hour(delivery_date), 0, 1,
         coalesce(CAST(delivery_date BETWEEN delivery_start_time AND delivery_end_time AS INT), 0)
  FROM d WHERE delivery_date IS NOT NULL)
SELECT dc, CAST(hour AS INT) AS hour, CAST(sum(slot) AS BIGINT) AS booked_slots,
       CAST(sum(arrival) AS BIGINT) AS arrivals, CAST(sum(in_slot) AS BIGINT) AS arrived_in_slot
FROM e GROUP BY 1, 2"""
SKU_DESCRIPTION_VARIANTS_SQL = """
WITH d AS (SELECT prod_code, prod_description, count(*) AS n FROM delivery_line GROUP BY ALL)
SELECT prod_code, count(*) AS description_count, CAST(sum(n) AS BIGINT) AS row_count,
       arg_min(prod_description, (-n, prod_description)) FILTER (WHERE prod_description IS NOT NULL)
           AS top_description
FROM d GROUP BY prod_code HAVING count(*) >= 2"""
STOCK_REASON_SUMMARY_SQL = """
SELECT stock_sla_reason, count(*) AS row_count, count(DISTINCT po_id) AS po_count,
       CAST(sum(from_value - to_value) AS BIGINT) AS net_units,
       coalesce(stock_sla_reason = 'Ware beschaedigt', false) AS counted_as_damaged
FROM stock_adjustment GROUP BY stock_sla_reason"""
QC_CHECK_SUMMARY_SQL = f"""
SELECT vm_check_description, count(*) AS row_count, sum(vm_check_value) AS out_of_spec_units,
       count({_ORDER_ID}) AS with_order_id,
       coalesce(vm_check_description = 'SCORECARD', false) AS used_by_scorecard
FROM qc_sample GROUP BY vm_check_description"""
FREQUENT_SKUS_SQL = """
WITH c AS (SELECT prod_code, count(*) AS row_count_approx FROM delivery_line GROUP BY prod_code),
t AS (SELECT count(*) AS total FROM delivery_line)
SELECT prod_code, row_count_approx, CAST(row_count_approx AS DOUBLE) / total AS share_approx
FROM c, t WHERE row_count_approx >= 0.01 * total"""
SUPPLIER_NAME_VARIANTS_SQL = r"""
WITH s AS (SELECT supplier, count(*) AS n,
                  lower(regexp_replace(replace(replace(replace(supplier, 'Ã¼', 'ü'), 'Ã¤', 'ä'), 'Â´', ''''),
                                       '^\s+|\s+$', '', 'g')) AS canonical_name
           FROM purchase_order WHERE supplier IS NOT NULL GROUP BY supplier)
SELECT canonical_name, count(*) AS variant_count, CAST(sum(n) AS BIGINT) AS po_count,
       list_sort(list(supplier)) AS variants
FROM s GROUP BY canonical_name HAVING count(*) >= 2"""

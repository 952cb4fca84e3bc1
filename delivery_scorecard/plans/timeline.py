"""Everything recorded about each purchase order, in order of time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import extract_order_id
from ..operators.facts import join_delivery_headers
from ..sources.tables import Tables


def order_events(tables: Tables) -> DataFrame:
    """One row per recorded event, with the order it names (po_number, possibly NULL or unknown).

    Orders are raised, deliveries arrive, delivery lines are booked, stock is moved and samples are
    checked. Nothing is filtered by reason or type, and repeated rows give repeated events. Only
    booked events carry `booked_units`.
    """
    def events(df: DataFrame, kind: str, order: Column, time: str, sku: str | None = None, quantity: Column | None = None) -> DataFrame:
        amount = F.lit(None) if quantity is None else quantity
        return df.select(order.alias("po_number"), F.col(time).alias("event_time"), F.lit(kind).alias("event_type"),
                         (F.col(sku) if sku else F.lit(None).cast("string")).alias("sku_code"), amount.cast("double").alias("quantity"),
                         (amount if kind == "booked" else F.lit(None)).cast("long").alias("booked_units"))

    order = F.col("po_id")
    heads = tables.delivery.select("delivery_id", "po_id")
    lines = tables.delivery_line.select("delivery_id", "prod_code", "received_qty", "created_at")
    return reduce(DataFrame.unionByName, [
        events(tables.purchase_order, "raised", order, "created_at"),
        events(tables.delivery.where("delivery_date is not null"), "arrived", order, "delivery_date"),
        events(join_delivery_headers(lines, heads), "booked", order, "created_at", "prod_code", F.col("received_qty")),
        events(tables.stock_adjustment, "stock", order, "created_at", "prod_code", F.col("from_value") - F.col("to_value")),
        events(tables.qc_sample, "checked", extract_order_id("sample_delivery_id"), "checked_at", "prod_code", F.col("vm_check_value")),
    ])


def order_timeline(tables: Tables) -> DataFrame:
    """The events of every known order with the units booked in so far, over all its SKUs.

    Bookings at the very time of an event count, so events at equal times show equal sums. Events
    of orders that do not exist are left out. An order's events are the unit of work; they number
    a few dozen whatever the size of the tables.
    """
    so_far = Window.partitionBy("po_number").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    orders = tables.purchase_order.select(F.col("po_id").alias("po_number"))
    return (order_events(tables).join(orders, "po_number", "left_semi")
            .withColumn("received_so_far", F.coalesce(F.sum("booked_units").over(so_far), F.lit(0)))
            .drop("booked_units"))


def order_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline of every order from the tables under `folder`."""
    return order_timeline(Tables(spark, folder))


# Reference SQL (DuckDB dialect) of the timeline: the running sum is taken per event.
ORDER_TIMELINE_SQL = """
WITH events AS (
    SELECT po_id AS po_number, created_at AS event_time, 'raised' AS event_type, NULL::VARCHAR AS sku_code, NULL::DOUBLE AS quantity
    FROM purchase_order
    UNION ALL SELECT po_id, delivery_date, 'arrived', NULL, NULL FROM delivery WHERE delivery_date IS NOT NULL
    UNION ALL SELECT d.po_id, l.created_at, 'booked', l.prod_code, l.received_qty FROM delivery_line l JOIN delivery d USING (delivery_id)
    UNION ALL SELECT po_id, created_at, 'stock', prod_code, from_value - to_value FROM stock_adjustment
    UNION ALL SELECT nullif(regexp_extract(sample_delivery_id, '^.+_[EO][0-9]+'), ''), checked_at, 'checked', prod_code, vm_check_value
    FROM qc_sample
)
SELECT e.*, CAST(coalesce((SELECT sum(quantity) FROM events b WHERE b.event_type = 'booked' AND b.po_number = e.po_number
                           AND b.event_time <= e.event_time), 0) AS BIGINT) AS received_so_far
FROM events e WHERE po_number IN (SELECT po_id FROM purchase_order)
"""

"""Joins and aggregations that turn operational tables into per-order-line facts.

Every fact is aggregated to its join key before it meets the order lines, so the large tables
(delivery lines, stock movements, quality samples) are reduced map-side and shuffled once on
their key; the aggregate's hash partitioning on (po_id, prod_code) is then reused by the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import extract_order_id
from ..rules import DAMAGED_GOODS_LABEL, SCORECARD_CHECK_LABEL
from .cleaning import (
    exclude_internal_orders,
    exclude_sku_prefixes,
    filter_by_label,
    has_reject_reason,
    is_palletising_error,
)

LINE_KEY = ["po_id", "prod_code"]

# Rows that a task groups by delivery or order line. Nearly every row is a group of its own there and
# takes some hundred bytes of the task's memory, so larger tables are cut into more parts.
ROWS_PER_TASK = 250_000


def parts_of(table: DataFrame) -> int:
    """Into how many parts a table is dealt so that each has about ROWS_PER_TASK rows at most."""
    return 1 + table.count() // ROWS_PER_TASK


def join_order_lines(purchase_order: DataFrame, po_line: DataFrame) -> DataFrame:
    """Expand purchase orders to their lines (one row per order and line row)."""
    return purchase_order.join(po_line, "po_id", "inner")


def eligible_order_lines(purchase_order: DataFrame, po_line: DataFrame,
                         excluded_prefixes: tuple[str, ...]) -> DataFrame:
    """Order lines of non-internal orders whose SKU category is not excluded.

    The database form is a left join followed by NULL-rejecting filters, which makes it inner.
    """
    po = exclude_internal_orders(purchase_order)
    pl = exclude_sku_prefixes(po_line, excluded_prefixes)
    return join_order_lines(po, pl)


def join_delivery_headers(delivery_line: DataFrame, delivery: DataFrame) -> DataFrame:
    """Give each delivery line its order and arrival time; lines without a delivery drop."""
    return delivery_line.join(delivery, "delivery_id", "inner")


def agg_last_delivery(delivery: DataFrame, delivery_line: DataFrame) -> DataFrame:
    """Latest arrival per (po_id, prod_code), so a split delivery is judged by its last part."""
    lines = delivery_line.select("delivery_id", "prod_code")
    heads = delivery.select("delivery_id", "po_id", "delivery_date")
    return (join_delivery_headers(lines, heads)
            .groupBy(*LINE_KEY)
            .agg(F.max("delivery_date").alias("delivery_date")))


def last_arrival_per_line(delivery: DataFrame, delivery_line: DataFrame) -> DataFrame:
    """Latest arrival and number of distinct deliveries per (po_id, prod_code).

    Repeated line rows are collapsed to distinct (delivery_id, prod_code) pairs inside the
    join's stage, so the count of deliveries needs no second distinct aggregation.
    """
    pairs = delivery_line.select("delivery_id", "prod_code").distinct()
    heads = delivery.select("delivery_id", "po_id", "delivery_date")
    return (join_delivery_headers(pairs, heads)
            .groupBy(*LINE_KEY)
            .agg(F.max("delivery_date").alias("last_arrival"),
                 F.count("delivery_id").alias("delivery_count")))


def join_last_delivery(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Attach the latest arrival per order line; undelivered lines keep a NULL arrival."""
    return lines.join(arrivals, LINE_KEY, "left")


def join_damaged_stock(lines: DataFrame, damaged: DataFrame) -> DataFrame:
    """Attach net damaged units (rejected_qty) per order line."""
    return lines.join(damaged, LINE_KEY, "left")


def join_out_of_spec(lines: DataFrame, out_of_spec: DataFrame) -> DataFrame:
    """Attach out-of-spec units per order line (keyed by the order id found in sample ids)."""
    return lines.join(out_of_spec, LINE_KEY, "left")


def agg_damaged_stock(stock_adjustment: DataFrame, label: str = DAMAGED_GOODS_LABEL) -> DataFrame:
    """Net damaged units (from − to) per (po_id, prod_code); negative for corrections."""
    return (filter_by_label(stock_adjustment, "stock_sla_reason", label)
            .groupBy(*LINE_KEY)
            .agg(F.sum(F.col("from_value") - F.col("to_value")).alias("rejected_qty"),
                 F.count(F.lit(1)).alias("movement_count")))


def agg_out_of_spec(qc_sample: DataFrame, label: str = SCORECARD_CHECK_LABEL) -> DataFrame:
    """Out-of-spec units per (order id embedded in the sample id, prod_code)."""
    return (filter_by_label(qc_sample, "vm_check_description", label)
            .select(extract_order_id("sample_delivery_id").alias("po_id"), "prod_code", "vm_check_value")
            .where(F.col("po_id").isNotNull())
            .groupBy(*LINE_KEY)
            .agg(F.sum("vm_check_value").alias("out_of_spec_qty")))


def receipt_groups(delivery_line: DataFrame, parts: int | None = None) -> DataFrame:
    """Per delivery, SKU and description: the received, palletised and rejected units that the
    receipts extract attributes to it.

    The extract pairs every surviving line row (not a palletising error) with every rejected row
    of the same delivery and SKU. Instead of forming those n × m pairs, both sides are
    counted in one pass over the lines: received and palletised are multiplied by max(m, 1) and the rejected sum
    by n. This reproduces the multiplied figures exactly with no pair explosion, however many
    rows a hot SKU has. The lines are dealt by delivery into `parts` if given.
    """
    return receipt_groups_from_counts(receipt_counts(delivery_line, parts))


def receipt_counts(delivery_line: DataFrame, parts: int | None = None) -> DataFrame:
    """Per delivery, SKU and description: surviving rows and their received and palletised
    sums, and rows with a reject reason and their rejected sum.

    One aggregation that needs nothing but the rows of its own group, so it can be kept by a
    streaming aggregation; `receipt_groups_from_counts` turns it into the receipts groups.
    """
    # Judged before they are dealt out, the rows leave the text of their reject reason behind.
    rows = delivery_line.withColumns({"surviving": ~is_palletising_error(), "rejected": has_reject_reason()})
    return ((rows.repartition(parts, "delivery_id") if parts else rows)
            .groupBy("delivery_id", "prod_code", "prod_description")
            .agg(*receipt_count_columns(F.col("surviving"), F.col("rejected"))))


def receipt_count_columns(surviving: Column | None = None, rejected: Column | None = None) -> list:
    """The aggregate columns of `receipt_counts` (n, received, palletised, m_part, rejected_part);
    for rows judged before, with the columns that hold the two verdicts."""
    surviving = ~is_palletising_error() if surviving is None else surviving
    rejected = has_reject_reason() if rejected is None else rejected
    return [F.count(F.when(surviving, F.lit(1))).alias("n"),
            F.sum(F.when(surviving, F.col("received_qty"))).alias("received"),
            F.sum(F.when(surviving, F.col("palletised_usable_qty"))).alias("palletised"),
            F.count(F.when(rejected, F.lit(1))).alias("m_part"),
            F.sum(F.when(rejected, F.col("rejected_qty"))).alias("rejected_part")]


def receipt_groups_from_counts(counts: DataFrame) -> DataFrame:
    """The receipts groups of `receipt_groups`, built from `receipt_counts`.

    Rejected rows count per delivery and SKU whatever their description, so their parts are
    summed over descriptions before the multiplication.
    """
    sku = Window.partitionBy("delivery_id", "prod_code")
    mult = F.greatest(F.sum("m_part").over(sku), F.lit(1))
    return (counts.withColumns({"mult": mult, "rejected": F.sum("rejected_part").over(sku)}).where(F.col("n") > 0)
            .select("delivery_id", "prod_code", "prod_description",
                    (F.col("received") * F.col("mult")).alias("received_qty"),
                    (F.col("palletised") * F.col("mult")).alias("palletised_usable_qty"),
                    (F.col("rejected") * F.col("n")).alias("rejected_qty")))


def agg_receipts(delivery: DataFrame, delivery_line: DataFrame) -> DataFrame:
    """Receipts per (po_id, prod_code, prod_description): window, last arrival and unit sums.

    The lines are dealt by delivery, where they are grouped and meet their header, and then by
    order line, in as many parts as their number asks for.
    """
    parts = parts_of(delivery_line)
    return agg_receipts_from_groups(delivery, receipt_groups(delivery_line, parts), parts)


def agg_receipts_from_groups(delivery: DataFrame, groups: DataFrame, parts: int | None = None) -> DataFrame:
    """Receipts per (po_id, prod_code, prod_description) from the receipts groups, dealt into `parts` if given."""
    heads = delivery.select("delivery_id", "po_id", "delivery_start_time", "delivery_end_time",
                            "delivery_date")
    received = groups.join(heads, "delivery_id", "inner")
    return ((received.repartition(parts, *LINE_KEY) if parts else received)
            .groupBy("po_id", "prod_code", "prod_description")
            .agg(F.min("delivery_start_time").alias("delivery_date_time_start"),
                 F.max("delivery_end_time").alias("delivery_date_time_end"),
                 F.max("delivery_date").alias("actual_delivery_date_time"),
                 F.sum("received_qty").alias("received_qty"),
                 F.sum("palletised_usable_qty").alias("palletised_usable_qty"),
                 F.sum("rejected_qty").alias("rejected_qty")))

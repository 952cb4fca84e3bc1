"""Rejected goods: their causes, and where quality checks will find most of them.

Causes are read from what goods-in typed, in German or English. Most bookings share few wordings, so
they are counted per wording first and only distinct wordings are searched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import distribution_centre, local_time, repair_supplier_name
from ..operators.cleaning import filter_rejections
from ..operators.facts import LINE_KEY, eligible_order_lines, join_delivery_headers
from ..rules import DE, MarketRules
from ..sources.tables import Tables, job_over_tables
from .inbound import PLANNING_DATE, supplier_fill_ratios

#: Cause and the word stems that tell it, searched without regard to case; the first that fits counts.
REJECT_CAUSES = (
    ("mould", r"mou?ld|schimm"),
    ("leakage", r"leak|spill|undicht|ausgelaufen|läuft aus"),
    ("temperature", r"temperat|too (warm|cold)|zu (warm|kalt)|thaw|aufgetaut|kühlkette|cold chain"),
    ("shelf life", r"shelf.?life|haltbar|expir|abgelaufen|\bmhd\b|best before"),
    ("wrong item", r"wrong|falsch|not ordered|nicht bestellt|mix.?up|verwechs"),
    ("damage", r"damag|besch(ä|ae)dig|broken|crush|torn|kaputt|defekt|zerbroch|zerdr(ü|ue)ckt|bruch"),
    ("quality", r"qualit|mangelhaft|rotten|faul|verdorben|spoil"),
)
#: Wordings that state no cause.
NO_CAUSE = r"^\s*(n\.?/?a\.?|none|keine?|unknown|unbekannt|[-–.?]*)\s*$"


def reject_cause(reason: str) -> Column:
    """The cause that a typed reason tells: one of REJECT_CAUSES, 'other', or 'not stated'."""
    text = F.lower(F.col(reason))
    cause = F.when(text.isNull() | text.rlike(NO_CAUSE), F.lit("not stated"))
    for name, stems in REJECT_CAUSES:
        cause = cause.when(text.rlike(stems), F.lit(name))
    return cause.otherwise(F.lit("other"))


def reject_cause_summary(tables: Tables) -> DataFrame:
    """Rejections and rejected units per cause, with the cause's share of all rejected units.

    A rejection is a booking with rejected units. `wordings` counts the reasons typed for a cause and
    `usual_wording` is the one with most units (ties: the first in text order).
    """
    typed = filter_rejections(tables.delivery_line).groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("rejections"), F.sum("rejected_qty").alias("units"))
    causes = typed.groupBy(reject_cause("reject_reason").alias("cause")).agg(
        F.sum("rejections").alias("rejections"), F.sum("units").alias("rejected_units"),
        F.count("reject_reason").alias("wordings"),
        F.min(F.struct(-F.col("units"), "reject_reason"))["reject_reason"].alias("usual_wording"))
    total = causes.agg(F.sum("rejected_units")).first()[0]
    return causes.withColumn("unit_share", F.col("rejected_units") / F.lit(total).cast("double"))


def inspection_priority(tables: Tables, as_of: datetime = PLANNING_DATE, rules: MarketRules = DE) -> DataFrame:
    """Every open order line with the units that will probably be rejected on it.

    A line is open if it was ordered before `as_of` for a window that starts then or later. Each
    supplier's share of rejected in ordered units is learned from orders whose window lies before
    `as_of`, by what had been booked until then, and pulled towards the market's as far as the
    supplier's record is noise. Lines that state no ordered units get the mean of such lines.
    """
    now = local_time(as_of)
    lines = (eligible_order_lines(tables.purchase_order, tables.po_line, rules.excluded_sku_prefixes)
             .groupBy(*LINE_KEY, repair_supplier_name("supplier").alias("supplier"), "created_at",
                      "delivery_start_time", "delivery_end_time")
             .agg(F.sum("original_expected_qty").alias("ordered_units"))
             .withColumn("ordered", F.coalesce("ordered_units", F.lit(0)).cast("double")))
    closed = lines.where((F.col("delivery_start_time") < now) & (F.col("delivery_end_time") < now))
    booked = tables.delivery_line.where(F.col("created_at") < now).select("delivery_id", "prod_code", "rejected_qty")
    rejected = (join_delivery_headers(booked, tables.delivery.select("delivery_id", "po_id"))
                .groupBy(*LINE_KEY).agg(F.sum("rejected_qty").alias("rejected_qty")))
    # A share of ordered units, like the fill ratio, so the same estimate serves.
    learned_from = closed.join(rejected, LINE_KEY, "left").select(
        "supplier", "ordered", F.coalesce("rejected_qty", F.lit(0)).cast("double").alias("accepted"))
    shares, market, mean_unstated = supplier_fill_ratios(learned_from, unknown=0.0)

    expected = (F.when(F.col("ordered") > 0, F.col("ordered") * F.coalesce("fill_ratio", F.lit(market)))
                .otherwise(F.lit(mean_unstated)))
    is_open = (F.col("created_at") < now) & (F.col("delivery_start_time") >= now)
    return lines.where(is_open).join(shares, "supplier", "left").select(
        F.col("po_id").alias("po_number"), F.col("prod_code").alias("sku_code"), distribution_centre("po_id").alias("dc"),
        F.col("delivery_start_time").alias("delivery_date_time_start"), "ordered_units",
        F.greatest(expected, F.lit(0.0)).alias("expected_rejected_units"))


reject_cause_summary_job = job_over_tables(reject_cause_summary)


def inspection_priority_job(spark: SparkSession, folder: str, as_of: datetime = PLANNING_DATE) -> DataFrame:
    """Expected rejections on the open order lines under `folder`."""
    return inspection_priority(Tables(spark, folder), as_of)

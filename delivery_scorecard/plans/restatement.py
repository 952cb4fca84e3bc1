"""What moves a published score: bookings that arrive after the week closed, and other rules.

Both jobs score every line twice in one pass. A line has no key that would let two scorecards be
joined, since repeated order lines are kept, so each line carries both sets of facts, or both
scores, in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import composite_score, extract_order_id, repair_supplier_name
from ..operators.binning import assign_bin, lookup_in_full_score, lookup_on_time_score, validated_rules
from ..operators.cleaning import exclude_internal_orders, exclude_sku_prefixes, filter_by_label
from ..operators.facts import join_delivery_headers, join_order_lines
from ..rules import DE, MarketRules
from ..sources.tables import Tables
from .de import de_scorecard, join_business_week, score_lines, to_extract_layout

#: Scores that differ by no more than this are equal.
SCORE_TOLERANCE = 0.000001


def week_closes(calendar: DataFrame) -> DataFrame:
    """When each business week closes: the midnight that ends its last day."""
    last_day = F.max(F.col("date_key").try_cast("date"))
    return calendar.groupBy("business_week").agg(F.date_add(last_day, 1).cast("timestamp_ntz").alias("closes_at"))


def facts_at_close(tables: Tables, closes: DataFrame, rules: MarketRules = DE) -> DataFrame:
    """Last arrival, damaged and out-of-spec units per (po_id, closes_at, prod_code), once over all
    rows and once (`closing_*`) over those recorded before the order's week closed.

    `closes` holds each order's closing time. It joins the delivery headers, not the lines, and the
    three kinds of rows are stacked, so one aggregation, combined before its shuffle, yields all
    six figures.
    """
    none = {"delivery_date": "timestamp_ntz", "rejected_qty": "long", "out_of_spec_qty": "double"}

    def rows(df: DataFrame, recorded: str, name: str, value: Column) -> DataFrame:
        others = [F.lit(None).cast(kind).alias(n) for n, kind in none.items() if n != name]
        return df.select("po_id", "closes_at", "prod_code", (F.col(recorded) < F.col("closes_at")).alias("in_time"),
                         value.alias(name), *others)

    heads = tables.delivery.select("delivery_id", "po_id", "delivery_date").join(closes, "po_id")
    lines = tables.delivery_line.select("delivery_id", "prod_code", "created_at")
    stock = filter_by_label(tables.stock_adjustment, "stock_sla_reason", rules.damaged_label)
    checks = filter_by_label(tables.qc_sample, "vm_check_description", rules.scorecard_check_label)
    stacked = (
        rows(join_delivery_headers(lines, heads), "created_at", "delivery_date", F.col("delivery_date"))
        .unionByName(rows(stock.join(closes, "po_id"), "created_at", "rejected_qty", F.col("from_value") - F.col("to_value")))
        .unionByName(rows(checks.withColumn("po_id", extract_order_id("sample_delivery_id")).join(closes, "po_id"),
                          "checked_at", "out_of_spec_qty", F.col("vm_check_value"))))
    aggregates = {"delivery_date": F.max, "rejected_qty": F.sum, "out_of_spec_qty": F.sum}
    return stacked.groupBy("po_id", "closes_at", "prod_code").agg(
        *[f(n).alias(n) for n, f in aggregates.items()],
        *[f(F.when(F.col("in_time"), F.col(n))).alias(f"closing_{n}") for n, f in aggregates.items()])


def week_close_restatement(tables: Tables, rules: MarketRules = DE) -> DataFrame:
    """Per supplier and business week, the mean score as the week closed and as it stands today, and
    how many lines were restated in between.

    At its close a line is scored by the delivery lines and stock movements created, and the quality
    samples checked, before the midnight that ends its own week. Text is compared exactly and NULL
    suppliers form a group. A mean over no scores is NULL; a missing score differs from every number.
    """
    score_rules = validated_rules(tables)
    orders = join_business_week(exclude_internal_orders(tables.purchase_order), tables.business_calendar,
                                "delivery_start_time", rules.week_shift_days, rules.calendar_cutoff)
    orders = orders.join(week_closes(tables.business_calendar), "business_week")
    facts = facts_at_close(tables, orders.select("po_id", "closes_at").distinct(), rules)
    lines = (join_order_lines(orders, exclude_sku_prefixes(tables.po_line, rules.excluded_sku_prefixes))
             .join(facts, ["po_id", "closes_at", "prod_code"], "left"))

    closing = ["closing_delivery_date", "closing_rejected_qty", "closing_out_of_spec_qty"]
    laid_out = to_extract_layout(lines, "business_week", *closing)
    facts_of_line = ["actual_delivery_date_time", "rejected_units", "out_of_spec_units"]
    today = score_lines(laid_out, score_rules, rules).select(*laid_out.columns, F.col("composite_score").alias("current_score"))
    then = score_lines(today.drop(*facts_of_line).withColumnsRenamed(dict(zip(closing, facts_of_line))), score_rules, rules)

    before, now = F.col("composite_score"), F.col("current_score")
    restated = F.coalesce(F.abs(before - now) > SCORE_TOLERANCE, before.isNull() != now.isNull())
    return (then.groupBy(repair_supplier_name("supplier").alias("supplier"), "business_week")
            .agg(F.count(F.lit(1)).alias("line_count"), F.avg(before).alias("avg_closing_score"),
                 F.avg(now).alias("avg_current_score"), F.count_if(restated).alias("restated_lines")))


def rule_change_impact(tables: Tables, ot_name: str = "uk_ot_scores", if_name: str = "uk_if_scores",
                       rules: MarketRules = DE) -> DataFrame:
    """Per supplier, how scores would move if the named pair of rule tables replaced the current one.

    The scorecard is made once; its time deviations and fill ratios are then looked up in the
    proposed tables as well. `rescored_lines` changed their on-time or in-full score (NULL differs
    from every number), and both means cover the `comparable_lines`, which have a composite both times.
    """
    proposed = validated_rules(tables, ot_name, if_name)
    current = de_scorecard(tables, rules).withColumnsRenamed(
        {"ot_score": "current_ot", "if_score": "current_if", "composite_score": "current_score"})
    df = (current.withColumn("ot_bin", assign_bin(F.col("time_dev_hours"), proposed.ot_bins))
          .withColumn("if_bin", assign_bin(F.col("delivered_perc"), proposed.if_bins)))
    df = lookup_in_full_score(lookup_on_time_score(df, proposed.ot_scores), proposed.if_scores)
    df = df.withColumn("ot_score", F.when(F.col("total_received_units") == 0, F.lit(0.0)).otherwise(F.col("ot_score")))
    df = df.withColumn("proposed_score", composite_score("ot_score", "if_score", "iq_score", rules.weights))
    same = F.col("ot_score").eqNullSafe(F.col("current_ot")) & F.col("if_score").eqNullSafe(F.col("current_if"))
    both = F.col("current_score").isNotNull() & F.col("proposed_score").isNotNull()
    return df.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(~same).alias("rescored_lines"),
        F.count_if(both).alias("comparable_lines"),
        F.avg(F.when(both, F.col("current_score"))).alias("avg_current_score"),
        F.avg(F.when(both, F.col("proposed_score"))).alias("avg_proposed_score"))


def week_close_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closing against current supplier scores from the tables under `folder`."""
    return week_close_restatement(Tables(spark, folder))


def rule_change_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier scores under the receipts market's rule tables against the current ones."""
    return rule_change_impact(Tables(spark, folder))

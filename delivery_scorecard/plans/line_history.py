"""Every state a scored order line has been in, with its period of validity.

Each refresh replaces the scorecard, but the tables record when every booking was made, so all
earlier states can be worked out again. A line's facts are running figures over its bookings in the
order of recording: one window pass over lines and recording times, whatever the number of states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import extract_order_id
from ..operators.binning import validated_rules
from ..operators.cleaning import filter_by_label
from ..operators.facts import LINE_KEY, eligible_order_lines, join_delivery_headers
from ..rules import DE, MarketRules
from ..sources.tables import Tables, job_over_tables
from .de import join_business_week, score_lines, to_extract_layout

#: Changes of out-of-spec units up to this are none.
UNIT_TOLERANCE = 0.000001


def recorded_facts(tables: Tables, rules: MarketRules = DE) -> DataFrame:
    """The arrival, damaged or out-of-spec units of every booking for an order line, with the time
    when it was recorded (`recorded_at`)."""
    none = {"delivery_date": "timestamp_ntz", "rejected_qty": "long", "out_of_spec_qty": "double"}

    def rows(df: DataFrame, recorded: str, name: str, value: Column) -> DataFrame:
        facts = [(value if n == name else F.lit(None).cast(kind)).alias(n) for n, kind in none.items()]
        return df.select(*LINE_KEY, F.col(recorded).alias("recorded_at"), *facts)

    arrivals = join_delivery_headers(tables.delivery_line.select("delivery_id", "prod_code", "created_at"),
                                     tables.delivery.select("delivery_id", "po_id", "delivery_date"))
    stock = filter_by_label(tables.stock_adjustment, "stock_sla_reason", rules.damaged_label)
    checks = filter_by_label(tables.qc_sample, "vm_check_description", rules.scorecard_check_label)
    stacked = (rows(arrivals, "created_at", "delivery_date", F.col("delivery_date"))
               .unionByName(rows(stock, "created_at", "rejected_qty", F.col("from_value") - F.col("to_value")))
               .unionByName(rows(checks.withColumn("po_id", extract_order_id("sample_delivery_id")), "checked_at",
                                 "out_of_spec_qty", F.col("vm_check_value"))))
    return stacked.where(F.col("po_id").isNotNull() & F.col("prod_code").isNotNull())


def line_states(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Each row of `lines` once per period of its line, with the facts that held unchanged from
    `valid_from` to `valid_to`.

    A line starts with nothing arrived, damaged or out of spec (NULL facts and `valid_from`) and its
    last period is open (`valid_to` is NULL). A state that comes back later is a period of its own.
    """
    in_order = Window.partitionBy(*LINE_KEY).orderBy(F.col("recorded_at").asc_nulls_first())
    # Bookings of one time count together, so only the first of them can change the state.
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = facts.select(
        *LINE_KEY, "recorded_at", F.max("delivery_date").over(so_far).alias("delivery_date"),
        F.coalesce(F.sum("rejected_qty").over(so_far), F.lit(0)).alias("rejected_qty"),
        F.coalesce(F.sum("out_of_spec_qty").over(so_far), F.lit(0.0)).alias("out_of_spec_qty"),
        F.row_number().over(in_order).alias("booking"))

    def before(name: str, at_first: float | None = None) -> Column:
        return F.lag(name, 1, at_first).over(in_order)

    changed = ((F.col("recorded_at").isNull() & (F.col("booking") == 1))
               | ~F.col("delivery_date").eqNullSafe(before("delivery_date"))
               | (F.col("rejected_qty") != before("rejected_qty", 0))
               | (F.abs(F.col("out_of_spec_qty") - before("out_of_spec_qty", 0.0)) > UNIT_TOLERANCE))
    changes = (running.withColumn("changed", changed).where("changed").drop("changed", "booking")
               .withColumns({"next_change": F.lead("recorded_at").over(in_order), "change": F.row_number().over(in_order)}))
    # A line's first change begins a period and ends the one before it, in which the line started.
    begins = F.when(F.col("change") == 1, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    periods = lines.join(changes, LINE_KEY, "left").withColumn("begins", F.explode(begins))
    return periods.select(
        *lines.columns, *[F.when(F.col("begins"), F.col(n)).alias(n) for n in ("delivery_date", "rejected_qty", "out_of_spec_qty")],
        F.when(F.col("begins"), F.col("recorded_at")).alias("valid_from"),
        F.when(F.col("begins"), F.col("next_change")).otherwise(F.col("recorded_at")).alias("valid_to"))


def scorecard_line_history(tables: Tables, rules: MarketRules = DE) -> DataFrame:
    """One row per scored order line and unbroken period with the same arrival, damaged and
    out-of-spec units, with the mean composite score of the line's rows in that period.

    The state at a time is what the scorecard would have shown over the delivery lines and stock
    movements created, and the quality samples checked, until then. Repeated rows of a line share
    its periods. A mean over no scores is NULL.
    """
    score_rules = validated_rules(tables)
    lines = join_business_week(eligible_order_lines(tables.purchase_order, tables.po_line, rules.excluded_sku_prefixes),
                               tables.business_calendar, "delivery_start_time", rules.week_shift_days, rules.calendar_cutoff)
    periods = line_states(lines, recorded_facts(tables, rules))
    scored = score_lines(to_extract_layout(periods, "valid_from", "valid_to"), score_rules, rules)
    return scored.groupBy("po_number", "sku_code", "valid_from", "valid_to", "actual_delivery_date_time", "rejected_units",
                          "out_of_spec_units").agg(F.avg("composite_score").alias("avg_composite_score"))


scorecard_line_history_job = job_over_tables(scorecard_line_history)

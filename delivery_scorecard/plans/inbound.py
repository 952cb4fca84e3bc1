"""Units to expect at goods-in: what open orders will bring per distribution centre and day.

Suppliers deliver less than ordered, some more so than others. Each supplier's fill ratio, accepted
over ordered units, is learned from closed lines and pulled towards the market's ratio as far as its
own record is noise: with `noise` the variance of a supplier's ratio as its lines scatter, and
`spread` the variance of true ratios between suppliers, it keeps spread / (spread + noise) of its
distance from the market. Everything is estimated from six sums per supplier in one aggregation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import distribution_centre, local_time, repair_supplier_name
from ..operators.facts import eligible_order_lines
from ..rules import DE, MarketRules
from ..sources.tables import Tables

#: Start of the half-year that the scheduled job plans for.
PLANNING_DATE = datetime(2021, 7, 1)


def supplier_fill_ratios(closed_lines: DataFrame, unknown: float = 1.0) -> tuple[DataFrame, float, float]:
    """Forecast fill ratio per supplier, the market's ratio, and the mean accepted units of lines
    that state no ordered units.

    `closed_lines` has supplier, ordered and accepted units; missing accepted units count as none.
    Without closed lines the market's ratio is `unknown` and the mean 0.
    """
    stated = F.col("ordered") > 0
    a, o = F.when(stated, F.col("accepted")), F.when(stated, F.col("ordered"))
    per_supplier = closed_lines.groupBy("supplier").agg(
        F.sum(a).alias("a"), F.sum(o).alias("o"), F.sum(a * a).alias("aa"), F.sum(a * o).alias("ao"), F.sum(o * o).alias("oo"),
        F.sum(F.when(~stated, F.col("accepted"))).alias("unstated"), F.count_if(~stated).alias("unstated_lines"))
    total = per_supplier.agg(*[F.sum(c).alias(c) for c in ("a", "o", "unstated", "unstated_lines")]).first()
    market = total["a"] / total["o"] if total["o"] else unknown
    mean_unstated = total["unstated"] / total["unstated_lines"] if total["unstated_lines"] else 0.0

    ratio = F.col("a") / F.col("o")
    scatter = F.col("aa") - 2 * ratio * F.col("ao") + ratio * ratio * F.col("oo")
    ratios = per_supplier.where("o > 0").select("supplier", "o", ratio.alias("ratio"), (scatter / (F.col("o") * F.col("o"))).alias("noise"))
    # Suppliers weigh by their units, so that the many small ones do not drown the estimate.
    off = F.col("ratio") - F.lit(market)
    spread = ratios.agg((F.sum(F.col("o") * (off * off - F.col("noise"))) / F.sum("o")).alias("spread")).first()["spread"]
    spread = max(spread or 0.0, 0.0)
    kept = F.coalesce(F.try_divide(F.lit(spread), F.lit(spread) + F.col("noise")), F.lit(0.0))
    return ratios.select("supplier", (F.lit(market) + kept * off).alias("fill_ratio")), market, mean_unstated


def inbound_units_forecast(tables: Tables, as_of: datetime = PLANNING_DATE, rules: MarketRules = DE) -> DataFrame:
    """Open orders, ordered units and expected units per distribution centre and window day.

    A line is open if it was ordered before `as_of` for a window that starts then or later. Only
    lines whose whole window lies before `as_of` are learned from; what was accepted on any other
    line does not enter. Suppliers without closed lines, or without a name, follow the market.
    Lines without ordered units are expected to bring what such lines brought on average.
    """
    now = local_time(as_of)
    lines = eligible_order_lines(tables.purchase_order, tables.po_line, rules.excluded_sku_prefixes).select(
        "po_id", repair_supplier_name("supplier").alias("supplier"), "created_at", "delivery_start_time", "delivery_end_time",
        F.col("original_expected_qty").alias("ordered_units"),
        F.coalesce("original_expected_qty", F.lit(0)).cast("double").alias("ordered"),
        F.coalesce("accepted_qty", F.lit(0)).cast("double").alias("accepted"))
    closed = lines.where((F.col("delivery_start_time") < now) & (F.col("delivery_end_time") < now))
    ratios, market, mean_unstated = supplier_fill_ratios(closed)

    is_open = (F.col("created_at") < now) & (F.col("delivery_start_time") >= now)
    expected = (F.when(F.col("ordered") > 0, F.col("ordered") * F.coalesce("fill_ratio", F.lit(market)))
                .otherwise(F.lit(mean_unstated)))
    per_order = (lines.where(is_open).drop("accepted").join(ratios, "supplier", "left")
                 .groupBy(distribution_centre("po_id").alias("dc"), F.to_date("delivery_start_time").alias("window_date"), "po_id")
                 .agg(F.sum("ordered_units").alias("ordered_units"), F.sum(F.greatest(expected, F.lit(0.0))).alias("expected_units")))
    return per_order.groupBy("dc", "window_date").agg(
        F.count("po_id").alias("open_orders"), F.sum("ordered_units").alias("ordered_units"),
        F.sum("expected_units").alias("expected_units"))


def inbound_units_forecast_job(spark: SparkSession, folder: str, as_of: datetime = PLANNING_DATE) -> DataFrame:
    """Inbound units per centre and day from the open orders under `folder`."""
    return inbound_units_forecast(Tables(spark, folder), as_of)

"""Supplier lateness forecast: how likely each supplier's next deliveries are to arrive late.

The model is an empirical-Bayes rate with time decay, computed entirely by aggregations:

* every arrived delivery of an order is an outcome (late when it arrived after its slot end),
  weighted by 0.5 ** (age in days / half-life) so recent behaviour counts more;
* the forecast of a supplier is its weighted late count plus `prior_strength` pseudo-deliveries
  at the market-wide weighted late rate, over its weighted delivery count plus the same
  pseudo-deliveries. Suppliers with little history shrink towards the market rate, suppliers
  with much history follow their own record.
* unless given, the prior strength is estimated from the data by the method of moments: the
  spread of the suppliers' own late rates beyond what binomial noise explains is the spread of
  their true rates, and a beta prior with that spread has strength p(1 - p) / spread - 1. With
  no spread beyond noise the forecast is the market rate.

`forecast_holdout` measures the forecast on deliveries after a cutoff that it has not seen,
against the market-wide rate as a baseline (Brier score and log loss).
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exact_hours_between, local_time, repair_supplier_name, time_deviation
from ..sources.sinks import checkpoint_root
from ..sources.tables import Tables

# Days after which a delivery counts half as much as one arriving today.
HALF_LIFE_DAYS = 56.0

FORECAST_COLUMNS = ("supplier", "deliveries", "late_deliveries", "late_rate", "weighted_deliveries",
                    "late_probability", "last_arrival", "as_of")


def delivery_outcomes(tables: Tables) -> DataFrame:
    """Arrived deliveries with a slot end, their supplier (repaired name), size and lateness.

    Size is the number of delivery line rows and received units of the delivery; the lines are
    aggregated per delivery before the join, so a large delivery is never gathered in one task.
    """
    po = tables.purchase_order.select("po_id", repair_supplier_name("supplier").alias("supplier"))
    size = (tables.delivery_line.groupBy("delivery_id")
            .agg(F.count(F.lit(1)).alias("line_rows"), F.sum("received_qty").alias("received_units")))
    d = tables.delivery.where(F.col("delivery_date").isNotNull() & F.col("delivery_end_time").isNotNull())
    dev = time_deviation("delivery_date", "delivery_start_time", "delivery_end_time")
    return (d.join(po, "po_id", "inner").join(size, "delivery_id", "left")
            .select("delivery_id", "po_id", "supplier", F.col("delivery_date").alias("arrival"),
                    "line_rows", "received_units",
                    (dev > 0).cast("int").alias("late")))


def _decay(arrival: Column, as_of: datetime, half_life_days: float) -> Column:
    age = F.greatest(F.datediff(local_time(as_of), arrival), F.lit(0))
    return F.pow(F.lit(0.5), age / F.lit(half_life_days))


def estimate_prior_strength(per_supplier: DataFrame) -> float:
    """Method-of-moments strength of the beta prior over the suppliers' late rates.

    Over suppliers with deliveries, the variance of their raw late rates minus the mean binomial
    variance p(1 - p) / n is the variance of the true rates; the strength is p(1 - p) over that
    variance, minus one. Where the suppliers do not differ it is infinite: the market rate holds
    for all; p is the plain late share. One aggregation over one row per supplier.
    """
    rate = F.col("late_deliveries") / F.col("deliveries")
    row = per_supplier.where(F.col("deliveries") > 0).agg(
        F.var_pop(rate).alias("spread"), F.avg(1 / F.col("deliveries")).alias("noise"),
        (F.sum("late_deliveries") / F.sum("deliveries")).alias("share")).first()
    if row["spread"] is None:
        return math.inf
    pq = row["share"] * (1.0 - row["share"])
    between = row["spread"] - pq * row["noise"]
    if between <= 0.0:
        return math.inf
    return max(pq / between - 1.0, 0.0)


def fit_lateness(outcomes: DataFrame, as_of: datetime, half_life_days: float = HALF_LIFE_DAYS,
                 prior_strength: float | None = None) -> tuple[DataFrame, float]:
    """Per-supplier forecast from outcomes up to `as_of`, and the market-wide weighted rate.

    Without `prior_strength` it is estimated from the same outcomes.
    """
    w = _decay(F.col("arrival"), as_of, half_life_days)
    weighted = outcomes.where(F.col("arrival") <= local_time(as_of)).withColumn("w", w)
    total = weighted.agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("late")).alias("wl")).first()
    market = float(total["wl"] / total["w"]) if total["w"] else 0.0
    per_supplier = (weighted.groupBy("supplier")
                    .agg(F.count(F.lit(1)).alias("deliveries"),
                         F.sum("late").alias("late_deliveries"),
                         F.sum("w").alias("weighted_deliveries"),
                         F.sum(F.col("w") * F.col("late")).alias("weighted_late"),
                         F.max("arrival").alias("last_arrival")))
    if prior_strength is None:
        checkpoint_root(outcomes.sparkSession)
        per_supplier = per_supplier.checkpoint()
        prior_strength = estimate_prior_strength(per_supplier)
    k = F.lit(prior_strength)
    own = (F.col("weighted_late") + k * F.lit(market)) / (F.col("weighted_deliveries") + k)
    forecast = per_supplier.select(
        "supplier", "deliveries", "late_deliveries",
        (F.col("late_deliveries") / F.col("deliveries")).alias("late_rate"),
        "weighted_deliveries",
        (F.lit(market) if math.isinf(prior_strength) else own).alias("late_probability"),
        "last_arrival",
        local_time(as_of).alias("as_of"))
    return forecast, market


def supplier_lateness_forecast(tables: Tables, as_of: datetime | None = None,
                               half_life_days: float = HALF_LIFE_DAYS,
                               prior_strength: float | None = None) -> DataFrame:
    """Late probability of each supplier's next delivery, learnt from all deliveries up to
    `as_of` (default: the latest arrival on record)."""
    outcomes = delivery_outcomes(tables)
    if as_of is None:
        as_of = outcomes.agg(F.max("arrival")).first()[0]
    forecast, _ = fit_lateness(outcomes, as_of, half_life_days, prior_strength)
    return forecast.select(*FORECAST_COLUMNS)


def forecast_holdout(tables: Tables, cutoff: datetime, half_life_days: float = HALF_LIFE_DAYS,
                     prior_strength: float | None = None) -> DataFrame:
    """Fit on deliveries up to `cutoff`, score the deliveries after it.

    One row: held-out deliveries, their late share, and Brier score and log loss of the
    forecast and of the market-wide rate (suppliers unseen before the cutoff get that rate).
    """
    outcomes = delivery_outcomes(tables)
    forecast, market = fit_lateness(outcomes, cutoff, half_life_days, prior_strength)
    test = outcomes.where(F.col("arrival") > local_time(cutoff))
    scored = (test.join(forecast.select("supplier", "late_probability"), "supplier", "left")
              .withColumn("p", F.coalesce("late_probability", F.lit(market)))
              .withColumn("b", F.lit(market)))
    eps = F.lit(1e-9)

    def logloss(p: str) -> Column:
        q = F.least(F.greatest(F.col(p), eps), F.lit(1.0) - eps)
        return -(F.col("late") * F.log(q) + (F.lit(1) - F.col("late")) * F.log(F.lit(1.0) - q))

    return scored.agg(
        F.count(F.lit(1)).alias("holdout_deliveries"),
        F.avg("late").alias("holdout_late_share"),
        F.avg(F.pow(F.col("p") - F.col("late"), 2)).alias("brier_forecast"),
        F.avg(F.pow(F.col("b") - F.col("late"), 2)).alias("brier_market_rate"),
        F.avg(logloss("p")).alias("logloss_forecast"),
        F.avg(logloss("b")).alias("logloss_market_rate"),
    )


def supplier_lateness_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast from all deliveries under `folder`."""
    return supplier_lateness_forecast(Tables(spark, folder))


def supplier_lateness_forecast_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out check of the forecast: fit on deliveries up to the 80 % arrival cut of the
    tables under `folder`, score the later ones."""
    tables = Tables(spark, folder)
    cutoff = delivery_outcomes(tables).agg(F.percentile_approx("arrival", 0.8)).first()[0]
    return forecast_holdout(tables, cutoff)


def supplier_lead_time(tables: Tables) -> DataFrame:
    """Per supplier: orders that arrived, their deliveries, and the lead time in hours from
    raising the order to its first arrival (minimum, mean, maximum).

    Deliveries are reduced to one row per order before they meet the orders.
    """
    first = (tables.delivery.where(F.col("delivery_date").isNotNull() & F.col("po_id").isNotNull())
             .groupBy("po_id").agg(F.min("delivery_date").alias("first_arrival"),
                                   F.count(F.lit(1)).alias("deliveries")))
    po = tables.purchase_order.select("po_id", repair_supplier_name("supplier").alias("supplier"), "created_at")
    lead = (po.join(first, "po_id", "inner")
            .withColumn("lead_hours", exact_hours_between("created_at", "first_arrival")))
    return lead.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("deliveries").alias("deliveries"),
        F.min("lead_hours").alias("min_lead_hours"),
        F.avg("lead_hours").alias("avg_lead_hours"),
        F.max("lead_hours").alias("max_lead_hours"))


def supplier_lead_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lead times per supplier from the tables under `folder`."""
    return supplier_lead_time(Tables(spark, folder))


# Reference SQL (DuckDB dialect) of the lead times.
SUPPLIER_LEAD_TIME_SQL = """
WITH f AS (
  SELECT po_id, min(delivery_date) AS first_arrival, count(*) AS deliveries
  FROM delivery WHERE delivery_date IS NOT NULL AND po_id IS NOT NULL GROUP BY po_id),
l AS (
  SELECT replace(replace(replace(p.supplier, 'Ã¼', 'ü'), 'Ã¤', 'ä'), 'Â´', '''') AS supplier,
         f.deliveries,
         (epoch_us(f.first_arrival) - epoch_us(p.created_at)) / 3600000000.0 AS lead_hours
  FROM purchase_order p JOIN f ON p.po_id = f.po_id)
SELECT supplier, count(*) AS orders, sum(deliveries) AS deliveries, min(lead_hours) AS min_lead_hours,
       avg(lead_hours) AS avg_lead_hours, max(lead_hours) AS max_lead_hours
FROM l GROUP BY supplier"""

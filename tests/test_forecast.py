"""Lateness forecast: the Spark aggregation equals a direct computation of the same formula,
and on held-out later deliveries it does no worse than the market-wide rate."""

from __future__ import annotations

import math

import pytest
from datetime import datetime

from pyspark.sql import functions as F

from delivery_scorecard.plans import forecast as fc
from delivery_scorecard.sources.tables import Tables

from .compare import assert_same_rows, duck


def test_forecast_matches_direct_computation(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.001"))
    outcomes = fc.delivery_outcomes(tables).select("supplier", "arrival", "late").collect()
    as_of = max(o["arrival"] for o in outcomes)
    w = [(o["supplier"], 0.5 ** (max((as_of.date() - o["arrival"].date()).days, 0) / fc.HALF_LIFE_DAYS),
          o["late"]) for o in outcomes]
    market = sum(x * y for _, x, y in w) / sum(x for _, x, y in w)
    per = {}
    for s, x, y in w:
        a = per.setdefault(s, [0.0, 0.0, 0, 0])
        a[0] += x
        a[1] += x * y
        a[2] += 1
        a[3] += y
    strength = 20.0
    expected = {s: (wl + strength * market) / (wn + strength) for s, (wn, wl, _, _) in per.items()}
    got = {r["supplier"]: r["late_probability"]
           for r in fc.supplier_lateness_forecast(tables, prior_strength=strength).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[s], expected[s], rel_tol=1e-9) for s in got)

    # The estimated strength: variance of raw rates beyond binomial noise, by direct computation.
    share = sum(late for *_, late in per.values()) / len(w)
    pq = share * (1 - share)
    rates = [late / n for _, _, n, late in per.values()]
    mean = sum(rates) / len(rates)
    spread = sum((r - mean) ** 2 for r in rates) / len(rates)
    noise = sum(pq / n for _, _, n, _ in per.values()) / len(per)
    between = spread - noise
    k = 1e12 if between <= 0 else max(pq / between - 1, 0)
    estimated = {s: (wl + k * market) / (wn + k) for s, (wn, wl, _, _) in per.items()}
    got = {r["supplier"]: r["late_probability"] for r in fc.supplier_lateness_forecast(tables).collect()}
    assert got == pytest.approx(estimated, rel=1e-6, abs=1e-9)


def test_forecast_holds_up_on_later_deliveries(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.01"))
    cutoff = fc.delivery_outcomes(tables).agg(F.percentile_approx("arrival", 0.8)).first()[0]
    r = fc.forecast_holdout(tables, cutoff).first()
    assert r["holdout_deliveries"] > 0
    assert 0.0 <= r["brier_forecast"] <= 1.0
    assert r["brier_forecast"] <= r["brier_market_rate"] * 1.02
    assert isinstance(cutoff, datetime)


def test_lead_time_matches_sql(spark, data_root):
    folder = data_root / "odd"
    got = fc.supplier_lead_time(Tables(spark, str(folder)))
    assert assert_same_rows(got, duck(folder), fc.SUPPLIER_LEAD_TIME_SQL) > 0

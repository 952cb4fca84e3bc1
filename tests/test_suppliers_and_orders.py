"""Supplier ids and reports, order timelines and the inbound forecast."""

from __future__ import annotations

import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from delivery_scorecard.functions import local_time
from delivery_scorecard.plans.inbound import PLANNING_DATE, inbound_units_forecast
from delivery_scorecard.plans.suppliers import (
    SUPPLIER_MASTER_MATCH_SQL,
    supplier_master_match,
    supplier_master_match_job,
    unmatched_names,
)
from delivery_scorecard.plans.timeline import ORDER_TIMELINE_SQL, order_timeline, order_timeline_job
from delivery_scorecard.schemas import ALL_TABLES
from delivery_scorecard.sources.sinks import lake_root
from delivery_scorecard.sources.tables import Tables

from .compare import assert_same_frames, assert_same_rows, duck


def made_up(spark, **rows) -> Tables:
    """Tables of rows made up for a test; short rows are filled up with NULL, tables not named are empty."""
    filled = {n: [r + (None,) * (len(s) - len(r)) for r in rows.get(n, [])] for n, s in ALL_TABLES.items()}
    return Tables(spark, overrides={n: spark.createDataFrame(r, ALL_TABLES[n]) for n, r in filled.items()})


def test_orders_match_the_master_as_in_sql(spark, data_root):
    folder = data_root / "odd"
    matches = supplier_master_match_job(spark, str(folder))
    assert assert_same_rows(matches, duck(folder), SUPPLIER_MASTER_MATCH_SQL) > 0
    worklist = spark.read.parquet(f"{lake_root(spark)}/supplier_worklist")
    assert worklist.agg(F.sum("order_count")).first()[0] == matches.where("match_count = 0 and supplier is not null").count() > 0


def test_spellings_share_an_id_and_never_double_an_order(spark):
    tables = made_up(spark, purchase_order=[("1", " MÃ¼ller´s"), ("2", "müllerÂ´s "), ("3", "Müller's (inaktiv)"), ("4", None), ("5", "MÜLLER'S (INAKTIV) ")],
                     supplier_master=[(9, "Müller's", "DE"), (7, "MÜLLER´S", None), (8, None, "DE")])
    matches = supplier_master_match(tables)
    assert sorted(map(tuple, matches.drop("supplier").collect())) == [("1", 7, None, 2), ("2", 7, None, 2), ("3", None, None, 0), ("4", None, None, 0),
                                                                      ("5", None, None, 0)]
    assert list(map(tuple, unmatched_names(matches).collect())) == [("müller's (inaktiv)", 2)]


def test_timeline_matches_sql(spark, data_root):
    folder = data_root / "odd"
    assert assert_same_rows(order_timeline_job(spark, str(folder)), duck(folder), ORDER_TIMELINE_SQL) > 0


def test_events_at_one_time_show_one_sum(spark):
    t = [datetime(2020, 1, d) for d in range(1, 5)]
    line = ("x", "d")
    tables = made_up(spark, purchase_order=[("A_O1", "s", None, None, None, t[0])], delivery=[(1, "A_O1", None, None, t[1]), (2, "B_O1", None, None, t[1])],
                     delivery_line=[(1, *line, 5, None, None, None, t[1]), (1, *line, 7, None, None, None, t[1]), (1, *line, None, None, None, None, t[3]),
                                    (2, *line, 99, None, None, None, t[1])],
                     stock_adjustment=[("A_O1", "x", 3, None, None, t[2]), (None, "x", 3, 1, None, t[2])], qc_sample=[("A_O1-1", "x", 1.5, None, t[0])])
    got = sorted((r["event_time"].day, r["event_type"], r["quantity"], r["received_so_far"]) for r in order_timeline(tables).fillna(-1.0, ["quantity"]).collect())
    assert got == [(1, "checked", 1.5, 0), (1, "raised", -1.0, 0), (2, "arrived", -1.0, 12), (2, "booked", 5.0, 12), (2, "booked", 7.0, 12),
                   (3, "stock", -1.0, 12), (4, "booked", -1.0, 12)]


def test_forecast_learns_only_from_closed_lines_and_beats_ordered_units(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.1"))
    now = local_time(PLANNING_DATE)
    forecast = inbound_units_forecast(tables)
    orders = tables.purchase_order.where((F.col("delivery_start_time") < now) & (F.col("delivery_end_time") < now)).select("po_id", F.lit(True).alias("closed"))
    hidden = (tables.po_line.join(orders, "po_id", "left")
              .withColumn("accepted_qty", F.when(F.col("closed"), F.col("accepted_qty")).otherwise(F.lit(10**6))).drop("closed"))
    assert assert_same_frames(inbound_units_forecast(tables.with_tables(po_line=hidden)), forecast) > 0

    total = forecast.agg(F.sum("open_orders"), F.sum("ordered_units"), F.sum("expected_units")).first()
    open_orders = tables.purchase_order.where((F.col("po_type") != "INTERNAL PO") & (F.col("created_at") < now) & (F.col("delivery_start_time") >= now))
    accepted = (tables.po_line.where(~F.substring("prod_code", 1, 3).isin("VPM", "VBM", "OTH", "SRY")).join(open_orders, "po_id")
                .agg(F.countDistinct("po_id"), F.sum("accepted_qty")).first())
    assert total[0] == accepted[0] >= 200
    assert abs(total[2] - accepted[1]) < 0.2 * abs(total[1] - accepted[1])


def test_forecast_on_rows_worked_by_hand(spark):
    past, future = datetime(2021, 6, 1), datetime(2021, 7, 2)
    tables = made_up(spark, purchase_order=[("2101BX1", "s", "STANDARD", past, past, past), ("2101BX2", "s", "STANDARD", future, future, past),
                                            ("2101BX3", None, "STANDARD", future, future, past), ("2101BX4", "s", "STANDARD", future, None, future)],
                     po_line=[("2101BX1", "DRY-1", 10, 5), ("2101BX1", "DRY-2", 30, 15), ("2101BX1", "DRY-3", None, 4), ("2101BX2", "DRY-1", 8, 8),
                              ("2101BX3", "DRY-1", None, 9), ("2101BX4", "DRY-1", 50, 9)])
    row, = inbound_units_forecast(tables).collect()
    assert tuple(row)[:4] == ("BX", future.date(), 2, 8) and row["expected_units"] == pytest.approx(8 * 0.5 + 4)
    nothing_known = tables.with_tables(po_line=tables.po_line.where("po_id != '2101BX1'"))
    assert inbound_units_forecast(nothing_known).first()["expected_units"] == 8.0

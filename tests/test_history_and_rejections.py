"""Line histories, restored tables, rejections and unmatched samples."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from delivery_scorecard.functions import local_time
from delivery_scorecard.plans import data_quality as q
from delivery_scorecard.plans.inbound import PLANNING_DATE
from delivery_scorecard.plans.line_history import scorecard_line_history
from delivery_scorecard.plans.rejections import inspection_priority, reject_cause_summary
from delivery_scorecard.sources.tables import Tables

from .compare import assert_same_frames, assert_same_rows, duck
from .test_suppliers_and_orders import made_up

STATE = ["actual_delivery_date_time", "rejected_units", "out_of_spec_units"]


def test_a_state_that_returns_is_a_period_of_its_own(spark, data_root):
    t = [datetime(2020, 1, d) for d in range(1, 9)]
    rules = Tables(spark, str(data_root / "odd"))
    damage = "Ware beschaedigt"
    tables = made_up(spark, purchase_order=[("2001BX_O1", "s", "STANDARD", t[2], t[3], t[0])], po_line=[("2001BX_O1", "DRY-1", 10, 5)] * 2,
                     stock_adjustment=[("2001BX_O1", "DRY-1", 3, 0, damage, t[4]), ("2001BX_O1", "DRY-1", 0, 3, damage, t[5]),
                                       ("2001BX_O1", "DRY-1", 4, 4, damage, t[6])])
    tables = tables.with_tables(**{n: rules[n] for n in ("business_calendar", "ot_scores", "if_scores")})
    periods = scorecard_line_history(tables).orderBy(F.col("valid_from").asc_nulls_first()).collect()
    assert [(p["valid_from"], p["valid_to"], p["rejected_units"]) for p in periods] == [(None, t[4], 0), (t[4], t[5], 3), (t[5], None, 0)]


def test_history_of_lines_without_bookings_or_with_several_at_one_time(spark, data_root):
    t = [datetime(2020, 1, d) for d in range(1, 9)]
    rules = Tables(spark, str(data_root / "odd"))
    damage, order = "Ware beschaedigt", "2001BX_O1"
    tables = made_up(spark, purchase_order=[(order, "s", "STANDARD", t[2], t[3], t[0])], po_line=[(order, s, 10, 5) for s in ("DRY-1", "DRY-2", "DRY-3", "DRY-3", "DRY-4")],
                     stock_adjustment=[(order, "DRY-1", 3, 0, damage, t[4]), (order, "DRY-1", 0, 3, damage, t[4]),
                                       (order, "DRY-3", 2, 0, damage, t[5]), (order, "DRY-3", 1, 0, damage, t[5]), (order, "DRY-3", 5, 5, damage, t[6]),
                                       (order, "DRY-4", 4, 0, damage, None), (order, "DRY-4", 1, 0, damage, None), (order, "DRY-4", 2, 0, damage, t[5]),
                                       (order, "DRY-9", 3, 0, damage, t[4]), (None, "DRY-1", 3, 0, damage, t[4]), (order, None, 3, 0, damage, t[4])])
    tables = tables.with_tables(**{n: rules[n] for n in ("business_calendar", "ot_scores", "if_scores")})
    history = scorecard_line_history(tables)
    periods = Counter((p["sku_code"], p["valid_from"], p["valid_to"], p["rejected_units"]) for p in history.collect())
    assert periods == Counter([("DRY-1", None, None, 0), ("DRY-2", None, None, 0), ("DRY-3", None, t[5], 0), ("DRY-3", t[5], None, 3),
                               ("DRY-4", None, None, 0), ("DRY-4", None, t[5], 5), ("DRY-4", t[5], None, 7)])


def test_history_reads_every_table_once(spark, data_root):
    history = scorecard_line_history(Tables(spark, str(data_root / "odd")))
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    read = Counter(re.sub(r"#\d+L?", "", line.partition("Relation ")[2]) for line in plan.splitlines() if "Relation " in line)
    assert len(read) == 9 == read.total()


def test_orders_inside_sample_ids_match_sql(spark, data_root):
    folder = data_root / "odd"
    assert assert_same_rows(q.qc_sample_rematch_job(spark, str(folder)), duck(folder), q.QC_SAMPLE_REMATCH_SQL) > 0


def test_the_longest_then_first_order_inside_a_sample_id_counts(spark):
    ids = ["QC2-A_O1", "A_O1_E2", "xB B_O12", "A_O1B_O1", "a_o1", "", None, "A_O1-3"]
    tables = made_up(spark, purchase_order=[(i,) for i in ("A_O1", "B_O1", "B_O12", "")], po_line=[("A_O1", "x"), ("A_O1", "x"), ("B_O12", "y")],
                     qc_sample=[(i, "x", 1.0, "SCORECARD") for i in ids] + [("QC2-A_O1", None, 1.0, "SCORECARD"), ("QC2-A_O1", "x", 1.0, "scorecard")])
    got = {(r[0], r[1]): (r[4], r[5]) for r in q.qc_sample_rematch(tables).collect()}
    assert got == {("QC2-A_O1", "x"): ("A_O1", True), ("A_O1_E2", "x"): ("A_O1", True), ("A_O1B_O1", "x"): ("A_O1", True), ("a_o1", "x"): (None, False),
                   ("xB B_O12", "x"): ("B_O12", False), ("", "x"): (None, False), (None, "x"): (None, False), ("QC2-A_O1", None): ("A_O1", False)}


def test_causes_cover_all_rejected_units(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.01"))
    causes = {r["cause"]: r for r in reject_cause_summary(tables).collect()}
    rejected = tables.delivery_line.where("rejected_qty > 0").agg(F.count(F.lit(1)), F.sum("rejected_qty")).first()
    assert (sum(r["rejections"] for r in causes.values()), sum(r["rejected_units"] for r in causes.values())) == tuple(rejected)
    assert sum(r["unit_share"] for r in causes.values()) == pytest.approx(1)


def test_both_languages_tell_the_same_cause(spark):
    reasons = {"damage": ["Palette beschädigt", "DAMAGED "], "temperature": ["Temperatur zu hoch", "temperature too high"], "mould": ["mould found on 2 units"],
               "shelf life": ["Mindesthaltbarkeit zu kurz", "short shelf life"], "not stated": [None, "", "n/a"], "other": ["driver left"]}
    rows = [(1, "x", "d", 0, 0, i + 1, typed) for typeds in reasons.values() for i, typed in enumerate(typeds)]
    got = {r["cause"]: r for r in reject_cause_summary(made_up(spark, delivery_line=rows + [(1, "x", "d", 0, 0, 0, "damaged"), (1,)])).collect()}
    assert {c: r["rejections"] for c, r in got.items()} == {c: len(t) for c, t in reasons.items()}
    assert got["damage"]["usual_wording"] == "DAMAGED " and got["not stated"]["wordings"] == 2
    assert reject_cause_summary(made_up(spark)).count() == 0


def test_inspections_learn_from_the_past_and_find_rejections(spark, data_root):
    tables, now = Tables(spark, str(data_root / "sf0.1")), local_time(PLANNING_DATE)
    forecast = inspection_priority(tables).persist()
    closed = tables.purchase_order.where((F.col("delivery_start_time") < now) & (F.col("delivery_end_time") < now)).select("po_id")
    known = tables.delivery.join(closed, "po_id", "left_semi").select(*tables.delivery.columns)
    past = tables.with_tables(delivery=known, delivery_line=tables.delivery_line.where(F.col("created_at") < now))
    assert assert_same_frames(inspection_priority(past), forecast) >= 1000

    rejected = (tables.delivery_line.join(tables.delivery.select("delivery_id", F.col("po_id").alias("po_number")), "delivery_id")
                .groupBy("po_number", F.col("prod_code").alias("sku_code")).agg(F.sum("rejected_qty").alias("units")))
    rows = forecast.join(rejected, ["po_number", "sku_code"], "left").fillna(0, ["units"]).orderBy(F.desc("expected_rejected_units")).collect()
    assert all(r["expected_rejected_units"] >= 0 for r in rows)
    assert sum(r["units"] for r in rows[:len(rows) // 10]) >= 0.2 * sum(r["units"] for r in rows) > 0
    forecast.unpersist()

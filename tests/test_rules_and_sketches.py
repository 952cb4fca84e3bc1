"""Rule-table validation and binning against hand-made tables, and the approximate reports
against exact computations over the same rows."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from delivery_scorecard.operators.binning import RuleTableError, assign_bin, rule_problems, validated_bins
from delivery_scorecard.plans import data_quality as q
from delivery_scorecard.schemas import IF_SCORES, OT_SCORES, SCORED_CATEGORIES
from delivery_scorecard.sources.tables import Tables


def _ot(spark, rows):
    return spark.createDataFrame(rows, OT_SCORES)


def _if(spark, rows):
    return spark.createDataFrame(rows, IF_SCORES)


def test_rule_problems_lists_every_defect(spark):
    # Made-up broken rule tables: a repeated label and edge, a NULL label, a NaN edge, a negative
    # label and a NULL score cell.
    scores = [1.0] * len(SCORED_CATEGORIES)
    ot = _ot(spark, [(1, -4.0, *scores), (1, 0.0, *scores), (None, 1.0, *scores),
                     (3, float("nan"), *scores), (-2, 24.0, *scores[:-1], None)])
    fill = _if(spark, [(0, 0.0, 0.0), (1, 0.0, 0.5)])
    got = sorted((p["table_name"], p["problem"], p["column_name"], p["bin_label"])
                 for p in rule_problems(ot, fill).collect())
    assert got == sorted([
        ("ot_scores", "repeated_label", "ot_bin", 1),
        ("ot_scores", "null_label", "ot_bin", None),
        ("ot_scores", "null_edge", "time_dev", 3),
        ("ot_scores", "negative_label", "ot_bin", -2),
        ("ot_scores", "null_score", SCORED_CATEGORIES[-1], -2),
        ("if_scores", "repeated_edge", "delivered_perc", None),
    ])
    with pytest.raises(RuleTableError):
        validated_bins(ot, "ot_scores", "ot_bin", "time_dev")
    with pytest.raises(RuleTableError):
        validated_bins(fill, "if_scores", "if_bin", "delivered_perc")


def test_valid_tables_have_no_problems(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.001"))
    assert rule_problems(tables.ot_scores.where(F.col("DRY").isNotNull()), tables.if_scores).count() == 0


def test_assign_bin_matches_brute_force(spark):
    bins = [(-4.0, 1), (-1.0, 2), (0.0, 3), (1.0, 4), (4.0, 5), (24.0, -6)]
    values = [None, float("nan"), float("inf"), float("-inf"), -100.0, -4.0, -3.99, -1.0, -0.5, 0.0,
              1e-9, 0.999, 1.0, 3.5, 4.0, 23.99, 24.0, 1e6]

    def expected(x):
        if x is None or math.isnan(x) or x == math.inf:
            return 0
        edges = [e for e, _ in bins]
        i = bisect.bisect_right(edges, x) - 1
        return max(bins[i][1], 0) if i >= 0 else 0

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [row[0] for row in df.select(assign_bin(F.col("x"), bins)).collect()]
    assert got == [expected(v) for v in values]


def _rank_ok(sorted_vals, value, quantile, slack=0.02):
    """`value` lies between the exact quantiles at quantile ± slack."""
    n = len(sorted_vals)
    lo = sorted_vals[max(0, math.floor((quantile - slack) * n) - 1)]
    hi = sorted_vals[min(n - 1, math.ceil((quantile + slack) * n))]
    return lo <= value <= hi


def test_distinct_sku_counts_close_to_exact(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.01"))
    exact = {row[0]: row[1] for row in tables.purchase_order.join(tables.po_line, "po_id")
             .groupBy("supplier").agg(F.countDistinct("prod_code")).collect()}
    for row in q.supplier_sku_count_approx(tables).collect():
        e = exact.get(row["supplier"], 0)
        assert abs(row["sku_count_approx"] - e) <= max(2, 0.08 * e), (row, e)

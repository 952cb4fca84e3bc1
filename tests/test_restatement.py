"""Scores at the close of their week and under other rules, against whole scorecards made for the purpose."""

from __future__ import annotations

import pytest
from delivery_scorecard.plans.restatement import rule_change_impact
from delivery_scorecard.sources.tables import Tables


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def test_equal_rules_rescore_nothing(spark, data_root):
    rows = rule_change_impact(Tables(spark, str(data_root / "odd")), "ot_scores", "if_scores").collect()
    assert rows and all(r["rescored_lines"] == 0 and r["avg_current_score"] == r["avg_proposed_score"] for r in rows)

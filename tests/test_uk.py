"""UK receipts metrics and rejection list against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delivery_scorecard.operators import facts
from delivery_scorecard.schemas import ALL_TABLES
from delivery_scorecard.sources.tables import Tables


def test_more_receipts_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 50, raising=False)
    delivery = spark.createDataFrame([(d, f"order {d}", None, None, None) for d in range(40)], ALL_TABLES["delivery"])
    lines = spark.createDataFrame([(d, f"DRY-{p}", "rice", 1, 1, 0, None, None) for d in range(40) for p in range(10)], ALL_TABLES["delivery_line"])
    in_task = [r["count"] for r in facts.agg_receipts(delivery, lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 400 and max(in_task) < 100


def test_reject_reasons_are_not_shuffled(spark, data_root):
    tables = Tables(spark, str(data_root / "odd"))
    nodes, dealt = [facts.agg_receipts(tables.delivery, tables.delivery_line)._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "RepartitionByExpression":
            dealt.append(node.output().mkString(" "))
    assert len(dealt) == 2 and "rejected" in " ".join(dealt) and "reject_reason" not in " ".join(dealt)

"""The two delivery facts, binning and publishing on small made-up rows with expected results
worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from delivery_scorecard.operators.binning import assign_bin, validated_bins
from delivery_scorecard.schemas import ALL_TABLES, IF_SCORES, OT_SCORES
from delivery_scorecard.sources.sinks import write_report, write_tsv
from delivery_scorecard.sources.tables import Tables, read_score_table


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2020, 1, day, hour, minute)


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "purchase_order": [("2001BX000000001_O1", "Müller ", "STANDARD", at(6, 8), at(6, 10), at(1)),
                           ("2001BX000000002_O1", "Other", "INTERNAL PO", at(6, 8), at(6, 10), at(1)),
                           ("2001BX000000003_O1", "Other", None, at(6, 8), at(6, 10), at(1))],
        "po_line": [("2001BX000000001_O1", "DRY-00001", 10, 8), ("2001BX000000001_O1", "PCK-00001", 5, 5),
                    ("2001BX000000001_O1", "OTH-00001", 5, 5), ("2001BX000000001_O1", None, 1, 1),
                    ("2001BX000000002_O1", "DRY-00001", 10, 8), ("2001BX000000003_O1", "DRY-00001", 10, 8)],
        "delivery": [(1, "2001BX000000001_O1", at(6, 8), at(6, 9), at(6, 8)), (2, "2001BX000000001_O1", at(6, 9), at(6, 10), at(6, 12))],
        # Delivery 1: two good rows and two rejected ones; delivery 2: a palletising error alone.
        "delivery_line": [(1, "DRY-00001", "rice", 4, 4, 0, None, at(6)), (1, "DRY-00001", "rice", 3, 3, 0, "", at(6)),
                          (1, "DRY-00001", "rice", 0, 0, 2, "wet", at(6)), (1, "DRY-00001", "rice", 0, 0, 1, "torn", at(6)),
                          (2, "DRY-00001", "rice", 0, 5, 0, None, at(6))],
        "stock_adjustment": [("2001BX000000001_O1", "DRY-00001", 9, 7, "Ware beschaedigt", at(7)),
                             ("2001BX000000001_O1", "DRY-00001", 9, 10, "Ware beschaedigt", at(7)),
                             ("2001BX000000001_O1", "DRY-00001", 9, 0, "Inventur", at(7))],
        "qc_sample": [("2001BX000000001_O1-1", "DRY-00001", 1.5, "SCORECARD", at(7)), ("unknown", "DRY-00001", 9.0, "SCORECARD", at(7)),
                      ("2001BX000000001_O1-2", "DRY-00001", 9.0, "scorecard", at(7))],
        "business_calendar": [("2020-01-07", "2020-W02")],
        "ot_scores": [(1, -1000.0, *[0.5] * 7), (2, 0.0, *[1.0] * 7), (3, 0.5, *[0.25] * 7)],
        "if_scores": [(1, 0.0, 0.0), (2, 0.75, 0.5), (3, 1.0, 1.0)],
    }
    return Tables(spark, overrides={name: spark.createDataFrame(r, ALL_TABLES[name]) for name, r in rows.items()})


def test_rule_tables_of_any_length_from_a_sheet(spark, scratch):
    sheet = scratch / "fill.csv"
    sheet.write_text("if_bin,delivered_perc,if_score\n" + "".join(f"{k}.0,{k / 100},{k}\n" for k in range(300)))
    table = read_score_table(spark, str(sheet), IF_SCORES)
    bins = validated_bins(table, "if_scores", "if_bin", "delivered_perc")
    values = [-0.1, 0.0, 0.005, 1.505, 2.99, 99.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(assign_bin(F.col("x"), bins)).collect()]
    assert got == [0, 0, 0, 150, 299, 299]
    assert OT_SCORES["ot_bin"].dataType == IF_SCORES["if_bin"].dataType


def test_written_text_keeps_blanks_and_microseconds(spark, scratch):
    rows = [(" Müller ", datetime(2020, 1, 1, 8, 0, 0, 123456)), ("a,\t\"b\"", datetime(2020, 1, 1, 8))]
    df = spark.createDataFrame(rows, "supplier string, at timestamp_ntz")
    for write, sep in ((write_tsv, "\t"), (write_report, ",")):
        path = write(df, str(scratch / write.__name__))
        back = spark.read.schema(df.schema).option("sep", sep).option("header", True).option("escape", '"').option("enforceSchema", True).csv(path)
        assert sorted(map(tuple, back.collect())) == sorted(rows)

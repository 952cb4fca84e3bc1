"""Sheet exports of the rule tables: typed on import, refused on any doubtful cell, and usable for scoring."""

from __future__ import annotations

import uuid

import pytest

from delivery_scorecard.operators.binning import RuleTableError
from delivery_scorecard.plans.rule_tables import import_rule_sheets
from delivery_scorecard.schemas import IF_SCORES, RULE_TABLES
from delivery_scorecard.sources.tables import SheetError, Tables, read_score_table


def sheets(tables: Tables, folder, **changed: str) -> str:
    """The rule tables written as sheets, columns turned round; `changed` replaces a sheet's text."""
    target = folder / f"sheets-{uuid.uuid4().hex[:8]}"
    target.mkdir()
    for name in RULE_TABLES:
        rows = tables[name].toPandas().astype("float64")
        (target / f"{name}.csv").write_text(changed.get(name) or rows[rows.columns[::-1]].to_csv(index=False))
    return str(target)


@pytest.mark.parametrize("row,cell", [("1.5,0.2,0.3", "if_bin = 1.5"), ("1.0,\"0,2\",0.3", "delivered_perc = 0,2"), ("1.0,0.2,n/a", "if_score = n/a"),
                                      ("1.0,0.2, ", "if_score = "), ("99999999999.0,0.2,0.3", "if_bin = 99999999999.0"), ("1.0,0.2,NaN", "if_score = NaN")])
def test_a_doubtful_cell_stops_the_import(spark, data_root, scratch, row, cell):
    with pytest.raises(SheetError, match=cell):
        import_rule_sheets(spark, sheets(Tables(spark, str(data_root / "odd")), scratch, if_scores=f"if_bin,delivered_perc,if_score\n0.0,0.0,0.0\n{row}\n"))


def test_missing_and_repeated_edges_stop_the_import(spark, data_root, scratch):
    for rows in ("1.0,,0.3", "1.0,0.0,0.3", "0.0,0.2,0.3", ",0.2,0.3"):
        with pytest.raises(RuleTableError):
            import_rule_sheets(spark, sheets(Tables(spark, str(data_root / "odd")), scratch, uk_if_scores=f"if_bin,delivered_perc,if_score\n0.0,0.0,0.0\n{rows}\n"))


def test_empty_cells_exponents_and_infinite_edges_are_read(spark, scratch):
    sheet = scratch / "plain.csv"
    sheet.write_text("if_score,note,delivered_perc,if_bin\n,x,-inf,1\n5E-1,,.5,2.0\n")
    assert sorted(map(tuple, read_score_table(spark, str(sheet), IF_SCORES).collect())) == [(1, float("-inf"), None), (2, 0.5, 0.5)]

"""Helpers that compare a Spark result with a DuckDB result of the same SQL semantics."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("purchase_order", "po_line", "delivery", "delivery_line", "stock_adjustment",
          "qc_sample", "business_calendar", "ot_scores", "if_scores", "uk_ot_scores", "uk_if_scores",
          "supplier_master")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of `folder` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(spark_df, con, sql: str) -> int:
    """The Spark DataFrame and the DuckDB query give the same multiset of rows and columns."""
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    if Counter(got) != Counter(expected) and not _close(got, expected):
        missing = list((Counter(expected) - Counter(got)).elements())[:5]
        extra = list((Counter(got) - Counter(expected)).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(got)


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v))
                 for v in row)


def _close(got: list[tuple], expected: list[tuple]) -> bool:
    """Rows agree after sorting, floats within a relative 1e-9 or an absolute 1e-8 (sums in
    another order, then rounded to nine decimals by `_norm`, can differ by one in the last place)."""
    if len(got) != len(expected):
        return False
    for a, b in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-8):
                    return False
            elif x != y:
                return False
    return True


def assert_same_frames(got_df, expected_df) -> int:
    """Two Spark DataFrames hold the same columns and the same multiset of rows."""
    assert list(got_df.columns) == list(expected_df.columns), (got_df.columns, expected_df.columns)
    got, expected = rows_of_spark(got_df), rows_of_spark(expected_df)
    if Counter(got) != Counter(expected) and not _close(got, expected):
        missing = list((Counter(expected) - Counter(got)).elements())[:5]
        extra = list((Counter(got) - Counter(expected)).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(got)

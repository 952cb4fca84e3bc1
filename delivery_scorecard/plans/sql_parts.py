"""SQL text fragments shared by the reference queries (DuckDB dialect) that test the plans."""

from __future__ import annotations


def ratio_sql(n: str, d: str) -> str:
    """x/0 is ±inf by the sign of x, 0/0 is NULL, otherwise plain double division."""
    return (f"CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) "
            f"WHEN ({d}) = 0 AND ({n}) > 0 THEN CAST('inf' AS DOUBLE) "
            f"WHEN ({d}) = 0 AND ({n}) < 0 THEN CAST('-inf' AS DOUBLE) END")


def hours_sql(a: str, b: str) -> str:
    """b − a floored to whole minutes, in hours."""
    return f"floor((epoch_us({b}) - epoch_us({a})) / 60000000.0) / 60.0"

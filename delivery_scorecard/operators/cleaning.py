"""Row filters, projections and missing-value rules of the scorecard jobs.

Filters compare text exactly (case and blanks count) and follow SQL three-valued logic: a row
whose predicate is NULL is dropped, as a database WHERE clause would.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions import sku_category
from ..rules import INTERNAL_ORDER_TYPE, REGULAR_ORDER_ID


def tag_country(df: DataFrame, code: str) -> DataFrame:
    """Add the constant market code as column `country`."""
    return df.withColumn("country", F.lit(code))


def exclude_sku_prefixes(df: DataFrame, prefixes: Iterable[str], column: str = "prod_code") -> DataFrame:
    """Drop SKUs whose first three characters are listed, and NULL SKUs."""
    return df.where(~sku_category(column).isin(list(prefixes)))


def exclude_internal_orders(df: DataFrame, column: str = "po_type") -> DataFrame:
    """Drop internal transfer orders, and orders of unknown (NULL) type."""
    return df.where(F.col(column) != F.lit(INTERNAL_ORDER_TYPE))


def filter_by_label(df: DataFrame, column: str, label: str) -> DataFrame:
    """Keep rows whose `column` equals `label` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(label))


def has_reject_reason(column: str = "reject_reason"):
    """Predicate: the reason is neither empty nor NULL."""
    return F.col(column) != F.lit("")


def filter_has_reject_reason(df: DataFrame, column: str = "reject_reason") -> DataFrame:
    """Keep delivery lines that carry a reject reason."""
    return df.where(has_reject_reason(column))


def is_palletising_error(received: str = "received_qty", palletised: str = "palletised_usable_qty"):
    """Predicate: units palletised as usable although nothing was received (NULL if unknown)."""
    return (F.col(received) == 0) & (F.col(palletised) > 0)


def exclude_palletising_errors(df: DataFrame) -> DataFrame:
    """Keep rows for which the palletising-error test is false; NULL tests drop the row too."""
    return df.where(~is_palletising_error())


def filter_regular_orders(df: DataFrame, column: str = "po_id") -> DataFrame:
    """Keep order ids ending in _O and exactly one digit (_O12 and _E1 fail)."""
    return df.where(F.col(column).rlike(REGULAR_ORDER_ID))


def filter_rejections(df: DataFrame) -> DataFrame:
    """Keep lines with rejected units."""
    return df.where(F.col("rejected_qty") > 0)


def fill_numeric_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Set NULL (and NaN) to 0 in every numeric column, or in the listed ones."""
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)
    ]
    return df.na.fill(0, cols) if cols else df


def fill_and_truncate(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set NULL to 0, then truncate toward zero to whole units."""
    cols = list(columns)
    filled = df.na.fill(0, cols)
    return filled.select(*[
        F.col(c).cast("long").alias(c) if c in cols else F.col(c) for c in filled.columns
    ])

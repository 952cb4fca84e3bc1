"""Declared schemas of the operational inputs, the rule tables and the job outputs.

Every input is cast to these types when it is read, so a quantity that arrives as
DOUBLE or DECIMAL from a source database still enters the plans as BIGINT.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, D, I, TS = StringType(), LongType(), DoubleType(), IntegerType(), TimestampNTZType()


def struct(*fields: tuple[str, object]) -> StructType:
    """Build a nullable StructType from (name, type) pairs."""
    return StructType([StructField(n, t, True) for n, t in fields])


PURCHASE_ORDER = struct(
    ("po_id", S), ("supplier", S), ("po_type", S),
    ("delivery_start_time", TS), ("delivery_end_time", TS), ("created_at", TS),
)
PO_LINE = struct(("po_id", S), ("prod_code", S), ("original_expected_qty", L), ("accepted_qty", L))
DELIVERY = struct(
    ("delivery_id", L), ("po_id", S),
    ("delivery_start_time", TS), ("delivery_end_time", TS), ("delivery_date", TS),
)
DELIVERY_LINE = struct(
    ("delivery_id", L), ("prod_code", S), ("prod_description", S), ("received_qty", L),
    ("palletised_usable_qty", L), ("rejected_qty", L), ("reject_reason", S), ("created_at", TS),
)
STOCK_ADJUSTMENT = struct(
    ("po_id", S), ("prod_code", S), ("from_value", L), ("to_value", L),
    ("stock_sla_reason", S), ("created_at", TS),
)
QC_SAMPLE = struct(
    ("sample_delivery_id", S), ("prod_code", S), ("vm_check_value", D),
    ("vm_check_description", S), ("checked_at", TS),
)
BUSINESS_CALENDAR = struct(("date_key", S), ("business_week", S))

# Product categories that carry their own on-time score column, in rule-table order.
SCORED_CATEGORIES = ("BAK", "DAI", "PHF", "PTN", "PRO", "SPI", "DRY")

OT_SCORES = struct(("ot_bin", I), ("time_dev", D), *[(c, D) for c in SCORED_CATEGORIES])
IF_SCORES = struct(("if_bin", I), ("delivered_perc", D), ("if_score", D))

# Every score rule table: each market has a pair of its own.
RULE_TABLES = {"ot_scores": OT_SCORES, "if_scores": IF_SCORES, "uk_ot_scores": OT_SCORES, "uk_if_scores": IF_SCORES}

SUPPLIER_MASTER = struct(("supplier_id", L), ("canonical_name", S), ("country", S))

OPERATIONAL_TABLES = {
    "purchase_order": PURCHASE_ORDER,
    "po_line": PO_LINE,
    "delivery": DELIVERY,
    "delivery_line": DELIVERY_LINE,
    "stock_adjustment": STOCK_ADJUSTMENT,
    "qc_sample": QC_SAMPLE,
}
ALL_TABLES = {
    **OPERATIONAL_TABLES,
    "business_calendar": BUSINESS_CALENDAR,
    **RULE_TABLES,
    "supplier_master": SUPPLIER_MASTER,
}

DE_EXTRACT = struct(
    ("po_number", S), ("supplier", S), ("sku_code", S),
    ("delivery_date_time_start", TS), ("delivery_date_time_end", TS),
    ("total_ordered_units", L), ("actual_delivery_date_time", TS),
    ("total_received_units", L), ("rejected_units", L), ("out_of_spec_units", D),
)

DE_SCORECARD = struct(
    ("country", S), ("dc", S), ("business_week", S), ("supplier", S), ("po_number", S),
    ("category_abbr", S), ("sku_code", S), ("total_ordered_units", L),
    ("delivery_date_time_start", TS), ("delivery_date_time_end", TS),
    ("total_received_units", L), ("actual_delivery_date_time", TS), ("rejected_units", L),
    ("out_of_spec_units", D), ("final_usable_units", D), ("time_dev_hours", D),
    ("ot_score", D), ("delivered_perc", D), ("if_score", D), ("iq_reference", L),
    ("iq_score", D), ("composite_score", D),
)
DE_SCORECARD_COLUMNS = tuple(f.name for f in DE_SCORECARD.fields)
PUBLISHED_SCORECARD = struct(*[(f.name, f.dataType) for f in DE_SCORECARD.fields], ("updated_at", L))

UK_EXTRACT = struct(
    ("po_number", S), ("supplier", S), ("sku_code", S), ("prod_description", S),
    ("original_expected_qty", L), ("delivery_date_time_start", TS),
    ("delivery_date_time_end", TS), ("actual_delivery_date_time", TS),
    ("received_qty", L), ("palletised_usable_qty", L), ("rejected_qty", L),
)
UK_EXTRACT_KEY = ("po_number", "supplier", "sku_code", "prod_description", "original_expected_qty")

UK_METRICS = struct(
    *[(f.name, f.dataType) for f in UK_EXTRACT.fields],
    ("delivery_date", S), ("business_week", S), ("usable_qty", L), ("time_dev_hours", D),
    ("received_perc", D), ("iq_reference", L), ("usable_perc", D), ("rejected_perc", D),
)
UK_METRICS_COLUMNS = tuple(f.name for f in UK_METRICS.fields)
UK_SCORECARD_COLUMNS = (*UK_METRICS_COLUMNS, "category_abbr", "ot_score", "if_score", "iq_score", "composite_score")

# Columns of the warehouse table that both markets share.
MARKETS_SCORECARD = struct(
    ("country", S), ("dc", S), ("business_week", S), ("supplier", S), ("po_number", S), ("category_abbr", S),
    ("sku_code", S), ("total_ordered_units", L), ("total_received_units", L), ("rejected_units", L),
    ("time_dev_hours", D), ("ot_score", D), ("delivered_perc", D), ("if_score", D), ("iq_score", D),
    ("composite_score", D), ("updated_at", L),
)

RULE_PROBLEMS = struct(
    ("table_name", S), ("problem", S), ("column_name", S), ("bin_label", I), ("value", D),
)

__all__ = [
    "ArrayType", "BooleanType", "DateType", "struct",
    "PURCHASE_ORDER", "PO_LINE", "DELIVERY", "DELIVERY_LINE", "STOCK_ADJUSTMENT", "QC_SAMPLE",
    "BUSINESS_CALENDAR", "OT_SCORES", "IF_SCORES", "RULE_TABLES", "SUPPLIER_MASTER", "SCORED_CATEGORIES",
    "OPERATIONAL_TABLES", "ALL_TABLES", "DE_EXTRACT", "DE_SCORECARD", "DE_SCORECARD_COLUMNS",
    "PUBLISHED_SCORECARD", "UK_EXTRACT", "UK_EXTRACT_KEY", "UK_METRICS", "UK_METRICS_COLUMNS",
    "UK_SCORECARD_COLUMNS", "MARKETS_SCORECARD",
    "RULE_PROBLEMS",
]

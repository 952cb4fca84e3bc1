"""Column functions of the scorecard: text keys, time deviations, safe ratios and scores."""

from .columns import (
    calendar_key,
    clip,
    composite_score,
    deviation_status,
    distribution_centre,
    exact_hours_between,
    extract_order_id,
    fill_ratio,
    final_usable_units,
    hours_between,
    in_quality_score,
    local_time,
    quality_reference,
    ratio,
    rejected_ratio,
    repair_supplier_name,
    sku_category,
    time_deviation,
    usable_quantity,
    usable_ratio,
    within_window,
)

__all__ = [
    "calendar_key", "clip", "composite_score", "deviation_status", "distribution_centre",
    "exact_hours_between", "extract_order_id", "fill_ratio", "final_usable_units",
    "hours_between", "in_quality_score", "local_time", "quality_reference", "ratio", "rejected_ratio",
    "repair_supplier_name", "sku_category", "time_deviation", "usable_quantity", "usable_ratio",
    "within_window",
]

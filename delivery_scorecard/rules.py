"""Frozen per-market parameters of the scorecard jobs.

The values are business rules of the two markets: which SKU prefixes and order types are left
out, which stock and quality labels count, how a window start maps to a business week, and how
the three part scores are weighted.
"""

from __future__ import annotations

from dataclasses import dataclass

# First day the business calendar is reported from (inclusive, compared as text).
CALENDAR_CUTOFF = "2018-01-01"

# Order type that is never scored.
INTERNAL_ORDER_TYPE = "INTERNAL PO"

# Stock movement reason that books damaged goods.
DAMAGED_GOODS_LABEL = "Ware beschaedigt"

# Quality-check description whose out-of-spec units feed the in-quality score.
SCORECARD_CHECK_LABEL = "SCORECARD"

# Order id embedded in a quality-sample id: greedy longest prefix ending in _E or _O and digits.
ORDER_ID_IN_SAMPLE = r"^.+_[EO][0-9]+"

# Regular (non-exception) purchase orders end in _O and exactly one digit.
REGULAR_ORDER_ID = r"^.+_O[0-9]$"

# Mis-decoded supplier name fragments and their repairs, applied in this order.
SUPPLIER_NAME_REPAIRS = (("Ã¼", "ü"), ("Ã¤", "ä"), ("Â´", "'"))


@dataclass(frozen=True)
class MarketRules:
    """Parameters of one market's scorecard."""

    country: str
    excluded_sku_prefixes: tuple[str, ...]
    week_shift_days: int
    out_of_spec_penalty: float = 0.3
    weights: tuple[float, float, float] = (0.4, 0.3, 0.3)
    damaged_label: str = DAMAGED_GOODS_LABEL
    scorecard_check_label: str = SCORECARD_CHECK_LABEL
    calendar_cutoff: str = CALENDAR_CUTOFF


# DE shifts the window start by one day so that a Friday slot counts in the next week.
DE = MarketRules(country="DE", excluded_sku_prefixes=("VPM", "VBM", "OTH", "SRY"), week_shift_days=1)

# UK keeps the day of the window start and drops packaging SKUs.
UK = MarketRules(country="UK", excluded_sku_prefixes=("PCK",), week_shift_days=0)

"""Scalar column functions shared by the scorecard jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
run correctly with ANSI mode on (no division is ever evaluated with a zero divisor).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import ORDER_ID_IN_SAMPLE, SUPPLIER_NAME_REPAIRS

ColumnOrName = Column | str

POS_INF = float("inf")
NEG_INF = float("-inf")


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sku_category(sku: ColumnOrName) -> Column:
    """First three characters of a SKU, its product category."""
    return F.substring(_c(sku), 1, 3)


def distribution_centre(po_number: ColumnOrName) -> Column:
    """Characters five and six of a PO number name its distribution centre."""
    return F.substring(_c(po_number), 5, 2)


def extract_order_id(sample_id: ColumnOrName) -> Column:
    """Order id embedded in a quality-sample id; NULL when the id holds none."""
    return F.regexp_substr(_c(sample_id), F.lit(ORDER_ID_IN_SAMPLE))


def repair_supplier_name(name: ColumnOrName) -> Column:
    """Undo the three known mis-decodings of supplier names, in order."""
    out = _c(name)
    for bad, good in SUPPLIER_NAME_REPAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def calendar_key(ts: ColumnOrName, shift_days: int = 0) -> Column:
    """Day of a timestamp, shifted by whole days, as yyyy-MM-dd text."""
    day = F.to_date(_c(ts))
    if shift_days:
        day = F.date_add(day, shift_days)
    return F.date_format(day, "yyyy-MM-dd")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """end − start, floored to whole minutes, in hours (30 s early is −1/60, 59 s late is 0)."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(60_000_000.0)) / F.lit(60.0)


def exact_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """end − start in hours, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(3_600_000_000.0)


def within_window(actual: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """True when the arrival lies in the window, both ends inclusive."""
    return _c(actual).between(_c(start), _c(end))


def time_deviation(actual: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """0 inside the window, negative hours before the start, positive after the end.

    NULL when the relevant difference is NULL; with a NULL start the arrival is measured
    against the end.
    """
    a, s, e = _c(actual), _c(start), _c(end)
    return (
        F.when(within_window(a, s, e), F.lit(0.0))
        .when(a < s, hours_between(s, a))
        .otherwise(hours_between(e, a))
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Division that never fails: x/0 is +inf or −inf by the sign of x, 0/0 is NULL."""
    n = _c(numerator).cast("double")
    d = _c(denominator).cast("double")
    return (
        F.when(d != 0, F.try_divide(n, d))
        .when((d == 0) & (n > 0), F.lit(POS_INF))
        .when((d == 0) & (n < 0), F.lit(NEG_INF))
    )


def clip(x: ColumnOrName, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value; a missing value stays missing."""
    v = _c(x)
    out = v
    if lo is not None and hi is not None:
        out = F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
    elif lo is not None:
        out = F.when(v < lo, F.lit(lo)).otherwise(v)
    elif hi is not None:
        out = F.when(v > hi, F.lit(hi)).otherwise(v)
    return out


def quality_reference(ordered: ColumnOrName, received: ColumnOrName) -> Column:
    """Smaller of ordered and received units, the base of the quality ratios."""
    return F.least(_c(ordered), _c(received))


def fill_ratio(received: ColumnOrName, ordered: ColumnOrName) -> Column:
    """Received over ordered units, uncapped."""
    return ratio(received, ordered)


def final_usable_units(
    received: ColumnOrName, out_of_spec: ColumnOrName, rejected: ColumnOrName, penalty: float = 0.3
) -> Column:
    """Units usable after rejections, each out-of-spec unit costing `penalty`; can be negative."""
    return _c(received) - F.lit(float(penalty)) * _c(out_of_spec) - _c(rejected)


def in_quality_score(usable: ColumnOrName, reference: ColumnOrName) -> Column:
    """Usable over reference units; missing becomes 0, then bounded to [0, 1]."""
    return clip(F.coalesce(ratio(usable, reference), F.lit(0.0)), 0.0, 1.0)


def composite_score(
    ot: ColumnOrName, in_full: ColumnOrName, iq: ColumnOrName, weights: Iterable[float] = (0.4, 0.3, 0.3)
) -> Column:
    """Weighted sum of the three part scores; NULL if any part is NULL."""
    w_ot, w_if, w_iq = (float(w) for w in weights)
    return _c(ot) * F.lit(w_ot) + _c(in_full) * F.lit(w_if) + _c(iq) * F.lit(w_iq)


def usable_quantity(received: ColumnOrName, rejected: ColumnOrName) -> Column:
    """Receipts usable units: received minus rejected (the palletised figure is unreliable)."""
    return _c(received) - _c(rejected)


def usable_ratio(usable: ColumnOrName, reference: ColumnOrName) -> Column:
    """Usable over reference units, capped at 1 with no lower bound; NULL stays NULL."""
    return clip(ratio(usable, reference), hi=1.0)


def rejected_ratio(rejected: ColumnOrName, reference: ColumnOrName) -> Column:
    """Rejected over reference units, uncapped."""
    return ratio(rejected, reference)


def deviation_status(time_dev_hours: ColumnOrName) -> Column:
    """'early', 'on_time' or 'late' by the sign of a time deviation; NULL stays NULL."""
    t = _c(time_dev_hours)
    return F.when(t < 0, "early").when(t == 0, "on_time").when(t > 0, "late")


def local_time(value) -> Column:
    """A naive date-time as a TIMESTAMP_NTZ literal, independent of any session or process time
    zone (the tables hold naive local times)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

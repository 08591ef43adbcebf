"""Column expressions: status classes, fulfilment mode, integer reading, formats.

All of them are plain ``pyspark.sql.functions`` compositions, so they compile
into whole-stage code and never leave the JVM.  String comparisons that the
reports make "ignoring case" use ``lower`` on both sides and keep spaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MARKETPLACE_MODES", "PENDING_SUMMARY", "PENDING_AGEING", "PENDING_AGEING_LABELS",
    "SHIPPED_CONTAINS", "SHIPPED_PREFIX", "CANCELLED", "AGE_BUCKETS", "FEATURE_DEFAULTS",
    "as_date", "lower_eq", "lower_in", "is_marketplace", "is_pending_summary",
    "is_pending_ageing", "is_shipped", "is_cancelled", "classify_mode", "payment_type",
    "liquidation_flag", "read_integer", "is_integer_text", "yes_flag", "scrub_short_tag",
    "clamp_value", "utc_stamp", "utc_stamp_literal", "format_currency", "format_percent",
    "month_start", "months_back", "month_label", "age_days", "epoch_ms",
    "utc_day_of_epoch_ms", "null_safe_join_condition",
]

# Fulfilment modes the reports count as marketplace business.
MARKETPLACE_MODES = ("MarketPlace SKU", "MarketPlace SKU -Dealer")

# Line statuses that count as open backlog in the daily movement summary.
PENDING_SUMMARY = ("awaiting procurement", "Packed", "Confirmed", "allocated", "picked")

# Line statuses that count as open backlog in the ageing tables, in the
# spelling the reports print.
PENDING_AGEING = ("awaiting procurement", "Packed", "Confirmed")
PENDING_AGEING_LABELS = PENDING_AGEING

# A status is "shipped" when it contains one of these words (any case) or
# starts with the prefix.
SHIPPED_CONTAINS = ("ship", "pick", "deliver", "rto", "return")
SHIPPED_PREFIX = "dispatch"

# The one status that counts as cancelled (any case, spaces kept).
CANCELLED = "cancelled"

# Ageing buckets: column name and inclusive age range in days (None = open).
AGE_BUCKETS = (
    ("1_2_days", 1, 3),
    ("3_5_days", 4, 6),
    ("6_8_days", 7, 9),
    ("9_10_days", 10, 11),
    ("above_10_days", 12, None),
)

# Values the margin model input uses in place of missing attributes.
FEATURE_DEFAULTS = {
    "booked_device": "android",
    "sku_type": "MarketPlace SKU",
    "brand": "lazer",
    "leaf_category": "Air Cooler",
    "category": "Appliances",
    "c1_category": "Furniture",
    "warehouse_code": "unknown",
}

_MONTH_ABBR = ("jan", "feb", "mar", "apr", "may", "jun",
               "jul", "aug", "sep", "oct", "nov", "dec")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lower_eq(col: Column, value: str) -> Column:
    return F.lower(col) == value.lower()


def lower_in(col: Column, values: Iterable[str]) -> Column:
    return F.lower(col).isin([v.lower() for v in values])


def is_marketplace(mode: Column) -> Column:
    return F.coalesce(lower_in(mode, MARKETPLACE_MODES), F.lit(False))


def is_pending_summary(status: Column) -> Column:
    return F.coalesce(lower_in(status, PENDING_SUMMARY), F.lit(False))


def is_pending_ageing(status: Column) -> Column:
    return F.coalesce(lower_in(status, PENDING_AGEING), F.lit(False))


def is_shipped(status: Column) -> Column:
    low = F.lower(status)
    cond = low.startswith(SHIPPED_PREFIX)
    for word in SHIPPED_CONTAINS:
        cond = cond | low.contains(word)
    return F.coalesce(cond, F.lit(False))


def is_cancelled(status: Column) -> Column:
    return F.coalesce(F.lower(status) == CANCELLED, F.lit(False))


def classify_mode(utm_source: Column, sku_type: Column, allocation_mode: Column) -> Column:
    """Fulfilment mode of a line: the first rule that holds, ignoring case."""
    dealer = lower_eq(utm_source, "Dealer")
    alloc_mp = lower_eq(allocation_mode, "MP")
    alloc_jit = lower_eq(allocation_mode, "JIT")
    return (
        F.when(dealer & alloc_mp, F.lit("MarketPlace SKU -Dealer"))
        .when(dealer & lower_eq(sku_type, "MarketPlace SKU") & alloc_jit, F.lit("JIT/OEM -Dealer"))
        .when(dealer, F.concat(sku_type, F.lit(" -Dealer")))
        .when(lower_eq(allocation_mode, "NONE") | allocation_mode.isNull(), sku_type)
        .when(lower_eq(sku_type, "MarketPlace SKU") & alloc_jit, F.lit("JIT/OEM"))
        .when(lower_in(sku_type, ("Planned Inventory SKU", "Private Label SKU")) & alloc_mp,
              F.lit("MarketPlace SKU"))
        .otherwise(sku_type)
    )


def payment_type(payment_mode: Column) -> Column:
    return F.when(lower_eq(payment_mode, "cod"), F.lit("cod")).otherwise(F.lit("prepaid"))


def liquidation_flag(matched_sku: Column) -> Column:
    return F.when(matched_sku.isNull(), F.lit("False")).otherwise(F.lit("True"))


def is_integer_text(col: Column) -> Column:
    """True for an optionally signed run of ASCII digits (no spaces, point or line break).

    Anchored with ``\\z``: a plain ``$`` would also match before a final line
    break, letting ``'123\\n'`` through.
    """
    return col.rlike(r"^[+-]?[0-9]+\z")


def read_integer(col: Column) -> Column:
    """Read a decimal integer string as BIGINT; anything else gives NULL.

    Leading zeros are allowed ('007' reads as 7).  Spark's own cast would also
    accept surrounding spaces and decimal points, so the text is checked first.
    """
    return F.when(is_integer_text(col), col.try_cast("bigint"))


def yes_flag(col: Column) -> Column:
    return F.coalesce(col == "YES", F.lit(False))


def scrub_short_tag(col: Column, min_len: int = 4, fill: str = "unknown") -> Column:
    return F.when(F.length(col) >= min_len, col).otherwise(F.lit(fill))


def clamp_value(col: Column, minimum: int = 1) -> Column:
    """``minimum`` when ``x <= minimum``, else ``floor(x)``; NULL and NaN stay NULL."""
    clean = F.when(~F.isnan(col), col)
    return F.when(clean <= minimum, F.lit(minimum).cast("bigint")).otherwise(F.floor(clean))


def utc_stamp(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss+0000' of a timestamp, fraction dropped, no zone shift."""
    return F.concat(F.date_format(col.cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss"), F.lit("+0000"))


def utc_stamp_literal(ts: dt.datetime) -> Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S") + "+0000")


def format_currency(col: Column, symbol: str = "₹") -> Column:
    """Symbol, digit groups of three, no decimals: -1234 gives '₹-1,234'."""
    return F.concat(F.lit(symbol), F.format_number(col, 0))


def format_percent(col: Column, grouping: bool = True) -> Column:
    """Whole number followed by '%'; ``grouping`` adds a comma every three digits.  NULL stays NULL."""
    plain = F.when(col.isNotNull(), F.format_string("%d", col.cast("bigint")))
    text = F.format_number(col, 0) if grouping else plain
    return F.concat(text, F.lit("%"))


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def months_back(as_of: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months before ``as_of``'s month."""
    index = as_of.year * 12 + (as_of.month - 1) - n
    return dt.date(index // 12, index % 12 + 1, 1)


def month_label(day: dt.date) -> str:
    return _MONTH_ABBR[day.month - 1]


def age_days(as_of: dt.date, order_date: Column) -> Column:
    return F.datediff(F.lit(as_of), order_date)


def epoch_ms(col: Column) -> Column:
    """Epoch milliseconds of a text value made only of decimal digits, else NULL."""
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("bigint"))


def utc_day_of_epoch_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def null_safe_join_condition(left, right, keys: Iterable[str]) -> Column:
    cond = None
    for key in keys:
        part = left[key].eqNullSafe(right[key])
        cond = part if cond is None else cond & part
    return cond

"""Column expressions shared by the jobs (all built-in Spark functions)."""

from kirana.functions import expressions
from kirana.functions.expressions import (
    AGE_BUCKETS,
    CANCELLED,
    FEATURE_DEFAULTS,
    MARKETPLACE_MODES,
    PENDING_AGEING,
    PENDING_SUMMARY,
    SHIPPED_CONTAINS,
    SHIPPED_PREFIX,
    classify_mode,
    clamp_value,
    format_currency,
    format_percent,
    is_cancelled,
    is_integer_text,
    is_marketplace,
    is_pending_ageing,
    is_pending_summary,
    is_shipped,
    payment_type,
    read_integer,
    scrub_short_tag,
    utc_stamp,
    yes_flag,
)

__all__ = list(expressions.__all__)

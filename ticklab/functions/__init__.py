"""Reusable column expressions (all built-in Spark functions)."""

from ticklab.functions.quotes import body_entries, number_value, quote_price
from ticklab.functions.ticks import (
    FLAT_THRESHOLD,
    LABELS,
    bad_price,
    blank_or_null_asset,
    invalid_tick,
    tick_time,
    trend_label,
    utc_day,
    utc_timestamp,
    windowable_tick,
)

__all__ = [
    "FLAT_THRESHOLD",
    "LABELS",
    "bad_price",
    "blank_or_null_asset",
    "body_entries",
    "invalid_tick",
    "number_value",
    "quote_price",
    "tick_time",
    "trend_label",
    "utc_day",
    "utc_timestamp",
    "windowable_tick",
]

"""Column expressions shared by the operators; all run inside the JVM."""

from ledgerspark.functions.columns import (
    age_days,
    aging_band,
    capitalized,
    counted,
    is_open,
    literal_contains,
    money_text,
    simple_lower,
    stock_status,
    strip_spaces,
    timestamp_text,
)

__all__ = [
    "age_days",
    "aging_band",
    "capitalized",
    "counted",
    "is_open",
    "literal_contains",
    "money_text",
    "simple_lower",
    "stock_status",
    "strip_spaces",
    "timestamp_text",
]

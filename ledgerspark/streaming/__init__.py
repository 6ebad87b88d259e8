"""Structured Streaming versions of the running figures.

Sales, sale lines and payments arrive as appended files. The streams keep
revenue per day, remaining stock per product and each open invoice's balance
current, count every row whenever it arrives (no watermark, nothing is late)
and, once drained, equal their batch counterparts.
"""

from ledgerspark.streaming.figures import (
    drain,
    latest_state,
    read_stream,
    stream_daily_sales,
    stream_invoice_balances,
    stream_stock_levels,
)

__all__ = [
    "drain",
    "latest_state",
    "read_stream",
]

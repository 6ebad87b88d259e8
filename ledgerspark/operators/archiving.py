"""Which sales can leave the ledger in use, and the tables split between it and the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.functions import is_open
from ledgerspark.operators.common import distinct_rows, materialize, parse_as_of, ts_lit
from ledgerspark.schema import Ledger

DEFAULT_CUTOFF = "2024-01-01 00:00:00"
MOVED = ("sale_headers", "sale_items", "payments")


def closed_sales(ledger: Ledger, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Ids of the sales before ``cutoff`` that are no open invoices and had their last payment before it."""
    end = ts_lit(parse_as_of(cutoff))
    old = ledger.sales.filter((F.col("sold_at") < end) & ~F.coalesce(is_open(), F.lit(False)))
    recent = ledger.payments.filter(F.coalesce(F.col("paid_at") >= end, F.lit(True)))
    return old.select("sale_id").join(recent.select("sale_id"), "sale_id", "left_anti").distinct()


def split_ledger(ledger: Ledger, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(what goes to the archive, what stays) of the sales, their lines and their payments; every row is in one of them."""
    closed = materialize(closed_sales(ledger, cutoff))
    tables = {t: ledger.tables()[t] for t in MOVED}
    return (
        {t: df.join(closed, "sale_id", "left_semi").select(df.columns) for t, df in tables.items()},
        {t: df.join(closed, "sale_id", "left_anti").select(df.columns) for t, df in tables.items()},
    )


def archive_summary(sales: DataFrame, sale_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each archived sale with its total and how many lines and payments went with it, repeats once."""
    lines = distinct_rows(sale_items.select("sale_id", "item_id"), ["sale_id", "item_id"]).groupBy("sale_id").agg(F.count("*").alias("lines"))
    paid = distinct_rows(payments.select("sale_id", "payment_id"), ["sale_id", "payment_id"]).groupBy("sale_id").agg(F.count("*").alias("payments"))
    none = F.lit(0)
    return distinct_rows(sales.select("sale_id", "total"), ["sale_id"]).join(lines, "sale_id", "left").join(paid, "sale_id", "left").select(
        "sale_id", "total", F.coalesce("lines", none).alias("lines"), F.coalesce("payments", none).alias("payments")
    )


# Reference SQL (DuckDB).
ARCHIVE_LEDGER_SQL = """
SELECT sale_id, total,
       (SELECT COUNT(DISTINCT item_id) FROM sale_items i WHERE i.sale_id = s.sale_id) AS lines,
       (SELECT COUNT(DISTINCT payment_id) FROM payments p WHERE p.sale_id = s.sale_id) AS payments
FROM sale_headers s
WHERE sold_at < TIMESTAMP '2024-01-01' AND NOT COALESCE(is_credit AND status = 'pendiente', FALSE)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.sale_id = s.sale_id AND (paid_at IS NULL OR paid_at >= TIMESTAMP '2024-01-01'))
"""

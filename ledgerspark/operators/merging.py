"""Customers registered more than once, merged into one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.functions import simple_lower, strip_spaces
from ledgerspark.operators.common import left_join_spreading_nulls, materialize
from ledgerspark.schema import Ledger


def merge_customers(ledger: Ledger) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge customers with one e-mail address into the one with the smallest id.

    Addresses are compared without white space at the ends and ignoring case;
    text without a character on each side of an @ is no address. Returns (the
    merged customers with ``kept_id`` and ``sales_moved``, the remaining
    customers, the sales with their customers' kept ids).
    """
    address = simple_lower(strip_spaces("email"))
    known = ledger.customers.select("customer_id", address.alias("_address")).filter(F.col("_address").rlike("(?s).@."))
    shared = known.groupBy("_address").agg(F.min("customer_id").alias("kept_id"), F.count("*").alias("_n")).filter("_n > 1")
    merged = materialize(known.join(shared, "_address").filter("customer_id <> kept_id").select("customer_id", "kept_id"))
    moved = ledger.sales.join(merged, "customer_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias("_moved"))
    report = merged.join(moved, "customer_id", "left").select(
        "customer_id", "kept_id", F.coalesce("_moved", F.lit(0)).cast("bigint").alias("sales_moved")
    )
    customers = ledger.customers.join(merged, "customer_id", "left_anti").select(ledger.customers.columns)
    sales = left_join_spreading_nulls(ledger.sales, merged, "customer_id", "sale_id").select(
        *[F.coalesce("kept_id", "customer_id").alias(c) if c == "customer_id" else F.col(c) for c in S.SALES.names]
    )
    return report, customers, sales


# Reference SQL (DuckDB).
MERGE_CUSTOMERS_SQL = r"""
WITH known AS (
  SELECT customer_id, lower(regexp_replace(email, '^[\s\x0B\x1C-\x1F\x{85}\p{Z}]+|[\s\x0B\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS address
  FROM customers
), kept AS (
  SELECT *, MIN(customer_id) OVER (PARTITION BY address) AS kept_id FROM known WHERE regexp_matches(address, '(?s).@.')
)
SELECT k.customer_id, k.kept_id, (SELECT COUNT(*) FROM sale_headers s WHERE s.customer_id = k.customer_id) AS sales_moved
FROM kept k WHERE k.customer_id <> k.kept_id
"""

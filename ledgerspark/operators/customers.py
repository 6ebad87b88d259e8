"""Customer directory and debt per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import literal_contains
from ledgerspark.operators.common import money_sum
from ledgerspark.operators.receivables import invoice_balances
from ledgerspark.schema import Ledger


def search_customers(customers: DataFrame, text: str | None = None) -> DataFrame:
    """Customers whose name contains ``text`` (case-insensitive, literal), by name."""
    return (
        customers.filter(literal_contains("name", text))
        .select("customer_id", "name", "phone", "email")
        .orderBy("name", "customer_id")
    )


def customer_debts(ledger: Ledger, text: str | None = None) -> DataFrame:
    """Matching customers with the sum of their open invoice balances (0.00 if none).

    Balances are summed per customer before the join, so the join meets one
    row per customer and namesakes stay apart.
    """
    debts = (
        invoice_balances(ledger.sales, ledger.payments)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("balance").alias("_debt"))
    )
    kept = ledger.customers.filter(literal_contains("name", text)).select(
        "customer_id", "name", "phone", "email"
    )
    return (
        kept.join(debts, "customer_id", "left")
        .select(
            "customer_id", "name", "phone", "email",
            F.coalesce(F.col("_debt"), F.lit(0)).cast("decimal(22,2)").alias("debt"),
        )
        .orderBy("name", "customer_id")
    )


# Reference SQL (DuckDB) for the jobs above with their default parameters.

SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, name, phone, email FROM customers
"""

CUSTOMER_DEBTS_SQL = """
WITH paid AS (
  SELECT sale_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY sale_id
), open_inv AS (
  SELECT s.customer_id, s.total - COALESCE(p.paid, 0) AS balance
  FROM sale_headers s LEFT JOIN paid p ON p.sale_id = s.sale_id
  WHERE s.is_credit AND s.status = 'pendiente'
)
SELECT c.customer_id, c.name, c.phone, c.email,
       CAST(COALESCE((SELECT SUM(balance) FROM open_inv o WHERE o.customer_id = c.customer_id), 0)
            AS DECIMAL(22,2)) AS debt
FROM customers c
"""

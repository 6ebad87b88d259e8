"""Customer statements, best customers, payment method mix, busy hours and stale stock.

A statement lists one customer's account in time order: each counted credit
sale is a charge, each payment on those sales a credit, with the balance the
customer owes after every entry. Payment method mix shows how customers pay,
month by month. Stale stock lists products that have stock on hand but no
counted sale line in a recent window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.functions import counted
from ledgerspark.operators.common import (
    money_sum,
    name_few,
    parse_as_of,
    rounded_mean,
    ts_lit,
)
from ledgerspark.operators.receivables import distinct_payments
from ledgerspark.operators.running import running_total
from ledgerspark.operators.sales import sales_in_period
from ledgerspark.schema import Ledger

STALE_DAYS = 90


def customer_statement(ledger: Ledger) -> DataFrame:
    """Every charge and payment per customer, in time order, with the running balance.

    Charges are counted credit sales with a customer; payments are the
    distinct payments recorded on those sales, as negative amounts. Entries
    without a time come last; at the same time a charge comes before a
    payment, and ties follow the entry's id.
    """
    invoices = ledger.sales.filter(
        counted() & (F.col("is_credit") == F.lit(True)) & F.col("customer_id").isNotNull()
    ).select("customer_id", "sale_id", "sold_at", "total")
    charges = invoices.select(
        "customer_id",
        F.col("sold_at").alias("entry_at"),
        F.lit("invoice").alias("entry"),
        F.col("sale_id").alias("entry_id"),
        "sale_id",
        F.col("total").cast(S.MONEY_SUM).alias("amount"),
    )
    paid = distinct_payments(ledger.payments).join(
        invoices.select("sale_id", "customer_id"), "sale_id", "inner"
    ).select(
        "customer_id",
        F.col("paid_at").alias("entry_at"),
        F.lit("payment").alias("entry"),
        F.col("payment_id").alias("entry_id"),
        "sale_id",
        (-F.col("amount")).cast(S.MONEY_SUM).alias("amount"),
    )
    entries = charges.unionByName(paid)
    order = [F.col("entry_at").asc_nulls_last(), F.col("entry").asc(), F.col("entry_id").asc()]
    with_balance = running_total(entries, "customer_id", order, "amount", "balance")
    return with_balance.select(
        "customer_id", "entry_at", "entry", "entry_id", "sale_id", "amount",
        F.col("balance").cast(S.MONEY_SUM).alias("balance"),
    )


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Revenue and number of counted sales per month and payment method."""
    kept = sales.filter(counted() & F.col("sold_at").isNotNull())
    return kept.groupBy(
        F.trunc(F.to_date("sold_at"), "month").cast("date").alias("month"), "payment_method"
    ).agg(
        money_sum("total").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sale_count"),
    )


def stale_stock(
    ledger: Ledger, as_of: str | dt.datetime = S.DEFAULT_AS_OF, days: int = STALE_DAYS
) -> DataFrame:
    """Products with stock above zero and no counted sale line in the last ``days`` days.

    The window is [as_of - days, as_of]; lines are matched to sales by id.
    last_sold_at is the product's latest counted sale before as_of, NULL if
    it never sold.
    """
    clock = parse_as_of(as_of)
    sales = ledger.sales.filter(counted() & (F.col("sold_at") <= ts_lit(clock))).select("sale_id", "sold_at")
    sold = (
        ledger.sale_items.select("sale_id", "product_id")
        .join(sales, "sale_id", "inner")
        .groupBy("product_id")
        .agg(F.max("sold_at").alias("last_sold_at"))
    )
    since = ts_lit(clock - dt.timedelta(days=days))
    return (
        ledger.products.filter(F.col("stock") > 0)
        .join(sold, "product_id", "left")
        .filter(F.col("last_sold_at").isNull() | (F.col("last_sold_at") < since))
        .select("product_id", "name", "stock", "last_sold_at")
    )


def sales_by_hour(sales: DataFrame) -> DataFrame:
    """Revenue and counted sales per weekday (1 = Monday) and hour of the day.

    Over the whole history; used to staff the till where the shop is busiest.
    """
    kept = sales.filter(counted() & F.col("sold_at").isNotNull())
    return kept.groupBy(
        (F.weekday("sold_at") + 1).cast("int").alias("weekday"),
        F.hour("sold_at").cast("int").alias("hour"),
    ).agg(
        money_sum("total").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sale_count"),
    )


def top_customers(
    ledger: Ledger,
    n: int = 20,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    as_of: str | dt.datetime = S.DEFAULT_AS_OF,
) -> DataFrame:
    """The n customers with the most counted revenue in a period.

    Sales are summed per customer before names are attached; walk-in sales
    have no customer and are left out. Ties go to the smaller customer_id.
    """
    kept = sales_in_period(ledger.sales, start, end, None, as_of).filter(F.col("customer_id").isNotNull())
    per_customer = kept.groupBy("customer_id").agg(
        money_sum("total").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sale_count"),
    )
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    best = per_customer.orderBy(*order).limit(n)
    named = name_few(best, ledger.customers, S.WALK_IN, spread_by="customer_id")
    return named.select(
        "customer_id",
        "customer",
        "revenue",
        "sale_count",
        rounded_mean(F.col("revenue"), F.col("sale_count")).alias("avg_ticket"),
    ).orderBy(*order)


# Reference SQL (DuckDB) for the jobs above with their default parameters.

TOP_CUSTOMERS_SQL = """
WITH per AS (
  SELECT customer_id, SUM(total) AS revenue, COUNT(*) AS n
  FROM sale_headers
  WHERE status <> 'anulada' AND customer_id IS NOT NULL
    AND sold_at >= TIMESTAMP '2024-11-20 00:00:00' AND sold_at < TIMESTAMP '2024-12-21 00:00:00'
  GROUP BY customer_id
  ORDER BY revenue DESC, customer_id ASC
  LIMIT 20
), cents AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS c FROM per)
SELECT p.customer_id, COALESCE(c.name, 'Consumidor Final') AS customer,
       CAST(p.revenue AS DECIMAL(22,2)) AS revenue, CAST(p.n AS BIGINT) AS sale_count,
       CAST(CAST(sign(p.c) * ((2 * abs(p.c) + p.n) // (2 * p.n)) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(22,2))
         AS avg_ticket
FROM cents p LEFT JOIN customers c ON c.customer_id = p.customer_id
"""

SALES_BY_HOUR_SQL = """
SELECT CAST(isodow(sold_at) AS INTEGER) AS weekday, CAST(hour(sold_at) AS INTEGER) AS hour,
       CAST(SUM(total) AS DECIMAL(22,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale_headers
WHERE status <> 'anulada' AND sold_at IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_STATEMENT_SQL = """
WITH inv AS (
  SELECT customer_id, sale_id, sold_at, total FROM sale_headers
  WHERE status <> 'anulada' AND is_credit AND customer_id IS NOT NULL
), entries AS (
  SELECT customer_id, sold_at AS entry_at, 'invoice' AS entry, sale_id AS entry_id, sale_id,
         CAST(total AS DECIMAL(22,2)) AS amount
  FROM inv
  UNION ALL
  SELECT i.customer_id, p.paid_at, 'payment', p.payment_id, p.sale_id,
         CAST(-p.amount AS DECIMAL(22,2))
  FROM (SELECT DISTINCT * FROM payments) p JOIN inv i ON i.sale_id = p.sale_id
)
SELECT customer_id, entry_at, entry, entry_id, sale_id, amount,
       CAST(SUM(amount) OVER (PARTITION BY customer_id
                              ORDER BY entry_at ASC NULLS LAST, entry, entry_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
         AS balance
FROM entries
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, payment_method,
       CAST(SUM(total) AS DECIMAL(22,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale_headers
WHERE status <> 'anulada' AND sold_at IS NOT NULL
GROUP BY 1, 2
"""

STALE_STOCK_SQL = """
WITH sold AS (
  SELECT i.product_id, MAX(s.sold_at) AS last_sold_at
  FROM sale_items i JOIN sale_headers s ON s.sale_id = i.sale_id
  WHERE s.status <> 'anulada' AND s.sold_at <= TIMESTAMP '2024-12-20 12:00:00'
  GROUP BY i.product_id
)
SELECT p.product_id, p.name, p.stock, s.last_sold_at
FROM products p LEFT JOIN sold s ON s.product_id = p.product_id
WHERE p.stock > 0
  AND (s.last_sold_at IS NULL OR s.last_sold_at < TIMESTAMP '2024-09-21 12:00:00')
"""

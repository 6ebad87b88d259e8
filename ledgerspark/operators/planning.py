"""Reports for decisions: what to buy, whom to give credit, what came in and what is owed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.functions import age_days, aging_band, counted
from ledgerspark.operators.common import distinct_rows, money_sum, parse_as_of
from ledgerspark.operators.customers import customer_debts
from ledgerspark.operators.receivables import distinct_payments
from ledgerspark.operators.sales import sales_in_period
from ledgerspark.schema import Ledger


def restock_plan(
    ledger: Ledger, start: str | dt.date | None = None, end: str | dt.date | None = None
) -> DataFrame:
    """Products whose stock won't last another period like this one, with the units to order.

    The order leaves min_stock on hand after selling as many units again.
    """
    sales = sales_in_period(ledger.sales, start, end).select("sale_id")
    lines = ledger.sale_items.select("sale_id", "item_id", "product_id", "quantity").join(sales, "sale_id", "left_semi")
    sold = distinct_rows(lines, ["sale_id", "item_id"]).groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    units = F.coalesce("_sold", F.lit(0)).cast("bigint")
    return (
        ledger.products.join(sold, "product_id", "left")
        .select("product_id", "name", "stock", "min_stock", units.alias("units_sold"))
        .withColumn("order_units", F.col("units_sold") + F.col("min_stock") - F.col("stock"))
        .filter(F.col("order_units") > 0)
    )


def customer_credit_limits(ledger: Ledger, limits: DataFrame) -> DataFrame:
    """Every customer's debt against the limit agreed; without a limit any debt is allowed."""
    owed = customer_debts(ledger).select("customer_id", "name", "debt")
    return owed.join(limits.select("customer_id", "credit_limit"), "customer_id", "left").select(
        "customer_id",
        "name",
        "debt",
        "credit_limit",
        (F.col("credit_limit") - F.col("debt")).cast(S.MONEY_SUM).alias("available"),
        F.coalesce(F.col("debt") > F.col("credit_limit"), F.lit(False)).alias("over_limit"),
    )


def daily_takings(ledger: Ledger) -> DataFrame:
    """Money received per day and method, from direct sales and from payments on account."""
    none = F.lit(0).cast(S.MONEY)
    direct = ledger.sales.filter(counted() & (F.col("payment_method") != S.METHOD_CREDIT)).select(
        F.to_date("sold_at").alias("day"), "payment_method", F.col("total").alias("sale"), none.alias("payment")
    )
    on_account = distinct_rows(ledger.payments, ["payment_id"]).select(
        F.to_date("paid_at").alias("day"), "payment_method", none.alias("sale"), F.col("amount").alias("payment")
    )
    return (
        direct.unionByName(on_account)
        .filter(F.col("day").isNotNull())
        .groupBy("day", "payment_method")
        .agg(money_sum("sale").alias("sales"), money_sum("payment").alias("account_payments"))
        .withColumn("takings", (F.col("sales") + F.col("account_payments")).cast(S.MONEY_SUM))
    )


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def receivables_trend(ledger: Ledger, as_of: str | dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """Open credit sales and what they owed at each month's end, per aging band.

    Payments are summed per sale and month first, so a sale carries at most one
    amount for each month, however many payments it has.
    """
    last = F.lit((parse_as_of(as_of).date().replace(day=1) - dt.timedelta(days=1)).replace(day=1))
    credit = (
        ledger.sales.filter(counted() & F.col("is_credit"))
        .select("sale_id", "sold_at", "total", _month("sold_at").alias("_first"))
        .filter(F.col("_first") <= last)
    )
    paid = (
        distinct_payments(ledger.payments)
        .groupBy("sale_id", _month("paid_at").alias("month"))
        .agg(F.sum("amount").cast(S.MONEY_SUM).alias("amount"))
        .groupBy("sale_id")
        .agg(F.collect_list(F.struct("month", "amount")).alias("_paid"))
    )
    months = F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("month")
    paid_by_then = F.aggregate(
        F.coalesce("_paid", F.array()),
        F.lit(0).cast(S.MONEY_SUM),
        lambda so_far, p: (
            so_far + F.when(p["month"].isNull() | (p["month"] <= F.col("month")), p["amount"]).otherwise(0)
        ).cast(S.MONEY_SUM),
    )
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    owed = (
        credit.join(paid, "sale_id", "left")
        .select("sold_at", "total", "_paid", months)
        .select("month", aging_band(age_days("sold_at", month_end)).alias("band"), (F.col("total") - paid_by_then).alias("_owed"))
        .filter(F.col("_owed") > 0)
        .groupBy("month", "band")
        .agg(F.count("*").alias("_invoices"), F.sum("_owed").alias("_balance"))
    )
    every = (
        credit.agg(F.min("_first").alias("_first"))
        .select(months)
        .select("month", F.explode(F.array(*map(F.lit, S.AGING_BANDS))).alias("band"))
    )
    return every.join(owed, ["month", "band"], "left").select(
        "month",
        "band",
        F.coalesce("_invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("_balance", F.lit(0)).cast(S.MONEY_SUM).alias("balance"),
    )


RESTOCK_PLAN_SQL = """
WITH sold AS (
  SELECT i.product_id, SUM(i.quantity) AS units
  FROM (SELECT DISTINCT * FROM sale_items) i JOIN sale_headers s ON s.sale_id = i.sale_id
  WHERE s.status <> 'anulada'
    AND s.sold_at >= TIMESTAMP '2024-11-20 00:00:00' AND s.sold_at < TIMESTAMP '2024-12-21 00:00:00'
  GROUP BY i.product_id
)
SELECT p.product_id, p.name, p.stock, p.min_stock, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(units, 0) + p.min_stock - p.stock AS BIGINT) AS order_units
FROM products p LEFT JOIN sold ON sold.product_id = p.product_id
WHERE COALESCE(units, 0) + p.min_stock - p.stock > 0
"""

CUSTOMER_CREDIT_LIMITS_SQL = """
WITH paid AS (
  SELECT sale_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY sale_id
), owed AS (
  SELECT s.customer_id, SUM(s.total - COALESCE(p.paid, 0)) AS debt
  FROM sale_headers s LEFT JOIN paid p ON p.sale_id = s.sale_id
  WHERE s.is_credit AND s.status = 'pendiente'
  GROUP BY s.customer_id
), debts AS (
  SELECT c.customer_id, c.name, CAST(COALESCE(o.debt, 0) AS DECIMAL(22,2)) AS debt
  FROM customers c LEFT JOIN owed o ON o.customer_id = c.customer_id
)
SELECT d.customer_id, d.name, d.debt, l.credit_limit,
       CAST(l.credit_limit - d.debt AS DECIMAL(22,2)) AS available,
       COALESCE(d.debt > l.credit_limit, FALSE) AS over_limit
FROM debts d LEFT JOIN credit_limits l ON l.customer_id = d.customer_id
"""

DAILY_TAKINGS_SQL = """
WITH money AS (
  SELECT CAST(sold_at AS DATE) AS day, payment_method, total AS sale, 0 AS payment
  FROM sale_headers WHERE status <> 'anulada' AND payment_method <> 'Cuenta Corriente'
  UNION ALL
  SELECT CAST(paid_at AS DATE), payment_method, 0, amount FROM (SELECT DISTINCT * FROM payments)
)
SELECT day, payment_method, CAST(SUM(sale) AS DECIMAL(22,2)) AS sales,
       CAST(SUM(payment) AS DECIMAL(22,2)) AS account_payments,
       CAST(SUM(sale) + SUM(payment) AS DECIMAL(22,2)) AS takings
FROM money WHERE day IS NOT NULL
GROUP BY day, payment_method
"""

RECEIVABLES_TREND_SQL = """
WITH credit AS (
  SELECT sale_id, sold_at, total FROM sale_headers
  WHERE is_credit AND status <> 'anulada' AND sold_at IS NOT NULL
), months AS (
  SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(sold_at)), TIMESTAMP '2024-11-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM credit
), ends AS (
  SELECT month, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end FROM months
), owed AS (
  SELECT e.month, e.month_end, c.sale_id, c.sold_at, c.total - COALESCE(SUM(p.amount), 0) AS owed
  FROM ends e JOIN credit c ON c.sold_at < e.month_end
  LEFT JOIN (SELECT DISTINCT * FROM payments) p
    ON p.sale_id = c.sale_id AND (p.paid_at IS NULL OR p.paid_at < e.month_end)
  GROUP BY e.month, e.month_end, c.sale_id, c.sold_at, c.total
), banded AS (
  SELECT month, owed, CASE WHEN month_end - sold_at < INTERVAL 8 DAY THEN 'verde'
                           WHEN month_end - sold_at < INTERVAL 31 DAY THEN 'amarilla' ELSE 'roja' END AS band
  FROM owed WHERE owed > 0
)
SELECT m.month, b.band, COUNT(o.owed) AS invoices, CAST(COALESCE(SUM(o.owed), 0) AS DECIMAL(22,2)) AS balance
FROM months m CROSS JOIN (VALUES ('verde'), ('amarilla'), ('roja')) b(band)
LEFT JOIN banded o ON o.month = m.month AND o.band = b.band
GROUP BY m.month, b.band
"""

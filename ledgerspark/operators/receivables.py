"""Receivables: what each invoice has been paid, what is owed and for how long.

An *invoice* is a credit sale; it is *open* while its status is pending,
whatever its balance. Payments are summed per sale before any join, so an
invoice with several payments is never multiplied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.functions import age_days, aging_band, is_open
from ledgerspark.operators.common import (
    attach_customer_name,
    distinct_rows,
    money_sum,
    name_few,
    parse_as_of,
    ts_lit,
)
from ledgerspark.schema import Ledger


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments with exact repeated rows collapsed (repeats share a payment_id).

    Rows are hash partitioned by sale_id first, so collapsing repeats and any
    later per-sale aggregate or join on sale_id share that one shuffle.
    """
    return distinct_rows(payments.repartition("sale_id"), ["sale_id", "payment_id"])


def paid_per_invoice(payments: DataFrame) -> DataFrame:
    """Sum and number of distinct payments per sale, whatever the sale's state."""
    return distinct_payments(payments).groupBy("sale_id").agg(
        money_sum("amount").alias("paid"),
        F.count(F.lit(1)).cast("bigint").alias("payment_count"),
    )


def open_invoices(sales: DataFrame) -> DataFrame:
    return sales.filter(is_open()).select("sale_id", "customer_id", "sold_at", "total")


def invoice_balances(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Open invoices with paid (0.00 if none) and balance = total - paid."""
    paid = paid_per_invoice(payments).select("sale_id", "paid")
    joined = open_invoices(sales).join(paid, "sale_id", "left")
    paid_col = F.coalesce(F.col("paid"), F.lit(0)).cast(S.MONEY_SUM)
    return joined.select(
        "sale_id",
        "customer_id",
        "sold_at",
        "total",
        paid_col.alias("paid"),
        (F.col("total") - paid_col).cast(S.MONEY_SUM).alias("balance"),
    )


def total_receivables(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum of the balances of all open invoices; 0.00 if there are none."""
    return invoice_balances(sales, payments).agg(money_sum("balance").alias("debt"))


def receivables_by_customer(ledger: Ledger) -> DataFrame:
    """Open invoices summed per customer id, largest balance first.

    Invoices are aggregated before the customer's name is attached, so the
    join sees one row per customer; walk-in invoices form one group.
    """
    per_customer = invoice_balances(ledger.sales, ledger.payments).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        money_sum("total").alias("total"),
        money_sum("paid").alias("paid"),
        money_sum("balance").alias("balance"),
    )
    named = attach_customer_name(per_customer, ledger.customers, S.WALK_IN, spread_by="customer_id")
    return named.select("customer_id", "customer", "invoices", "total", "paid", "balance").orderBy(
        F.col("balance").desc(), F.col("customer_id").desc()
    )


def _aged(ledger: Ledger, as_of: str | dt.datetime) -> DataFrame:
    clock = ts_lit(parse_as_of(as_of))
    return invoice_balances(ledger.sales, ledger.payments).withColumn(
        "age_days", age_days("sold_at", clock)
    )


def receivables_aging(ledger: Ledger, as_of: str | dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """Every open invoice with its age in whole days and traffic-light band, oldest first."""
    aged = _aged(ledger, as_of).withColumn("band", aging_band("age_days"))
    named = attach_customer_name(aged, ledger.customers, S.WALK_IN, spread_by="sale_id")
    return named.select(
        "sale_id", "customer", "sold_at", "total", "paid", "balance", "age_days", "band"
    ).orderBy(F.col("sold_at").asc_nulls_last(), F.col("sale_id"))


def overdue_invoices(
    ledger: Ledger, as_of: str | dt.datetime = S.DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Open invoices older than ``days`` whole days, greatest age first."""
    late = _aged(ledger, as_of).filter(F.col("age_days") > F.lit(days))
    named = attach_customer_name(late, ledger.customers, S.NO_CUSTOMER, spread_by="sale_id")
    return named.select(
        "sale_id", "customer", "sold_at", "total", "paid", "balance", "age_days"
    ).orderBy(F.col("age_days").desc(), F.col("sale_id").desc())


def payable_invoices(ledger: Ledger) -> DataFrame:
    """Open invoices offered for payment, zero balances included, oldest first."""
    bal = invoice_balances(ledger.sales, ledger.payments)
    named = attach_customer_name(bal, ledger.customers, S.NO_CUSTOMER, spread_by="sale_id")
    return named.orderBy(F.col("sold_at").asc_nulls_last(), F.col("sale_id")).select(
        "sale_id", "customer", "total", "paid", "balance"
    )


def aging_band_counts(ledger: Ledger, as_of: str | dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """Open invoices and balance per aging band; always the three bands."""
    band = aging_band("age_days")
    sums = _aged(ledger, as_of).agg(
        *[
            agg
            for label in S.AGING_BANDS
            for agg in (
                F.count_if(band == F.lit(label)).cast("bigint").alias(f"n_{label}"),
                money_sum(F.when(band == F.lit(label), F.col("balance"))).alias(f"b_{label}"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("band"),
                F.col(f"n_{label}").alias("invoices"),
                F.col(f"b_{label}").alias("balance"),
            )
            for label in S.AGING_BANDS
        ]
    )
    return sums.select(F.inline(rows))


def payment_history(ledger: Ledger, n: int = 50) -> DataFrame:
    """The newest n payments of existing sales, any status, with the customer's name.

    A missing payment time sorts as the newest. Payments of sales absent from
    the ledger drop out; a sale without a known customer shows a dash.
    """
    sales = ledger.sales.select("sale_id", "customer_id")
    pays = distinct_payments(ledger.payments).join(sales, "sale_id", "inner")
    order = [F.col("paid_at").desc_nulls_first(), F.col("payment_id").desc()]
    newest = pays.orderBy(*order).limit(n)
    named = name_few(newest, ledger.customers, S.NO_CUSTOMER, spread_by="payment_id")
    return named.select(
        "payment_id", "customer", "sale_id", "amount", "payment_method", "paid_at", "notes"
    ).orderBy(*order)


def newly_settled(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Only the invoices that ``settle_invoices`` marks paid, as they are then."""
    paid = paid_per_invoice(payments).select("sale_id", "paid")
    covered = sales.filter(is_open()).join(paid, "sale_id").filter(F.col("paid") >= F.col("total"))
    return covered.withColumn("status", F.lit(S.STATUS_PAID)).select(*S.SALES.names)


def settle_invoices(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Mark open invoices paid once their recorded payments cover the total.

    The comparison is exact decimal arithmetic; an invoice needs at least one
    payment, so a zero-total invoice without payments stays pending.
    """
    paid = paid_per_invoice(payments).select("sale_id", "paid")
    joined = sales.join(paid, "sale_id", "left")
    covered = is_open() & F.col("paid").isNotNull() & (F.col("paid") >= F.col("total"))
    cols = [
        F.when(covered, F.lit(S.STATUS_PAID)).otherwise(F.col("status")).alias("status")
        if f.name == "status"
        else F.col(f.name)
        for f in S.SALES.fields
    ]
    return joined.select(*cols)


# Reference SQL (DuckDB) for the jobs above with their default parameters
# (as_of 2024-12-20 12:00:00, 30 overdue days, 50 newest payments).

_OPEN_BALANCES_SQL = """
WITH paid AS (
  SELECT sale_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY sale_id
), bal AS (
  SELECT s.sale_id, s.customer_id, s.sold_at, s.total,
         CAST(COALESCE(p.paid, 0) AS DECIMAL(22,2)) AS paid,
         CAST(s.total - COALESCE(p.paid, 0) AS DECIMAL(22,2)) AS balance
  FROM sale_headers s LEFT JOIN paid p ON p.sale_id = s.sale_id
  WHERE s.is_credit AND s.status = 'pendiente'
), aged AS (
  SELECT *,
    CAST(CASE WHEN d >= 0 THEN d // 86400000000 ELSE -((-d) // 86400000000) END AS INTEGER)
      AS age_days
  FROM (SELECT *, epoch_us(TIMESTAMP '2024-12-20 12:00:00') - epoch_us(sold_at) AS d FROM bal)
)
"""

PAID_PER_INVOICE_SQL = """
SELECT sale_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS paid,
       CAST(COUNT(*) AS BIGINT) AS payment_count
FROM (SELECT DISTINCT * FROM payments)
GROUP BY sale_id
"""

INVOICE_BALANCES_SQL = _OPEN_BALANCES_SQL + """
SELECT sale_id, customer_id, sold_at, total, paid, balance FROM bal
"""

TOTAL_RECEIVABLES_SQL = _OPEN_BALANCES_SQL + """
SELECT CAST(COALESCE(SUM(balance), 0) AS DECIMAL(22,2)) AS debt FROM bal
"""

RECEIVABLES_BY_CUSTOMER_SQL = _OPEN_BALANCES_SQL + """
SELECT g.customer_id, COALESCE(c.name, 'Consumidor Final') AS customer, g.invoices,
       g.total, g.paid, g.balance
FROM (
  SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS invoices,
         CAST(SUM(total) AS DECIMAL(22,2)) AS total,
         CAST(SUM(paid) AS DECIMAL(22,2)) AS paid,
         CAST(SUM(balance) AS DECIMAL(22,2)) AS balance
  FROM bal GROUP BY customer_id
) g LEFT JOIN customers c ON c.customer_id = g.customer_id
"""

RECEIVABLES_AGING_SQL = _OPEN_BALANCES_SQL + """
SELECT a.sale_id, COALESCE(c.name, 'Consumidor Final') AS customer, a.sold_at, a.total,
       a.paid, a.balance, a.age_days,
       CASE WHEN COALESCE(a.age_days, 0) <= 7 THEN 'verde'
            WHEN COALESCE(a.age_days, 0) <= 30 THEN 'amarilla' ELSE 'roja' END AS band
FROM aged a LEFT JOIN customers c ON c.customer_id = a.customer_id
"""

OVERDUE_INVOICES_SQL = _OPEN_BALANCES_SQL + """
SELECT a.sale_id, COALESCE(c.name, '—') AS customer, a.sold_at, a.total, a.paid,
       a.balance, a.age_days
FROM aged a LEFT JOIN customers c ON c.customer_id = a.customer_id
WHERE a.age_days > 30
"""

PAYABLE_INVOICES_SQL = _OPEN_BALANCES_SQL + """
SELECT b.sale_id, COALESCE(c.name, '—') AS customer, b.total, b.paid, b.balance
FROM bal b LEFT JOIN customers c ON c.customer_id = b.customer_id
"""

AGING_BAND_COUNTS_SQL = _OPEN_BALANCES_SQL + """
, banded AS (
  SELECT balance,
         CASE WHEN COALESCE(age_days, 0) <= 7 THEN 'verde'
              WHEN COALESCE(age_days, 0) <= 30 THEN 'amarilla' ELSE 'roja' END AS band
  FROM aged
)
SELECT b.band, CAST(COUNT(x.band) AS BIGINT) AS invoices,
       CAST(COALESCE(SUM(x.balance), 0) AS DECIMAL(22,2)) AS balance
FROM (VALUES ('verde'), ('amarilla'), ('roja')) b(band)
LEFT JOIN banded x ON x.band = b.band
GROUP BY b.band
"""

PAYMENT_HISTORY_SQL = """
WITH p AS (
  SELECT DISTINCT p.*, s.customer_id
  FROM payments p JOIN sale_headers s ON s.sale_id = p.sale_id
), newest AS (
  SELECT * FROM p ORDER BY paid_at DESC NULLS FIRST, payment_id DESC LIMIT 50
)
SELECT n.payment_id, COALESCE(c.name, '—') AS customer, n.sale_id, n.amount,
       n.payment_method, n.paid_at, n.notes
FROM newest n LEFT JOIN customers c ON c.customer_id = n.customer_id
"""

SETTLE_INVOICES_SQL = """
WITH paid AS (
  SELECT sale_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY sale_id
)
SELECT s.sale_id, s.customer_id, s.sold_at, s.subtotal, s.discount, s.total, s.payment_method,
       s.is_credit,
       CASE WHEN s.is_credit AND s.status = 'pendiente' AND p.paid IS NOT NULL
                 AND p.paid >= s.total THEN 'pagada' ELSE s.status END AS status,
       s.notes
FROM sale_headers s LEFT JOIN paid p ON p.sale_id = s.sale_id
"""

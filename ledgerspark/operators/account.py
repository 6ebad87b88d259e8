"""Money paid on account: what a customer pays goes to their open invoices, oldest first.

Both the accepted amounts and the invoices of a customer are laid end to end along the
cents they owe. Where an amount and an invoice overlap, that much of the one pays the
other. Every stretch begins where an amount or an invoice begins, so there are at most
as many as both together, and a customer with very many of them is spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.operators.common import materialize, parse_as_of, ts_lit
from ledgerspark.operators.ids import assign_ids, last_id
from ledgerspark.operators.payments import accept_in_order
from ledgerspark.operators.receivables import invoice_balances
from ledgerspark.operators.running import running_aggregate, running_total
from ledgerspark.schema import Ledger


def _owed(ledger: Ledger) -> DataFrame:
    """Open invoices with something left to pay, in cents, of known customers."""
    return (
        invoice_balances(ledger.sales, ledger.payments)
        .filter(F.col("customer_id").isNotNull() & (F.col("balance") > 0))
        .select("customer_id", "sale_id", "sold_at", (F.col("balance") * 100).cast("bigint").alias("_cents"))
    )


def assess_account_payments(requests: DataFrame, sales: DataFrame, owed: DataFrame) -> DataFrame:
    """Every request with its customer, the cents it takes (NULL if refused) and its reason.

    Reasons in order: no_customer, bad_method, bad_amount (below 0.01, or no amount when
    nothing is owed), exceeds_debt.
    """
    customers = sales.select("sale_id", "customer_id").join(requests.select("sale_id"), "sale_id", "left_semi")
    debts = owed.groupBy("customer_id").agg(F.sum("_cents").alias("_cap"))
    amount, method = F.col("amount"), F.col("payment_method")
    early = (
        F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(method.isNull() | ~method.isin(*S.PAYMENT_METHODS), F.lit("bad_method"))
        .when(amount <= 0, F.lit("bad_amount"))
    )
    asked = materialize(requests.join(customers, "sale_id", "left").withColumn("_early", early))
    candidates = (
        asked.filter(F.col("_early").isNull())
        .join(debts, "customer_id", "left")
        .select("seq", "customer_id", (amount * 100).cast("bigint").alias("_cents"), F.coalesce("_cap", F.lit(0)).alias("_cap"))
    )
    late = F.when(~F.col("_accepted"), F.when(amount.isNull(), F.lit("bad_amount")).otherwise(F.lit("exceeds_debt")))
    reason = F.coalesce("_early", late)
    return asked.join(accept_in_order(candidates, "customer_id"), "seq", "left").select(
        "seq", "customer_id", "payment_method", "notes", F.when(reason.isNull(), F.col("_taken")).alias("_cents"), reason.alias("reason")
    )


def spread_over_invoices(accepted: DataFrame, owed: DataFrame) -> DataFrame:
    """The part of each accepted request that pays each invoice: ``accepted`` with sale_id, _at and _part."""
    debtors = owed.join(accepted.select("customer_id"), "customer_id", "left_semi")
    money = running_total(accepted, "customer_id", [F.col("seq")], "_cents", "_money_end")
    money = materialize(money.withColumn("_money", F.col("_money_end") - F.col("_cents")).drop("_cents"))
    oldest_first = [F.col("sold_at").asc_nulls_last(), F.col("sale_id")]
    debt = running_total(debtors, "customer_id", oldest_first, "_cents", "_debt_end")
    debt = materialize(debt.select("customer_id", "sale_id", "_debt_end", (F.col("_debt_end") - F.col("_cents")).alias("_debt")))
    starts = (
        money.select("customer_id", F.col("_money").alias("_at"), "_money")
        .unionByName(debt.select("customer_id", F.col("_debt").alias("_at"), "_debt"), allowMissingColumns=True)
        .groupBy("customer_id", "_at")
        .agg(F.max("_money").alias("_money_here"), F.max("_debt").alias("_debt_here"))
    )
    for what in ("_money", "_debt"):  # the amount and the invoice that each stretch lies in
        starts = running_aggregate(starts, ["customer_id"], [F.col("_at")], what + "_here", what, "max")
    return (
        starts.select("customer_id", "_at", "_money", "_debt")
        .join(money, ["customer_id", "_money"])
        .join(debt, ["customer_id", "_debt"])
        .withColumn("_part", F.least("_money_end", "_debt_end") - F.col("_at"))
        .filter(F.col("_part") > 0)
    )


def pay_on_account(
    ledger: Ledger, requests: DataFrame, as_of: str | dt.datetime = S.DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Spread each request's money over all that its sale's customer owes, in seq order.

    Returns (new payments with the seq of their request, refused requests with their
    first reason). Ids follow the requests, then the age of the invoices.
    """
    owed = materialize(_owed(ledger))
    assessed = materialize(assess_account_payments(requests, ledger.sales, owed))
    parts = spread_over_invoices(assessed.filter(F.col("reason").isNull()).drop("reason"), owed)
    numbered = materialize(assign_ids(parts, "payment_id", ["seq", "_at"], last_id(ledger, "payments")))
    payments = numbered.select(
        "payment_id",
        "seq",
        "sale_id",
        (F.col("_part").cast("decimal(20,0)") / 100).cast(S.MONEY).alias("amount"),
        ts_lit(parse_as_of(as_of)).alias("paid_at"),
        "payment_method",
        F.when(F.col("notes") != "", F.col("notes")).alias("notes"),
    )
    return payments, assessed.filter(F.col("reason").isNotNull()).select("seq", "reason")


# Reference SQL (DuckDB): each customer's requests are walked recursively, carrying what is owed.
_ACCOUNT_SQL = """
WITH RECURSIVE owed AS (
  SELECT s.customer_id, s.sale_id, s.sold_at, s.total - COALESCE(p.paid, 0) AS balance
  FROM sale_headers s
  LEFT JOIN (SELECT sale_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY sale_id) p USING (sale_id)
  WHERE s.is_credit AND s.status = 'pendiente' AND s.customer_id IS NOT NULL AND s.total > COALESCE(p.paid, 0)
), debts AS (
  SELECT customer_id, CAST(SUM(balance) AS DECIMAL(22,2)) AS debt FROM owed GROUP BY customer_id
), asked AS (
  SELECT r.seq, r.amount, r.payment_method, r.notes, s.customer_id, COALESCE(d.debt, 0) AS debt,
    CASE WHEN s.customer_id IS NULL THEN 'no_customer'
         WHEN r.payment_method IS NULL OR r.payment_method NOT IN ('Efectivo', 'Tarjeta', 'Transferencia') THEN 'bad_method'
         WHEN r.amount < 0.01 THEN 'bad_amount' END AS early
  FROM payment_requests r LEFT JOIN sale_headers s USING (sale_id) LEFT JOIN debts d USING (customer_id)
), queued AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY seq) AS n FROM asked WHERE early IS NULL
), walk AS (
  SELECT customer_id, n, seq, amount, CAST(debt AS DECIMAL(22,2)) AS due FROM queued WHERE n = 1
  UNION ALL
  SELECT q.customer_id, q.n, q.seq, q.amount,
         CAST(CASE WHEN w.amount IS NULL THEN 0 WHEN w.amount <= w.due THEN w.due - w.amount ELSE w.due END AS DECIMAL(22,2))
  FROM walk w JOIN queued q ON q.customer_id = w.customer_id AND q.n = w.n + 1
), taken AS (
  SELECT seq, CASE WHEN amount IS NULL THEN NULLIF(due, 0) WHEN amount <= due THEN amount END AS taken FROM walk
), decided AS (
  SELECT a.*, t.taken, COALESCE(early, CASE WHEN taken IS NULL THEN IF(amount IS NULL, 'bad_amount', 'exceeds_debt') END) AS reason
  FROM asked a LEFT JOIN taken t USING (seq)
)
"""

ACCOUNT_PAYMENTS_SQL = _ACCOUNT_SQL + """
, money AS (
  SELECT *, SUM(taken) OVER (PARTITION BY customer_id ORDER BY seq) AS money_end FROM decided WHERE reason IS NULL
), debt AS (
  SELECT *, SUM(balance) OVER (PARTITION BY customer_id ORDER BY sold_at NULLS LAST, sale_id) AS debt_end FROM owed
), parts AS (
  SELECT seq, sale_id, debt_end, payment_method, notes,
         LEAST(money_end, debt_end) - GREATEST(money_end - taken, debt_end - balance) AS part
  FROM money JOIN debt USING (customer_id)
)
SELECT (SELECT COALESCE(MAX(payment_id), 0) FROM payments) + ROW_NUMBER() OVER (ORDER BY seq, debt_end) AS payment_id,
       seq, sale_id, CAST(part AS DECIMAL(12,2)) AS amount, TIMESTAMP '2024-12-20 12:00:00' AS paid_at,
       payment_method, NULLIF(notes, '') AS notes
FROM parts WHERE part > 0
"""

ACCOUNT_PAYMENT_REJECTS_SQL = _ACCOUNT_SQL + "SELECT seq, reason FROM decided WHERE reason IS NOT NULL"

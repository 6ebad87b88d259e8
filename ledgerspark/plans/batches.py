"""Checkout and payment jobs over a ledger directory.

``ledger_dir`` may be a store of published versions, and the request logs may lie
in a folder of their own (``requests_dir``). Both batches publish one new version
(new sales and lines with reduced stock, or new payments with settled invoices)
together with the refused requests, and leave the input ledger untouched so that
a failed run is simply retried.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.operators import account as AC
from ledgerspark.operators import carts as CA
from ledgerspark.operators import checkout as CO
from ledgerspark.operators import payments as PA
from ledgerspark.operators import receivables as R
from ledgerspark.operators.common import materialize
from ledgerspark.plans.changes import job_store, publish_change
from ledgerspark.sources.ledger_io import load_ledger, load_requests


def _carts(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None):
    ledger = load_ledger(spark, ledger_dir)
    events = load_requests(spark, requests_dir or ledger_dir, "cart_events")
    return ledger, CA.build_carts(events, ledger.products)


def _posted(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None, as_of: str = S.DEFAULT_AS_OF):
    ledger, (lines, refused_events) = _carts(spark, ledger_dir, requests_dir)
    checkouts = load_requests(spark, requests_dir or ledger_dir, "checkouts")
    new_sales, new_items, refused, outcomes = CO.post_sales(ledger, lines, checkouts, as_of)
    return ledger, refused_events, new_sales, new_items, refused, outcomes


def _publish_sales(spark: SparkSession, ledger_dir: str, requests_dir: str | None, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Post every valid cart and publish the new ledger; returns the new sales and all outcomes."""
    ledger, refused_events, new_sales, new_items, refused, outcomes = _posted(spark, ledger_dir, requests_dir, as_of)
    version = publish_change(
        spark,
        "checkout",
        ledger_dir,
        written={
            "products": CO.decrement_stock(ledger.products, new_items),
            "sale_headers": new_sales.select(*[f.name for f in S.SALES.fields]),
            "sale_items": new_items,
            "checkout_outcomes": outcomes,
            "cart_event_rejects": refused_events,
            "checkout_rejects": refused,
        },
        kept=("customers", "payments", "sale_headers", "sale_items"),
    )
    return new_sales, spark.read.parquet(f"{version}/checkout_outcomes.parquet")


def _store_pair(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write a job's result and what it refuses into a new folder; returns the first, read back."""
    folder = f"{job_store(spark, job)}/{uuid.uuid4().hex}"
    for table, df in tables.items():
        df.write.parquet(f"{folder}/{table}.parquet")
    return spark.read.parquet(f"{folder}/{next(iter(tables))}.parquet")


def run_build_carts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Cart lines each cart holds after replaying the till's events; the refused events are written beside them."""
    lines, refused = _carts(spark, ledger_dir)[1]
    return _store_pair(spark, "carts", {"cart_lines": lines, "cart_event_rejects": refused})


def run_cart_event_rejects(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Add events the cart replay refuses, with the first reason."""
    return _carts(spark, ledger_dir)[1][1]


def run_price_carts(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Subtotal, discount and total of every priced checkout; the refused ones are written beside them."""
    _, (lines, _) = _carts(spark, ledger_dir, requests_dir)
    priced, refused = CA.price_carts(lines, load_requests(spark, requests_dir or ledger_dir, "checkouts"))
    return _store_pair(spark, "prices", {"priced_carts": priced, "price_rejects": refused})


def run_post_sales(
    spark: SparkSession, ledger_dir: str, requests_dir: str | None = None, as_of: str = S.DEFAULT_AS_OF
) -> DataFrame:
    """Post the accepted checkouts, publish the new ledger and return the new sales."""
    return _publish_sales(spark, ledger_dir, requests_dir, as_of)[0]


def run_post_sales_items(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """New sale lines for the accepted checkouts."""
    return _posted(spark, ledger_dir)[3]


def run_checkout_rejects(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Checkouts that are refused, with the first reason."""
    ledger, (lines, _) = _carts(spark, ledger_dir, requests_dir)
    assessed = CO.assess_checkouts(ledger, lines, load_requests(spark, requests_dir or ledger_dir, "checkouts"))
    return assessed.filter(F.col("reason").isNotNull()).select("seq", "cart_id", "reason")


def run_decrement_stock(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The catalogue with the units of newly posted lines taken off stock."""
    ledger, _, _, new_items, _, _ = _posted(spark, ledger_dir)
    return CO.decrement_stock(ledger.products, new_items)


def run_checkout_batch(
    spark: SparkSession, ledger_dir: str, requests_dir: str | None = None, as_of: str = S.DEFAULT_AS_OF
) -> DataFrame:
    """End-of-day checkout: post every valid cart and publish the new ledger."""
    return _publish_sales(spark, ledger_dir, requests_dir, as_of)[1].select("seq", "cart_id", "sale_id", "total", "reason")


def _publish_payments(spark: SparkSession, ledger_dir: str, requests_dir: str | None, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Record the accepted payments, settle covered invoices and publish both.

    Only the new payments and the settled invoices are written.
    Returns the new payments and every request's outcome.
    """
    ledger = load_ledger(spark, ledger_dir)
    requests = load_requests(spark, requests_dir or ledger_dir, "payment_requests")
    new_payments, _, outcomes = PA.post_payments(ledger, requests, as_of)
    settled = materialize(R.newly_settled(ledger.sales, ledger.payments.unionByName(new_payments)))
    asked = ledger.sales.select("sale_id", "status").join(requests.select("sale_id"), "sale_id", "left_semi")
    now = settled.select("sale_id", F.col("status").alias("_now"))
    known = asked.join(now, "sale_id", "left").select(
        "sale_id", F.coalesce(F.coalesce("_now", "status") == S.STATUS_PAID, F.lit(False)).alias("settled")
    )
    report = outcomes.join(known, "sale_id", "left").select(
        "seq", "sale_id", "payment_id", F.col("recorded").alias("amount"), "reason", "settled"
    )
    version = publish_change(
        spark,
        "payments",
        ledger_dir,
        written={"payments": new_payments, "payment_outcomes": report},
        kept=tuple(S.LEDGER_SCHEMAS),
        changes={"sale_headers": settled},
    )
    return new_payments, spark.read.parquet(f"{version}/payment_outcomes.parquet")


def run_post_payments(
    spark: SparkSession, ledger_dir: str, requests_dir: str | None = None, as_of: str = S.DEFAULT_AS_OF
) -> DataFrame:
    """Record the accepted payments, publish the new ledger and return the new payments."""
    return _publish_payments(spark, ledger_dir, requests_dir, as_of)[0]


def run_payment_rejects(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Payment requests that are refused, with the first reason."""
    requests = load_requests(spark, requests_dir or ledger_dir, "payment_requests")
    assessed = PA.assess_payments(load_ledger(spark, ledger_dir), requests)
    return assessed.filter(F.col("reason").isNotNull()).select("seq", "sale_id", "reason")


def run_payment_batch(
    spark: SparkSession, ledger_dir: str, requests_dir: str | None = None, as_of: str = S.DEFAULT_AS_OF
) -> DataFrame:
    """Apply the payment log, settle covered invoices and publish payments and sales."""
    return _publish_payments(spark, ledger_dir, requests_dir, as_of)[1]


def run_account_payments(
    spark: SparkSession, ledger_dir: str, requests_dir: str | None = None, as_of: str = S.DEFAULT_AS_OF
) -> DataFrame:
    """Spread money paid on account over the customers' open invoices and publish payments and settled sales."""
    ledger = load_ledger(spark, ledger_dir)
    requests = load_requests(spark, requests_dir or ledger_dir, "payment_requests")
    made, refused = AC.pay_on_account(ledger, requests, as_of)
    new_payments = made.select(*S.PAYMENTS.names)
    publish_change(
        spark,
        "account",
        ledger_dir,
        written={"payments": new_payments, "account_payment_rejects": refused},
        kept=tuple(S.LEDGER_SCHEMAS),
        changes={"sale_headers": R.newly_settled(ledger.sales, ledger.payments.unionByName(new_payments))},
    )
    return made

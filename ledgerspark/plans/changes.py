"""Catalogue, customer and integrity jobs over a ledger directory.

The batch jobs publish their result as a new ledger version under the
session's shared folder (spark.checkpoint.dir) and return what they wrote,
read back from the published files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.operators import catalogue as CAT
from ledgerspark.operators import customer_log as CUS
from ledgerspark.operators import integrity as INT
from ledgerspark.operators.ids import assign_ids, last_id
from ledgerspark.operators.merging import merge_customers
from ledgerspark.sources.ledger_io import (
    find_published,
    ledger_locations,
    load_ledger,
    load_requests,
    publish_ledger,
    read_version_table,
    shared_root,
)


def job_store(spark: SparkSession, job: str) -> str:
    """Where a job publishes its ledger versions."""
    return f"{shared_root(spark)}/ledgerspark/{job}"


def publish_change(
    spark: SparkSession,
    job: str,
    ledger_dir: str,
    written: dict[str, DataFrame],
    kept: tuple[str, ...],
    changes: dict[str, DataFrame] | None = None,
    last_ids: dict[str, int] | None = None,
) -> str:
    """Publish a batch's tables, keeping the named ones as they are but for their ``changes``; returns the version.

    A batch over a published ledger goes into the same store, where the next one
    finds it; one over a plain folder starts the job's own store.
    """
    found = find_published(spark, ledger_dir)
    places = ledger_locations(spark, ledger_dir)
    store, parent = (found.store, found.version) if found else (job_store(spark, job), None)
    return publish_ledger(spark, store, written, {t: places[t] for t in kept}, parent, changes, last_ids)


def _given(ledger: S.Ledger, table: str, log: DataFrame, rejects: DataFrame) -> dict[str, int]:
    """The largest id after a log's adds, also where it deletes the row again."""
    added = log.filter(F.col("action") == "add").join(rejects, "seq", "left_anti").count()
    return {table: last_id(ledger, table) + added}


def _change_products(spark: SparkSession, ledger_dir: str, requests_dir: str | None, change: Callable, adds: bool = False) -> DataFrame:
    """Publish the catalogue that ``change`` makes, with the requests it refuses beside it."""
    ledger = load_ledger(spark, ledger_dir)
    log = load_requests(spark, requests_dir or ledger_dir, "product_requests")
    products, rejects = change(ledger, log)
    version = publish_change(
        spark, "catalogue", ledger_dir, {"products": products, "catalogue_rejects": rejects},
        kept=("customers", "sale_headers", "sale_items", "payments"),
        last_ids=_given(ledger, "products", log, rejects) if adds else None,
    )
    return read_version_table(spark, version, "products", S.PRODUCTS)


def _change_customers(spark: SparkSession, ledger_dir: str, requests_dir: str | None, change: Callable, adds: bool = False) -> DataFrame:
    """Publish the customers that ``change`` makes, with the requests it refuses beside them."""
    ledger = load_ledger(spark, ledger_dir)
    log = load_requests(spark, requests_dir or ledger_dir, "customer_requests")
    customers, rejects = change(ledger, log)
    version = publish_change(
        spark, "customers", ledger_dir, {"customers": customers, "customer_rejects": rejects},
        kept=("products", "sale_headers", "sale_items", "payments"),
        last_ids=_given(ledger, "customers", log, rejects) if adds else None,
    )
    return read_version_table(spark, version, "customers", S.CUSTOMERS)


def run_add_products(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Publish the catalogue with the valid add requests of the product log added."""
    return _change_products(spark, ledger_dir, requests_dir, lambda ledger, log: CAT.add_products(ledger.products, log, last_id=last_id(ledger, "products")), adds=True)


def run_update_products(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Publish the catalogue with the valid update requests of the product log applied."""
    return _change_products(spark, ledger_dir, requests_dir, lambda ledger, log: CAT.update_products(ledger.products, log))


def run_delete_products(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Publish the catalogue without the products the delete requests may remove."""
    return _change_products(
        spark, ledger_dir, requests_dir, lambda ledger, log: CAT.delete_products(ledger.products, log, ledger.sale_items)
    )


def run_add_customers(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Publish the customers with the valid add requests of the customer log added."""
    return _change_customers(spark, ledger_dir, requests_dir, lambda ledger, log: CUS.add_customers(ledger.customers, log, last_id=last_id(ledger, "customers")), adds=True)


def run_update_customers(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Publish the customers with the valid update requests of the customer log applied."""
    return _change_customers(spark, ledger_dir, requests_dir, lambda ledger, log: CUS.update_customers(ledger.customers, log))


def run_delete_customers(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Publish the customers without those the delete requests may remove."""
    return _change_customers(
        spark, ledger_dir, requests_dir, lambda ledger, log: CUS.delete_customers(ledger.customers, log, ledger.sales)
    )


def run_merge_customers(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Merge customers registered twice under one e-mail address and publish the ledger."""
    merged, customers, sales = merge_customers(load_ledger(spark, ledger_dir))
    version = publish_change(
        spark, "merged", ledger_dir, {"customers": customers, "sale_headers": sales, "merged_customers": merged},
        kept=("products", "sale_items", "payments"),
    )
    return spark.read.parquet(f"{version}/merged_customers.parquet")


def run_assign_ids(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Ids every add request of the product log would take, valid or not."""
    ledger = load_ledger(spark, ledger_dir)
    adds = load_requests(spark, ledger_dir, "product_requests").filter(F.col("action") == "add")
    numbered = assign_ids(adds.select("seq"), "product_id", ["seq"], last_id(ledger, "products"))
    return numbered.select("seq", "product_id")


def run_check_constraints(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rows breaking each declared key, required column and reference."""
    return INT.check_constraints(load_ledger(spark, ledger_dir))


def run_sale_amount_mismatches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Sales whose amounts disagree with their lines or their discount."""
    return INT.sale_amount_mismatches(load_ledger(spark, ledger_dir))


def _apply_product_log(ledger: S.Ledger, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    return CAT.apply_product_log(ledger.products, log, ledger.sale_items, last_id=last_id(ledger, "products"))


def _apply_customer_log(ledger: S.Ledger, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    return CUS.apply_customer_log(ledger.customers, log, ledger.sales, last_id=last_id(ledger, "customers"))


def run_catalogue_batch(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Apply the product log and publish the new catalogue with the refused requests."""
    return _change_products(spark, ledger_dir, requests_dir, _apply_product_log, adds=True)


def run_catalogue_rejects(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Product requests the catalogue batch refuses, with the first reason."""
    log = load_requests(spark, requests_dir or ledger_dir, "product_requests")
    return _apply_product_log(load_ledger(spark, ledger_dir), log)[1]


def run_customer_batch(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Apply the customer log and publish the new customer table with the refused requests."""
    return _change_customers(spark, ledger_dir, requests_dir, _apply_customer_log, adds=True)


def run_customer_rejects(spark: SparkSession, ledger_dir: str, requests_dir: str | None = None) -> DataFrame:
    """Customer requests the customer batch refuses, with the first reason."""
    log = load_requests(spark, requests_dir or ledger_dir, "customer_requests")
    return _apply_customer_log(load_ledger(spark, ledger_dir), log)[1]


def run_quarantine_violations(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Publish the ledger without violating rows; beside it, those whole rows with each rule they break."""
    ledger = load_ledger(spark, ledger_dir)
    violations, clean = INT.quarantine_violations(ledger)
    written = dict(clean.tables())
    written["quarantine"] = violations
    for table, df in ledger.tables().items():
        rules = violations.filter(F.col("table_name") == table).select("row_id", "rule")
        broken = df.join(rules.select("row_id"), F.col(S.LEDGER_KEYS[table]).eqNullSafe(F.col("row_id")), "left_semi")
        written[f"quarantined_{table}"] = (
            broken.distinct().join(rules, F.col(S.LEDGER_KEYS[table]).eqNullSafe(F.col("row_id"))).drop("row_id")
        )
    version = publish_change(spark, "quarantine", ledger_dir, written, kept=())
    return spark.read.parquet(f"{version}/quarantine.parquet").select("table_name", "row_id", "rule")

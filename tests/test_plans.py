"""Physical plans keep the properties that matter at scale.

Filters reach the Parquet scan, reports run no Python, payments are shuffled
once for both their de-duplication and the per-sale sum, and the walk-in
bucket survives as a join key when the customer table is too big to
broadcast.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerspark.plans import reads
from tests.conftest import data_dir


@pytest.fixture(autouse=True)
def full_metadata(spark):
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "100000")
    yield
    if old is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, old)


def _plan(df) -> str:
    """The formatted and the simple physical plan, as explain() prints them."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
        df.explain()
    return out.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


REPORTS = [name for name in dir(reads) if name.startswith("run_")]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_no_python(spark, name):
    plan = _plan(getattr(reads, name)(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_period_filter_reaches_the_scan(spark):
    df = reads.run_sales_in_period(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(sold_at), IsNotNull(status), Not(EqualTo(status,anulada))" in plan
    assert "GreaterThanOrEqual(sold_at,2024-11-20T00:00)" in plan
    assert "LessThan(sold_at,2024-12-21T00:00)" in plan


def test_open_invoice_filter_and_column_pruning(spark):
    plan = _plan(reads.run_invoice_balances(spark, data_dir("sf0.001")))
    assert "EqualTo(status,pendiente)" in plan
    assert "ReadSchema: struct<payment_id:bigint,sale_id:bigint,amount:decimal(12,2)>" in plan


def test_payments_are_shuffled_once(spark, no_broadcast):
    df = reads.run_paid_per_invoice(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1


def test_walk_in_rows_keep_their_bucket_key(spark, no_broadcast):
    df = reads.run_sales_with_customer(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    join_lines = [line for line in plan.splitlines() if "SortMergeJoin [" in line]
    assert join_lines
    assert all("customer_id" in line and "_spread" in line for line in join_lines)

"""Product pairs, merged customers, oversized carts and resumed streams."""

from __future__ import annotations

import datetime as dt

from ledgerspark import schema as S
from ledgerspark.operators import baskets as BA
from ledgerspark.plans import changes, reads
from ledgerspark.sources.ledger_io import ledger_locations, load_ledger, publish_ledger
from tests.conftest import as_multiset, data_dir

T0 = dt.datetime(2024, 1, 1)


def test_large_baskets_are_paired_in_parts(spark, monkeypatch):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    whole = as_multiset(BA.bought_together(ledger, min_sales=1).collect())
    monkeypatch.setattr(BA, "PART_PRODUCTS", 2)
    assert whole and as_multiset(BA.bought_together(ledger, min_sales=1).collect()) == whole


def test_merged_customers_keep_all_sales_and_debts(spark, scratch):
    source = load_ledger(spark, data_dir("sf0.001"))
    # Made-up customers: 2 and 3 share an address in another case and spacing, 4 and 5 have none.
    people = [(1, "a@x.example"), (2, "b@x.example"), (3, " B@X.example\t"), (4, "none"), (5, "none")]
    customers = spark.createDataFrame([(i, f"C{i}", None, mail, T0) for i, mail in people], S.CUSTOMERS)
    kept = {t: p for t, p in ledger_locations(spark, data_dir("sf0.001")).items() if t != "customers"}
    store = f"{scratch}/store"
    publish_ledger(spark, store, {"customers": customers}, kept)
    debt = reads.run_total_receivables(spark, store).first()
    bought = source.sales.filter("customer_id = 3").count()

    assert [tuple(r) for r in changes.run_merge_customers(spark, store).collect()] == [(3, 2, bought)]
    after = load_ledger(spark, store)
    assert {r[0] for r in after.customers.select("customer_id").collect()} == {1, 2, 4, 5}
    assert after.sales.count() == source.sales.count()
    assert after.sales.filter("customer_id = 2").count() == source.sales.filter("customer_id IN (2, 3)").count()
    assert reads.run_total_receivables(spark, store).first() == debt
    assert changes.run_merge_customers(spark, store).isEmpty()

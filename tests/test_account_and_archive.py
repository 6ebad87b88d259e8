"""Money on account, the archive and the forecast, over stores and on rows made up here."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerspark.operators import account as AC
from ledgerspark.plans import batches, reads, storage
from ledgerspark.sources.ledger_io import ARCHIVED, compact_ledger, find_published, ledger_locations, load_ledger, publish_ledger, read_version_table
from ledgerspark.operators.archiving import MOVED
from ledgerspark.operators.ids import last_id
from ledgerspark.schema import LEDGER_SCHEMAS
from tests.conftest import as_multiset, data_dir, duck_for


def new_store(spark, scratch: str, folder: str) -> str:
    publish_ledger(spark, f"{scratch}/store", written={}, kept=ledger_locations(spark, data_dir(folder)))
    return f"{scratch}/store"


def rows(spark, version: str, table: str) -> Counter:
    return Counter(map(tuple, read_version_table(spark, version, table, LEDGER_SCHEMAS[table.removeprefix(ARCHIVED)]).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_keeps_every_row_and_the_current_figures(spark, scratch, folder):
    store = new_store(spark, scratch, folder)
    before = load_ledger(spark, store)
    ids = {t: last_id(before, t) for t in MOVED}
    debt = reads.run_total_receivables(spark, store).collect()
    first = find_published(spark, store).version
    assert storage.run_archive_ledger(spark, store).count() > 0
    assert storage.run_archive_ledger(spark, store).count() == 0
    compact_ledger(spark, store)
    now = find_published(spark, store).version
    for table in MOVED:
        left, archived = rows(spark, now, table), rows(spark, now, ARCHIVED + table)
        assert archived and left + archived == rows(spark, first, table)
    assert reads.run_total_receivables(spark, store).collect() == debt
    assert {t: last_id(load_ledger(spark, store), t) for t in MOVED} == ids


def test_money_on_account_settles_invoices_and_tells_refusals(spark, scratch):
    logs, store = data_dir("sf0.001"), new_store(spark, scratch, "sf0.001")
    owed = reads.run_total_receivables(spark, store).first()["debt"]
    paid = batches.run_account_payments(spark, store, logs).collect()
    version = find_published(spark, store).version
    refused = spark.read.parquet(f"{version}/account_payment_rejects.parquet").collect()
    assert as_multiset(refused) == as_multiset(duck_for(logs).execute(AC.ACCOUNT_PAYMENT_REJECTS_SQL).fetchall())
    assert paid and reads.run_total_receivables(spark, store).first()["debt"] == owed - sum(p["amount"] for p in paid)
    assert reads.run_invoice_balances(spark, store).filter("balance = 0 AND paid > 0").count() == 0


def test_forecast_beats_repeating_the_last_period(spark):
    path = data_dir("sf0.1")
    sold = duck_for(path).execute("""
        SELECT i.product_id, SUM(quantity) FROM (SELECT DISTINCT * FROM sale_items) i JOIN sale_headers s USING (sale_id)
        WHERE status <> 'anulada' AND sold_at >= DATE '2024-11-20' AND sold_at < DATE '2024-12-21' GROUP BY ALL""").fetchall()
    sold = {product: int(units) for product, units in sold}
    forecast = reads.run_demand_forecast(spark, path).collect()
    missed = {c: sum(abs(r[c] - sold.get(r["product_id"], 0)) for r in forecast) for c in ("units_before", "units_expected")}
    assert missed["units_expected"] < 0.85 * missed["units_before"]
    assert sum(r["units_expected"] for r in forecast) == pytest.approx(sum(sold.values()), rel=0.1)

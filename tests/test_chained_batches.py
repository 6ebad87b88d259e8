"""Batches over a store build on each other, and every report sees their results."""

from __future__ import annotations

import pytest

from ledgerspark.plans import batches, changes, reads
from ledgerspark.sources.ledger_io import find_published, ledger_locations, load_ledger, publish_ledger
from tests.conftest import data_dir


def counts(spark, path: str) -> dict[str, int]:
    return {t: df.count() for t, df in load_ledger(spark, path).tables().items()}


@pytest.mark.parametrize("absent", [None, "payments"])
def test_batches_in_a_row(spark, scratch, absent):
    logs, store = data_dir("sf0.001"), f"{scratch}/store"
    places = {t: p for t, p in ledger_locations(spark, logs).items() if t != absent}
    first = publish_ledger(spark, store, written={}, kept=places)
    start = counts(spark, store)
    before = reads.run_dashboard(spark, store).first()
    assert absent is None or start[absent] == 0

    products = changes.run_catalogue_batch(spark, store, logs).count()
    posted = batches.run_checkout_batch(spark, store, logs).where("sale_id IS NOT NULL").count()
    paid = batches.run_payment_batch(spark, store, logs).where("payment_id IS NOT NULL").count()

    end = counts(spark, store)
    assert posted and paid
    assert end["products"] == products
    assert end["customers"] == start["customers"]
    assert end["sale_headers"] == start["sale_headers"] + posted
    assert end["sale_items"] > start["sale_items"]
    assert end["payments"] == start["payments"] + paid
    after = reads.run_dashboard(spark, store).first()
    assert after != before
    assert counts(spark, find_published(spark, store).version) == end
    assert counts(spark, first) == start
    with pytest.raises(RuntimeError, match="no longer the newest"):
        publish_ledger(spark, store, written={}, kept=places, parent=first)

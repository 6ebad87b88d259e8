"""Publishing under competition, and ids that are never given twice."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from ledgerspark import schema as S
from ledgerspark.plans import changes
from ledgerspark.sources.ledger_io import find_published, ledger_locations, load_ledger, publish_ledger, published_versions
from tests.conftest import data_dir


def test_of_two_batches_at_once_one_is_refused(spark, scratch):
    places = ledger_locations(spark, data_dir("sf0.001"))
    first = publish_ledger(spark, f"{scratch}/store", {}, places)

    def publish(_):
        try:
            return publish_ledger(spark, f"{scratch}/store", {}, places, parent=first)
        except RuntimeError as refused:
            return str(refused)

    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(publish, range(4)))
    versions = published_versions(spark, f"{scratch}/store")
    assert len(versions) == 2 and results.count(versions[1]) == 1
    assert sum("no longer the newest" in r for r in results) == 3


def test_ids_of_deleted_rows_are_not_given_again(spark, scratch):
    # Product requests made up for the test.
    def log(name: str, rows: list[tuple]) -> str:
        spark.createDataFrame(rows, S.PRODUCT_REQUESTS).write.parquet(f"{scratch}/{name}/product_requests.parquet")
        return f"{scratch}/{name}"

    def batch(name: str, rows: list[tuple]) -> set[int]:
        return {r["product_id"] for r in changes.run_catalogue_batch(spark, store, log(name, rows)).collect()}

    store, price = f"{scratch}/store", Decimal("2.50")
    publish_ledger(spark, store, {}, ledger_locations(spark, data_dir("sf0.001")))
    held = {r["product_id"] for r in load_ledger(spark, store).products.collect()}
    top = max(held)
    assert batch("one", [(1, "add", None, "A", price, 1, 1), (2, "delete", top + 1, None, None, None, None), (3, "add", None, " ", price, 1, 1)]) == held
    assert batch("two", [(1, "add", None, "B", price, 1, 1)]) == held | {top + 2}
    assert batch("three", [(1, "delete", top + 2, None, None, None, None)]) == held
    assert batch("four", [(1, "add", None, "C", price, 1, 1)]) == held | {top + 3}
    assert find_published(spark, store).last_ids["products"] == top + 3

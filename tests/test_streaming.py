"""Streams fed in several files, restarted from their checkpoint, equal the batch figures."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from ledgerspark import schema as S
from ledgerspark.functions import stock_status
from ledgerspark.operators import sales as SA
from ledgerspark.sources.ledger_io import load_ledger
from ledgerspark.streaming import figures as ST
from tests.conftest import as_multiset, data_dir, duck_for


def _split(src: str, dest_dir: str, parts: int, repeat_first: int = 0) -> list[str]:
    """Write a table as several files, newest rows first, the first rows again at the end."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest_dir, exist_ok=True)
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in reversed(range(parts)):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        files.append((f"{dest_dir}/part-{parts - i:03d}.parquet", chunk))
    if repeat_first:
        files.append((f"{dest_dir}/part-{parts + 1:03d}.parquet", table.slice(0, repeat_first)))
    return files


def _drain_in_two_runs(spark, figures_of, files, scratch, keys):
    sink, checkpoint = f"{scratch}/sink", f"{scratch}/checkpoint"
    half = len(files) // 2
    for path, chunk in files[:half]:
        pq.write_table(chunk, path)
    ST.drain(figures_of(), sink, checkpoint, keys)
    for path, chunk in files[half:]:
        pq.write_table(chunk, path)
    ST.drain(figures_of(), sink, checkpoint, keys)
    # A third run with nothing new must not change anything.
    ST.drain(figures_of(), sink, checkpoint, keys)
    return sink


def test_daily_sales_stream_restarts_without_double_counting(spark, scratch):
    src = os.path.join(data_dir("odd"), "sale_headers.parquet")
    ledger_dir = f"{scratch}/ledger"
    files = _split(src, f"{ledger_dir}/sale_headers.parquet", 4)

    def figures():
        return ST.stream_daily_sales(ST.read_stream(spark, ledger_dir, "sale_headers", S.SALES, files_per_batch=1))

    sink = _drain_in_two_runs(spark, figures, files, scratch, ["day"])
    got = ST.latest_state(spark, sink, ["day"], ["revenue", "sale_count"])
    expected = SA.sales_by_day(load_ledger(spark, data_dir("odd")).sales)
    assert as_multiset(got.collect()) == as_multiset(expected.select("day", "revenue", "sale_count").collect())
    updates = spark.read.parquet(f"{sink}/updates")
    assert updates.select("batch_id").distinct().count() >= 4


def test_figures_are_merged_every_few_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(ST, "BATCHES_PER_MERGE", 2)
    ledger_dir = f"{scratch}/ledger"
    files = _split(os.path.join(data_dir("odd"), "sale_headers.parquet"), f"{ledger_dir}/sale_headers.parquet", 5)

    def figures():
        return ST.stream_daily_sales(ST.read_stream(spark, ledger_dir, "sale_headers", S.SALES, files_per_batch=1))

    sink = _drain_in_two_runs(spark, figures, files, scratch, ["day"])
    got = ST.latest_state(spark, sink, ["day"], ["revenue", "sale_count"])
    expected = SA.sales_by_day(load_ledger(spark, data_dir("odd")).sales)
    assert as_multiset(got.collect()) == as_multiset(expected.select("day", "revenue", "sale_count").collect())
    read = {f.split("batch_id=")[1].split("/")[0] for f in got.inputFiles()}
    assert sorted(os.listdir(f"{sink}/merged")) == ["batch_id=1", "batch_id=3"] and read == {"3", "4"}


def test_invoice_balance_stream_matches_batch(spark, scratch):
    folder = data_dir("odd")
    ledger_dir = f"{scratch}/ledger"
    files = _split(os.path.join(folder, "payments.parquet"), f"{ledger_dir}/payments.parquet", 3, repeat_first=30)
    sales = load_ledger(spark, folder).sales

    def figures():
        pays = ST.read_stream(spark, ledger_dir, "payments", S.PAYMENTS, files_per_batch=1)
        return ST.stream_invoice_balances(sales, pays)

    sink = _drain_in_two_runs(spark, figures, files, scratch, ["sale_id"])
    got = ST.latest_state(spark, sink, ["sale_id"], ["paid", "balance", "settled"])
    expected = duck_for(folder).execute(ST.STREAM_INVOICE_BALANCES_SQL).fetchall()
    assert as_multiset(got.collect()) == as_multiset(expected)

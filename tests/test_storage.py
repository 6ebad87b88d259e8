"""Parquet round trips, versioned publishing and the CSV export."""

from __future__ import annotations

import contextlib
import io
import os

from ledgerspark import schema as S
from ledgerspark.sources.export import read_csv, write_csv
from ledgerspark.sources.ledger_io import (
    latest_version,
    ledger_locations,
    load_ledger,
    load_version,
    publish_ledger,
    read_table,
    table_fingerprint,
    write_ledger,
)
from tests.conftest import as_multiset, data_dir


def test_missing_table_reads_empty_with_its_schema(spark, scratch):
    df = read_table(spark, scratch, "payments", S.PAYMENTS)
    assert df.count() == 0
    assert df.schema == S.PAYMENTS


def test_ledger_round_trip_keeps_rows_types_and_repeats(spark, scratch):
    source = load_ledger(spark, data_dir("odd"))
    target = f"{scratch}/copy"
    write_ledger(source, target)
    assert os.path.isdir(f"{target}/sale_headers.parquet/sale_month=__HIVE_DEFAULT_PARTITION__")
    back = load_ledger(spark, target)
    for table, df in source.tables().items():
        again = back.tables()[table]
        assert again.schema == S.LEDGER_SCHEMAS[table]
        assert table_fingerprint(again).first() == table_fingerprint(df).first()
        assert as_multiset(again.collect()) == as_multiset(df.collect())


def test_an_existing_directory_is_never_overwritten(spark, scratch):
    source = load_ledger(spark, data_dir("sf0.001"))
    target = f"{scratch}/copy"
    write_ledger(source, target)
    try:
        write_ledger(source, target)
    except Exception as exc:
        assert "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc)
    else:
        raise AssertionError("a second write into the same directory must fail")


def test_publish_switches_readers_only_when_complete(spark, scratch):
    base = data_dir("sf0.001")
    store = f"{scratch}/store"
    assert latest_version(spark, store) is None
    ledger = load_ledger(spark, base)
    first = publish_ledger(spark, store, written={"products": ledger.products}, kept={
        t: p for t, p in ledger_locations(spark, base).items() if t != "products"
    })
    assert latest_version(spark, store) == first
    # A version whose manifest was never written stays invisible.
    write_ledger(ledger, f"{store}/v99999999T000000000000-unfinished")
    assert latest_version(spark, store) == first
    second = publish_ledger(spark, store, written={}, kept=ledger_locations(spark, base))
    assert latest_version(spark, store) == second
    again = load_version(spark, second)
    for table, df in ledger.tables().items():
        assert table_fingerprint(again.tables()[table]).first() == table_fingerprint(df).first()


def test_csv_export_round_trip(spark, scratch):
    # Made-up values that stress quoting, padding, empty and missing fields.
    values = [None, "", " x ", "a,b", 'q"q', "line\nbreak", "\tTab", "ñandú — ok", "x\r\ny"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, v string")
    folder = f"{scratch}/export"
    write_csv(df, folder)
    got = {r["id"]: r["v"] for r in read_csv(spark, folder, ["id", "v"]).collect()}
    assert got == {str(i): v for i, v in enumerate(values)}
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert '"q""q"' in text


def test_month_folders_are_pruned(spark, scratch):
    from pyspark.sql import functions as F

    from ledgerspark.operators import sales as SA

    source = load_ledger(spark, data_dir("sf0.01"))
    target = f"{scratch}/copy"
    write_ledger(source, target)
    pruned = load_ledger(spark, target, sales_months=("2024-11", "2024-12"))
    full = load_ledger(spark, target)
    assert pruned.sales.schema == S.SALES
    assert as_multiset(SA.sales_in_period(pruned.sales).collect()) == as_multiset(
        SA.sales_in_period(full.sales).collect()
    )
    months = pruned.sales.select(F.date_format("sold_at", "yyyy-MM").alias("m")).distinct().collect()
    assert {r["m"] for r in months} <= {"2024-11", "2024-12"}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pruned.sales.explain("formatted")
    partition_filters = [line for line in out.getvalue().splitlines() if "PartitionFilters" in line]
    assert partition_filters and "sale_month" in partition_filters[0]


def test_compaction_keeps_rows_and_reduces_locations(spark, scratch):
    from ledgerspark.sources.ledger_io import PUBLISHED_MARKER, compact_ledger, open_ledger

    base = data_dir("sf0.001")
    store = f"{scratch}/store"
    ledger = load_ledger(spark, base)
    extra_sales = ledger.sales.limit(5)
    kept = ledger_locations(spark, base)
    publish_ledger(spark, store, written={"sale_headers": extra_sales}, kept=kept)
    before = open_ledger(spark, store)
    assert before.sales.count() == ledger.sales.count() + 5
    compacted = compact_ledger(spark, store)
    manifest = spark.read.parquet(f"{compacted}/{PUBLISHED_MARKER}")
    assert manifest.count() == 5
    after = open_ledger(spark, store)
    for table, df in before.tables().items():
        assert table_fingerprint(after.tables()[table]).first() == table_fingerprint(df).first()
    assert open_ledger(spark, base).sales.count() == ledger.sales.count()

"""Storage jobs: scan, import, write and export a ledger."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.operators import archiving as AR
from ledgerspark.operators import reports as P
from ledgerspark.operators import sales as SA
from ledgerspark.operators.common import distinct_rows
from ledgerspark.operators.ids import last_id
from ledgerspark.plans.changes import job_store, publish_change
from ledgerspark.sources.export import read_csv, write_csv
from ledgerspark.sources.ledger_io import (
    ARCHIVED,
    load_ledger,
    load_version,
    publish_ledger,
    read_table,
    table_fingerprint,
    write_ledger,
)


def _counts(tables: dict[str, DataFrame], column: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias(column)).select(
            F.lit(name).alias("table_name"), column
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_load_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rows read per ledger table, with declared schemas (0 for a missing table)."""
    return _counts(load_ledger(spark, ledger_dir).tables(), "row_count")


def run_ledger_import(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Import the raw exports, collapse exact repeated rows, publish a clean ledger.

    Readers switch to the new version only once all five tables are written
    (see publish_ledger). Returns rows read and kept per table.
    """
    raw = load_ledger(spark, ledger_dir).tables()
    clean = {t: distinct_rows(df, df.columns) for t, df in raw.items()}
    version = publish_ledger(spark, job_store(spark, "import"), written=clean)
    kept = load_version(spark, version).tables()
    read = _counts(raw, "rows_read")
    return read.join(_counts(kept, "rows_kept"), "table_name").select(
        "table_name", "rows_read", "rows_kept"
    )


def run_write_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Write the ledger as is into a new directory, read it back and compare.

    Each table's row count and order-insensitive row hash must be the same
    after the round trip; a difference raises. Returns the rows read back.
    """
    source = load_ledger(spark, ledger_dir)
    target = f"{job_store(spark, 'copies')}/{uuid.uuid4().hex}"
    write_ledger(source, target)
    back = {t: read_table(spark, target, t, S.LEDGER_SCHEMAS[t]) for t in S.LEDGER_SCHEMAS}
    for table, df in source.tables().items():
        before = table_fingerprint(df).first()
        after = table_fingerprint(back[table]).first()
        if before != after:
            raise RuntimeError(f"{table} did not read back unchanged: {before} != {after}")
    return _counts(back, "row_count")


HISTORY_COLUMNS = [
    "sale_id", "customer", "sold_at", "subtotal", "discount", "total", "payment_method", "status",
]


def run_sales_history_export(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Export the period's formatted sales history as CSV and read it back as text."""
    formatted = P.format_sales_history(SA.sales_history(load_ledger(spark, ledger_dir)))
    folder = f"{job_store(spark, 'exports')}/sales_history-{uuid.uuid4().hex}"
    write_csv(formatted.select(*HISTORY_COLUMNS), folder)
    return read_csv(spark, folder, HISTORY_COLUMNS)


# Reference SQL (DuckDB) for the storage jobs.

LOAD_LEDGER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in S.LEDGER_SCHEMAS
)

WRITE_LEDGER_SQL = LOAD_LEDGER_SQL

LEDGER_IMPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, "
    f"(SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS rows_kept FROM {t}"
    for t in S.LEDGER_SCHEMAS
)

SALES_HISTORY_EXPORT_SQL = """
SELECT CAST(s.sale_id AS VARCHAR) AS sale_id,
       COALESCE(c.name, 'Consumidor Final') AS customer,
       strftime(s.sold_at, '%d/%m/%Y %H:%M') AS sold_at,
       COALESCE('$ ' || format('{:,.2f}', CAST(s.subtotal AS DOUBLE)), '—') AS subtotal,
       COALESCE('$ ' || format('{:,.2f}', CAST(s.discount AS DOUBLE)), '—') AS discount,
       COALESCE('$ ' || format('{:,.2f}', CAST(s.total AS DOUBLE)), '—') AS total,
       s.payment_method,
       upper(substr(s.status, 1, 1)) || lower(substr(s.status, 2)) AS status
FROM sale_headers s LEFT JOIN customers c ON c.customer_id = s.customer_id
WHERE s.status <> 'anulada'
  AND s.sold_at >= TIMESTAMP '2024-11-20 00:00:00'
  AND s.sold_at <  TIMESTAMP '2024-12-21 00:00:00'
"""


def run_archive_ledger(spark: SparkSession, ledger_dir: str, cutoff: str = AR.DEFAULT_CUTOFF) -> DataFrame:
    """Move the closed sales of past years into the store's archive; returns them with their lines and payments counted.

    The archive and the remaining ledger are published together, so every row is in one
    of them at any time. Ids that only the archive still holds are never given again.
    """
    ledger = load_ledger(spark, ledger_dir)
    archived, left = AR.split_ledger(ledger, cutoff)
    version = publish_change(
        spark,
        "archive",
        ledger_dir,
        written=left | {ARCHIVED + t: df for t, df in archived.items()},
        kept=("products", "customers"),
        last_ids={t: last_id(ledger, t) for t in AR.MOVED},
    )
    moved = {t: read_table(spark, version, ARCHIVED + t, S.LEDGER_SCHEMAS[t]) for t in AR.MOVED}
    return AR.archive_summary(moved["sale_headers"], moved["sale_items"], moved["payments"])

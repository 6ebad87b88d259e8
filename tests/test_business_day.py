"""A business day chains the four batches, and a comparison lists what they changed."""

from __future__ import annotations
from ledgerspark.operators.common import distinct_rows
from ledgerspark.plans import changes
from ledgerspark.sources.ledger_io import latest_version, load_ledger
from tests.conftest import data_dir


def test_quarantine_keeps_whole_rows(spark):
    path = data_dir("odd")
    violations = changes.run_quarantine_violations(spark, path)
    version = latest_version(spark, changes.job_store(spark, "quarantine"))
    for table, df in load_ledger(spark, path).tables().items():
        kept = spark.read.parquet(f"{version}/quarantined_{table}.parquet")
        assert kept.columns == [*df.columns, "rule"]
        rows = distinct_rows(df, df.columns)
        key = df.columns[0]
        listed = violations.filter(violations.table_name == table)
        assert kept.count() == rows.join(listed, rows[key].eqNullSafe(listed.row_id)).count()

"""The command line lists every job and runs one into a new Parquet folder."""

from __future__ import annotations

import pytest

from ledgerspark.cli import main
from tests.conftest import data_dir


def test_run_writes_the_result(spark, scratch):
    out = f"{scratch}/dashboard"
    main(["dashboard", data_dir("sf0.001"), "--out", out])
    row = spark.read.parquet(out).first()
    assert row["sales_today"] >= 0


def test_job_parameters(spark, scratch):
    out = f"{scratch}/recent"
    main(["recent_sales", data_dir("sf0.001"), "n=3", "--out", out])
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(SystemExit):
        main(["recent_sales", data_dir("sf0.001"), "colour=red"])

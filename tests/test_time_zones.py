"""Ages and time text of zoneless times do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.columns import age_days, timestamp_text
from ledgerspark.operators.common import ts_lit


AS_OF = dt.datetime(2024, 4, 10, 2, 31)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_change_moves_nothing(new_york):
    # 02:30 on this day does not exist in New York.
    row = new_york.range(1).select(
        age_days(F.expr("TIMESTAMP_NTZ'2024-03-10 02:30:59'"), ts_lit(AS_OF)).alias("age"),
        age_days(F.expr("TIMESTAMP_NTZ'2024-04-11 02:00:00'"), ts_lit(AS_OF)).alias("ahead"),
        timestamp_text(F.expr("TIMESTAMP_NTZ'2024-03-10 02:30:59'")).alias("text"),
        timestamp_text(F.expr("TIMESTAMP_NTZ'2024-03-10 02:30:59'"), "yyyy-MM-dd").alias("day"),
        timestamp_text(F.expr("CAST(NULL AS TIMESTAMP_NTZ)")).alias("none"),
    ).first()
    assert tuple(row) == (31, 0, "10/03/2024 02:30", "2024-03-10", None)

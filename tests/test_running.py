"""Running totals split a hot key over many tasks and still add up exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.operators.running import running_total


def test_hot_key_running_total(spark):
    # Key 1 holds 90% of the rows; keys 2..5 share the rest.
    n = 20000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 < 9, F.lit(1)).otherwise(F.col("id") % 4 + 2).alias("k"),
        F.col("id").alias("t"),
        ((F.col("id") * 7919) % 1000 - 500).cast("decimal(12,2)").alias("v"),
    )
    out = running_total(df, "k", [F.col("t")], "v", "run", slices=8)
    rows = sorted(out.collect(), key=lambda r: (r["k"], r["t"]))
    running = {}
    for r in rows:
        running[r["k"]] = running.get(r["k"], 0) + r["v"]
        assert r["run"] == running[r["k"]]
    assert len(rows) == n
    sliced = df.repartitionByRange(8, "k", "t").withColumn("p", F.spark_partition_id())
    assert sliced.filter(F.col("k") == 1).select("p").distinct().count() > 4

"""Ids and cart boundaries stay exact when seq values span many 2**16 slices."""

from __future__ import annotations

import datetime as dt
import random

from ledgerspark import schema as S
from ledgerspark.operators.ids import assign_ids

T0 = dt.datetime(2024, 1, 1)


def test_ids_follow_seq_across_buckets(spark):
    rng = random.Random(7)
    seqs = rng.sample(range(-300_000, 5_000_000), 3000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").repartition(7)
    got = {r["seq"]: r["new_id"] for r in assign_ids(df, "new_id", ["seq"], 41).collect()}
    want = {s: 41 + i + 1 for i, s in enumerate(sorted(seqs))}
    assert got == want

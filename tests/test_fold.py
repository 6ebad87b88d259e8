"""The ordered greedy fold carries its state across Arrow batches and groups."""

from __future__ import annotations

import random

from ledgerspark.operators import fold
from ledgerspark.operators.fold import greedy_fill


def _expected(rows):
    by_group = {}
    for g, seq, amount, cap in sorted(rows, key=lambda r: (r[0], r[1])):
        by_group.setdefault(g, []).append((seq, amount, cap))
    out = {}
    for items in by_group.values():
        left = items[0][2]
        for seq, amount, _ in items:
            if amount is None:
                out[seq] = (left >= 1, left if left >= 1 else 0)
                left = 0 if left >= 1 else left
            elif amount <= left:
                out[seq] = (True, amount)
                left -= amount
            else:
                out[seq] = (False, 0)
    return out


def test_fold_across_small_batches(spark):
    rng = random.Random(3)
    rows = []
    seq = 0
    for g in range(40):
        cap = rng.choice([0, 1, 5, 10, 50])
        for _ in range(rng.randint(1, 30)):
            seq += 1
            rows.append((g, seq, rng.choice([None, 1, 2, 3, 7, 20]), cap))
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "g long, seq long, amount long, cap long")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "3")
    try:
        got = {
            r["seq"]: (r["accepted"], r["taken"])
            for r in greedy_fill(df.repartition(3), ["g"], "amount", "cap").collect()
        }
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
    assert got == _expected(rows)


def test_giant_groups_are_filled_slice_by_slice(spark, monkeypatch):
    """Groups above the limit are cut into slices, and only some of those are walked."""
    monkeypatch.setattr(fold, "GIANT", 20)
    monkeypatch.setattr(fold, "SLICE_BITS", 4)
    walks = []
    walk = fold._walk_groups
    monkeypatch.setattr(fold, "_walk_groups", lambda rows, cols, least: walks.append(rows) or walk(rows, cols, least))
    rng = random.Random(5)
    rows = []
    for seq in range(1, 900):
        g = rng.choice([0, 0, 0, 1, 2 + rng.randrange(30)])
        amount = rng.choice([1, 2, 3, 7, 20, None if g else 4])
        rows.append((g, seq, amount, {0: 1500, 1: 90}.get(g, 12)))
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "g long, seq long, amount long, cap long")
    got = {r["seq"]: (r["accepted"], r["taken"]) for r in greedy_fill(df, ["g"], "amount", "cap").collect()}
    assert got == _expected(rows)
    giant = [rows for rows in walks if "_slice" in rows.columns]
    assert giant and sum(rows.filter("g = 0").select("_slice").distinct().count() for rows in giant) < 20

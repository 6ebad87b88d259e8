"""Ordered greedy acceptance against a capacity: the cart and payment rule.

Requests of one group (one cart line, one invoice) are assessed in seq order
against a capacity (stock, open balance). A request is accepted when it fits
in what is left; a refused request uses up nothing, so with capacity 5 the
requests 3, 4, 2 accept 3 and 2. A request without an amount takes whatever
is left, if at least ``min_take`` is left.

Most groups never reach their capacity, and for those every request is
accepted; the callers decide them with a grouped sum in the JVM. Only groups
that overflow come here. They are hash partitioned by group and sorted by
seq, and a pandas function walks each partition's Arrow batches keeping one
number of state, so no group is ever collected into memory.

A group of more than GIANT requests is cut into slices of its order, and each slice is
summed up as a function of what is left before it: below its smallest request it
accepts nothing, and from its total on it accepts everything. Passing a number along
the slices therefore decides most of them whole. Only a slice in between is walked,
with what is left before it, and the number then passes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.common import materialize
from ledgerspark.operators.running import SLICE_BITS

# The walk runs in Python workers; shipping this small module by value means
# executors need numpy and pandas but not this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GIANT = 1 << 16
FOLD_OUTPUT = "seq long, accepted boolean, taken long"


def _walk(batches: Iterator[pd.DataFrame], group_cols: list[str], min_take: int) -> Iterator[pd.DataFrame]:
    current = None
    left = 0
    for pdf in batches:
        n = len(pdf)
        keys = list(zip(*[pdf[c].tolist() for c in group_cols]))
        caps = pdf["_cap"].tolist()
        amounts = pdf["_amount"].tolist()
        accepted = np.zeros(n, dtype=bool)
        taken = np.zeros(n, dtype=np.int64)
        for i in range(n):
            if keys[i] != current:
                current = keys[i]
                left = caps[i]
            a = amounts[i]
            if a is None or (isinstance(a, float) and np.isnan(a)):
                if left >= min_take:
                    accepted[i] = True
                    taken[i] = left
                    left = 0
            elif a <= left:
                accepted[i] = True
                taken[i] = a
                left -= a
        yield pd.DataFrame({"seq": pdf["seq"].astype("int64"), "accepted": accepted, "taken": taken})


def _pass_along(batches: Iterator[pd.DataFrame], group_cols: list[str]) -> Iterator[pd.DataFrame]:
    """What is left before each slice of a group, as far as it is known, and what the slice does then."""
    current, left = None, None
    for pdf in batches:
        out = []
        for key, cap, least, total, after in zip(
            zip(*[pdf[c] for c in group_cols]), pdf["_cap"], pdf["_least"], pdf["_total"], pdf["_after"]
        ):
            if key != current:
                current, left = key, int(cap)
            before, does = left, None
            if left is None:
                pass
            elif not pd.isna(after):
                left, does = int(after), "walked"
            elif left < least:
                does = "none"
            elif not pd.isna(total) and left >= total:
                left, does = left - int(total), "all"
            else:
                left, does = None, "walk"
            out.append((before, does))
        yield pdf[[*group_cols, "_slice"]].assign(
            _left=pd.array([b for b, _ in out], dtype="Int64"), _does=[d for _, d in out]
        )


def _walk_groups(rows: DataFrame, group_cols: list[str], min_take: int) -> DataFrame:
    ordered = rows.repartition(*group_cols).sortWithinPartitions(*group_cols, "seq")
    return ordered.mapInPandas(lambda it: _walk(it, group_cols, min_take), FOLD_OUTPUT)


def _fill_slices(rows: DataFrame, group_cols: list[str], min_take: int) -> DataFrame:
    """``greedy_fill`` of giant groups, slice by slice."""
    spark = rows.sparkSession
    slices = [*group_cols, "_slice"]
    sliced = materialize(rows.withColumn("_slice", F.shiftright("seq", SLICE_BITS)))
    # A request for all that is left leaves the slice's total open.
    total = F.when(F.count("_amount") == F.count("*"), F.sum("_amount"))
    summed = materialize(
        sliced.groupBy(*slices).agg(F.first("_cap").alias("_cap"), F.min(F.coalesce("_amount", F.lit(min_take))).alias("_least"), total.alias("_total"))
    )
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in summed.select(*slices).schema)
    after = spark.createDataFrame([], f"{kinds}, _after long")
    decided = spark.createDataFrame([], FOLD_OUTPUT)
    while True:
        ordered = summed.join(after, slices, "left").repartition(*group_cols).sortWithinPartitions(*slices)
        passed = materialize(ordered.mapInPandas(lambda it: _pass_along(it, group_cols), f"{kinds}, _left long, _does string"))
        due = passed.filter("_does = 'walk'").select(*slices, F.col("_left").alias("_cap"))
        if due.isEmpty():
            break
        part = sliced.drop("_cap").join(due, slices)
        walked = materialize(_walk_groups(part, slices, min_take))
        taken = part.join(walked, "seq").groupBy(*slices).agg((F.first("_cap") - F.sum("taken")).alias("_after"))
        after, decided = materialize(after.unionByName(taken)), decided.unionByName(walked)
    whole = sliced.join(passed.filter("_does <> 'walked'"), slices)
    all_of_it = F.col("_does") == "all"
    return decided.unionByName(whole.select("seq", all_of_it.alias("accepted"), F.when(all_of_it, F.col("_amount")).otherwise(0).alias("taken")))


def greedy_fill(
    df: DataFrame, group_cols: list[str], amount: str, capacity: str, min_take: int = 1
) -> DataFrame:
    """Assess the rows of each group in seq order; returns seq, accepted, taken.

    ``amount`` and ``capacity`` are integral columns in the same unit (units of
    stock, or cents); a NULL amount asks for everything that is left. Group
    columns must not be NULL.
    """
    prepared = df.select(
        *group_cols,
        F.col("seq").cast("bigint").alias("seq"),
        F.col(amount).cast("bigint").alias("_amount"),
        F.col(capacity).cast("bigint").alias("_cap"),
    )
    prepared = materialize(prepared)
    giant = prepared.groupBy(*group_cols).count().filter(F.col("count") > GIANT).select(*group_cols)
    if giant.isEmpty():
        return _walk_groups(prepared, group_cols, min_take)
    others = prepared.join(giant, group_cols, "left_anti")
    return _walk_groups(others, group_cols, min_take).unionByName(
        _fill_slices(prepared.join(giant, group_cols, "left_semi"), group_cols, min_take)
    )

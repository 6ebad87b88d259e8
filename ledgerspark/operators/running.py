"""Running aggregates per key that stay balanced when one key holds most rows.

A window partitioned by the key would put a hot key's whole history into one
task. Instead the rows are range partitioned on the full ordering (keys
first), so a hot key is cut into consecutive slices spread over many tasks.
Each slice gets its local running value; the value of every whole slice is a
tiny table, whose per-key prefix gives each slice what it carries in from the
slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.common import materialize

_AGGS = {"sum": F.sum, "max": F.max}
SLICE_BITS = 16


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: Column | str,
    out_col: str,
    how: str = "sum",
    slices: int | None = None,
    slice_by: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum or max of ``value`` over the key's rows up to each row.

    ``order`` must order each key's rows completely (end with a unique id).
    NULL values are skipped, as in the plain aggregate. When the order is a
    single unique integral column, pass it as ``slice_by`` to slice by its
    value ranges instead of by a sampled range partitioning.
    """
    agg = _AGGS[how]
    spark = df.sparkSession
    val = F.col(value) if isinstance(value, str) else value
    if slice_by is not None:
        # A unique integral order column: slices are fixed runs of its values,
        # known without sampling, and each holds at most 2**SLICE_BITS rows.
        sliced = df.withColumn("_value", val).withColumn(
            "_slice", F.shiftright(F.col(slice_by).cast("bigint"), SLICE_BITS)
        )
    else:
        n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
        sort_cols = [*[F.col(k).asc_nulls_last() for k in keys], *order]
        # Slice boundaries come from a sample; storing the sliced rows fixes
        # them for every later step, including retries.
        sliced = materialize(
            df.withColumn("_value", val)
            .repartitionByRange(n, *sort_cols)
            .withColumn("_slice", F.spark_partition_id())
        )
    in_slice = Window.partitionBy("_slice", *keys)
    upto = in_slice.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One shuffle and sort gives both the running value inside the slice and
    # the value of the whole slice; the carried values reuse that exchange.
    local = sliced.select(
        "*", agg("_value").over(upto).alias("_local"), agg("_value").over(in_slice).alias("_whole")
    )
    carried = (
        local.select("_slice", *keys, "_whole")
        .dropDuplicates(["_slice", *keys])
        .select(
            "_slice",
            *keys,
            agg("_whole")
            .over(Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
    )
    joined = local.join(carried, ["_slice", *keys], "left")
    if how == "sum":
        result = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carried"), F.lit(0))
        result = F.when(F.col("_local").isNull() & F.col("_carried").isNull(), F.lit(None)).otherwise(result)
    else:
        result = F.greatest(F.col("_local"), F.col("_carried"))
    return joined.withColumn(out_col, result).drop("_slice", "_local", "_whole", "_carried", "_value")


def running_total(
    df: DataFrame, key: str, order: list[Column], value: str, out_col: str, slices: int | None = None
) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order``."""
    return running_aggregate(df, [key], order, value, out_col, "sum", slices)

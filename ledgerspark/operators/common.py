"""Small building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S

# Walk-in sales have no customer and make up a large share of all sales. Rows
# whose join key is NULL can never match, so they are spread over this many
# hash buckets instead of all landing in the one shuffle partition of NULL.
NULL_KEY_SPREAD = 1024
# Rows that one task joins and groups by key; each takes up to 500 bytes there.
TASK_ROWS = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it, and continue from the stored copy.

    Used where one intermediate result feeds several outputs (the decisions of
    a request log, the replayed carts). The rows are written as Parquet under
    the session's shared folder (spark.checkpoint.dir), which cuts the lineage:
    later steps and retries read the files instead of recomputing the chain,
    and a lost executor cannot force the whole batch to run again. Unlike an
    unpersisted checkpoint() this runs the plan only once, and the stored copy
    gives the optimizer real sizes.
    """
    from ledgerspark.sources.ledger_io import shared_root

    spark = df.sparkSession
    path = f"{shared_root(spark)}/ledgerspark/stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parse_as_of(as_of: str | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(str(as_of))


def parse_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """Zoneless timestamp literal (a date means its midnight)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, 0.00 when there is nothing to add."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(S.MONEY_SUM)


def distinct_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Collapse exact repeated rows of a table whose repeated keys are copies."""
    return df.dropDuplicates(key)


def deal_by_key(key: list[str], *tables: DataFrame, rows: int | None = None) -> list[DataFrame]:
    """Shuffle tables by their common key into tasks of about TASK_ROWS rows, to be joined and grouped there.

    Sizes in bytes mislead here: ids compress so well that Spark would give one task
    millions of rows. ``rows`` is what the tasks handle in all, by default the rows of
    the first table. No key may have so many rows that it fills a task.
    """
    handled = tables[0].count() if rows is None else rows
    tasks = max(-(-handled // TASK_ROWS), tables[0].sparkSession.sparkContext.defaultParallelism)
    return [df.repartition(tasks, *key) for df in tables]


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on ``key`` where NULL keys of ``left`` are spread over buckets.

    Rows whose key is NULL can never match, so instead of all meeting in the
    one shuffle partition of NULL they are spread over NULL_KEY_SPREAD buckets
    by ``spread_by``. The right side carries bucket 0, written as an
    expression of the key rather than a literal so that the optimizer keeps
    (key, bucket) as the join keys and hash partitions on both.
    """
    spread_left = left.withColumn(
        "_spread",
        F.when(F.col(key).isNull(), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(NULL_KEY_SPREAD)))
        .otherwise(F.lit(0))
        .cast("bigint"),
    )
    spread_right = right.withColumn(
        "_spread", F.when(F.col(key).isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    )
    return spread_left.join(spread_right, on=[key, "_spread"], how="left").drop("_spread")


def attach_customer_name(
    df: DataFrame,
    customers: DataFrame,
    fallback: str,
    spread_by: str,
    out_col: str = "customer",
) -> DataFrame:
    """Add the customer's name, or ``fallback`` for a NULL or unknown customer.

    A left join on customer_id keeps every row of ``df``; walk-in rows (NULL
    customer) are spread over many tasks (see left_join_spreading_nulls).
    """
    names = customers.select("customer_id", F.col("name").alias("_customer_name"))
    joined = left_join_spreading_nulls(df, names, "customer_id", spread_by)
    return joined.withColumn(out_col, F.coalesce(F.col("_customer_name"), F.lit(fallback))).drop(
        "_customer_name"
    )


def name_few(df: DataFrame, customers: DataFrame, fallback: str, spread_by: str) -> DataFrame:
    """``attach_customer_name`` for a few rows: only the customers they name are shuffled."""
    few = materialize(df)
    named = customers.join(few.select("customer_id"), "customer_id", "left_semi")
    return attach_customer_name(few, named, fallback, spread_by)


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates that have different columns into one row.

    The parts are stacked and collapsed by a global aggregate, so each part
    keeps its own plan and no join is needed.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    cols = []
    for part in parts:
        cols.extend(part.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def rounded_mean(total: Column, count: Column) -> Column:
    """total / count rounded half up (away from zero) to cents, exactly.

    Works in integer cents so that no intermediate rounding can move a tie;
    NULL when count is 0.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    q = (F.abs(cents) * 2 + n).cast("decimal(38,0)")
    m = (n * 2).cast("decimal(38,0)")
    # (q - q mod m) is a multiple of m, so this quotient is an exact integer.
    whole = ((q - F.pmod(q, m)) / m).cast("decimal(38,0)")
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast(S.MONEY_SUM))

"""Repeatable ids for new rows, assigned in request order.

A global row_number would pull every row into one task, and
monotonically_increasing_id changes with the partitioning. Instead rows are cut
into consecutive slices of their order, as many as a shuffle has partitions;
each slice is numbered on its own and adds the number of rows in the earlier
ones. Only that short table of counts is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.common import materialize
from ledgerspark.schema import LEDGER_KEYS, Ledger


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id of a table, 0 when it is empty (a single scalar)."""
    value = df.agg(F.max(id_col).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def last_id(ledger: Ledger, table: str) -> int:
    """Largest id that ``table`` ever held; read from its rows only where the ledger has no record of it."""
    known = ledger.last_ids.get(table)
    return max_id(ledger.tables()[table], LEDGER_KEYS[table]) if known is None else known


def assign_ids(df: DataFrame, id_col: str, order_cols: list[str], start_after: int) -> DataFrame:
    """Give each row ``start_after + its rank`` in ``order_cols`` order as ``id_col``.

    The result does not depend on how the input is partitioned or ordered.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Slice boundaries come from a sample; storing the sliced rows fixes them for retries.
    sliced = materialize(df.repartitionByRange(n, *order_cols).withColumn("_slice", F.spark_partition_id()))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("_slice").agg(F.count("*").alias("_n")).select(
        "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    rank = F.row_number().over(Window.partitionBy("_slice").orderBy(*order_cols))
    return (
        sliced.join(offsets, "_slice")
        .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + rank).cast("bigint"))
        .drop("_slice", "_offset")
    )


# Reference SQL (DuckDB): the ids every add request of the product log takes.
ASSIGN_IDS_SQL = """
SELECT seq,
       (SELECT COALESCE(MAX(product_id), 0) FROM products) + ROW_NUMBER() OVER (ORDER BY seq)
         AS product_id
FROM product_requests WHERE action = 'add'
"""

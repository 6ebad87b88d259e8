"""Which products are bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import counted
from ledgerspark.operators.common import TASK_ROWS, deal_by_key, materialize
from ledgerspark.schema import Ledger

# A basket with more products than this is paired in several parts.
PART_PRODUCTS = 256


def bought_together(ledger: Ledger, min_sales: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_sales`` baskets, with their lift.

    A basket is a counted sale with lines and holds each product once. ``lift``
    is how much more often the two meet than by chance: 1 is chance. Products in
    fewer than ``min_sales`` baskets are left out before any pair is made, and
    large baskets are cut into parts, each paired with the whole basket, so that
    no task makes all pairs of one.
    """
    lines, sales = deal_by_key(
        ["sale_id"], ledger.sale_items.select("sale_id", "product_id"), ledger.sales.filter(counted()).select("sale_id")
    )
    baskets = materialize(lines.join(sales, "sale_id", "left_semi").distinct())
    total = baskets.agg(F.count_distinct("sale_id")).first()[0]
    often = materialize(baskets.groupBy("product_id").agg(F.count("*").alias("n")).filter(F.col("n") >= min_sales))
    # The few products that would fill a task are known to all tasks instead.
    everywhere = F.broadcast(often.filter(F.col("n") > TASK_ROWS // 4))
    others = baskets.join(everywhere, "product_id", "left_anti")
    kept = baskets.join(everywhere, "product_id").unionByName(
        reduce(lambda a, b: a.join(b, "product_id"), deal_by_key(["product_id"], others, often.filter(F.col("n") <= TASK_ROWS // 4)))
    )
    size = F.count("*").over(Window.partitionBy("sale_id"))
    sized = materialize(deal_by_key(["sale_id"], kept, rows=baskets.count())[0].withColumn("size", size))
    sized = sized.withColumn("parts", F.ceil(F.col("size") / PART_PRODUCTS).cast("int"))
    met = sized.agg(F.sum(F.col("size") - 1)).first()[0] or 0  # each pair twice
    one = sized.select(
        "sale_id",
        F.pmod(F.hash("product_id"), "parts").alias("part"),
        F.col("product_id").alias("product_a"),
        F.col("n").alias("n_a"),
    )
    other = sized.select(
        "sale_id",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("product_id").alias("product_b"),
        F.col("n").alias("n_b"),
    )
    one, other = deal_by_key(["sale_id", "part"], one, other, rows=met // 2)
    pairs = (
        one.join(other, ["sale_id", "part"])
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("sales_together"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
        .filter(F.col("sales_together") >= min_sales)
    )
    by_chance = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.select(
        "product_a", "product_b", "sales_together", (F.col("sales_together") * F.lit(float(total)) / by_chance).alias("lift")
    )


# Reference SQL (DuckDB).
BOUGHT_TOGETHER_SQL = """
WITH basket AS (
  SELECT DISTINCT sale_id, product_id FROM sale_items
  WHERE sale_id IN (SELECT sale_id FROM sale_headers WHERE status <> 'anulada')
), n AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS sales_together,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT sale_id) FROM basket)
         / (CAST(ANY_VALUE(na.n) AS DOUBLE) * ANY_VALUE(nb.n)) AS lift
FROM basket a JOIN basket b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING COUNT(*) >= 2
"""

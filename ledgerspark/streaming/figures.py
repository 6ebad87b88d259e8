"""Streaming aggregates and the sink that keeps their latest values.

Each stream is a stateful aggregation in update mode: a micro-batch emits the
keys whose figures changed. ``drain`` writes every micro-batch's updates into
its own folder of a Parquet table (rewriting that folder if the batch is
replayed after a failure, so nothing is counted twice). Every few batches it also
merges them into one table of current values, so ``latest_state`` reads that and
the updates since, however long the stream has run. Aggregation state and source
progress live in the checkpoint folder, so a restarted query continues where it
stopped.

The streams keep one state row per day, product or invoice. Repeated line and
payment rows are dropped by id, which keeps every id seen in the state store;
on a large cluster use the RocksDB state store provider for that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerspark import schema as S
from ledgerspark.functions import counted, is_open, stock_status
from ledgerspark.operators.checkout import CHECKOUT_SQL
from ledgerspark.operators.common import money_sum
from ledgerspark.sources.ledger_io import find_published, list_paths, published_versions

BATCHES_PER_MERGE = 10


def read_stream(
    spark: SparkSession, ledger_dir: str, table: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of one ledger table as they are appended.

    Of a store these are the rows of its first version, wherever they lie, and then
    those that each version adds. Versions appear whole, so nothing of a batch that
    failed is read; tables that a version rewrites or changes hold no new rows and are
    passed by. A plain table streams as a folder or, where it is one file, as the files
    of its folder that carry its name.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    published = find_published(spark, ledger_dir)
    if published:
        first = find_published(spark, published_versions(spark, published.store)[0])
        places = [p for p in first.tables.get(table, []) if not p.startswith(f"{published.store}/")]
    else:
        places = [f"{ledger_dir.rstrip('/')}/{table}.parquet"]
    streams = []
    for path in places:
        if list_paths(spark, path) and not list_paths(spark, f"{path}/*"):
            folder, _, name = path.rpartition("/")
            streams.append(reader.option("pathGlobFilter", name).parquet(folder))
            reader = reader.option("pathGlobFilter", "*.parquet")
        else:
            streams.append(reader.parquet(path))
    if published:
        streams.append(reader.parquet(f"{published.store}/v*/{table}.parquet"))
    return reduce(DataFrame.unionByName, [df.select(*schema.names) for df in streams])


def stream_daily_sales(sales_stream: DataFrame) -> DataFrame:
    """Revenue and count of counted sales per day, updated as sales arrive."""
    kept = sales_stream.filter(counted() & F.col("sold_at").isNotNull())
    return kept.groupBy(F.to_date("sold_at").alias("day")).agg(
        money_sum("total").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sale_count"),
    )


def stream_stock_levels(products: DataFrame, items_stream: DataFrame, last_item_id: int = 0) -> DataFrame:
    """Snapshot stock minus the units of new lines, with the stock class.

    The snapshot's stock already reflects the lines up to ``last_item_id``, so only
    later ones reduce it. A line repeated with the same item_id counts once; lines of
    unknown products are left out.
    """
    snapshot = products.select("product_id", "stock", "min_stock")
    new = items_stream.filter(F.col("item_id") > last_item_id)
    lines = new.select("item_id", "product_id", "quantity").dropDuplicates(["item_id"])
    sold = lines.join(snapshot, "product_id", "inner").groupBy("product_id", "stock", "min_stock").agg(
        F.sum("quantity").alias("_sold")
    )
    left = (F.col("stock") - F.col("_sold")).cast("int")
    return sold.select("product_id", left.alias("stock"), stock_status(left, F.col("min_stock")).alias("stock_status"))


def stream_invoice_balances(sales: DataFrame, payments_stream: DataFrame) -> DataFrame:
    """Paid, balance and settled flag of the snapshot's open invoices as payments arrive.

    Streamed payments are the only source of paid amounts; a repeated payment
    row counts once, and payments of other sales are left out.
    """
    invoices = sales.filter(is_open()).select("sale_id", "total")
    pays = payments_stream.select("payment_id", "sale_id", "amount").dropDuplicates(["payment_id"])
    paid = pays.join(invoices, "sale_id", "inner").groupBy("sale_id", "total").agg(
        money_sum("amount").alias("paid")
    )
    return paid.select(
        "sale_id",
        "paid",
        (F.col("total") - F.col("paid")).cast(S.MONEY_SUM).alias("balance"),
        (F.col("paid") >= F.col("total")).alias("settled"),
    )


def drain(
    figures: DataFrame, sink_dir: str, checkpoint_dir: str, keys: list[str], until_done: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate, writing each micro-batch's changed rows to the sink.

    With ``until_done`` the query processes everything available and stops;
    otherwise it keeps running and the caller stops it.
    """
    sink = sink_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/updates/batch_id={batch_id}")
        if (batch_id + 1) % BATCHES_PER_MERGE == 0:
            merged = latest_state(batch.sparkSession, sink, keys, [c for c in batch.columns if c not in keys], batch_id)
            merged.write.mode("overwrite").parquet(f"{sink}/merged/batch_id={batch_id}")

    writer = (
        figures.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if until_done:
        query.awaitTermination()
        if not list_paths(figures.sparkSession, f"{sink}/updates/batch_id=*"):  # nothing has arrived so far
            figures.sparkSession.createDataFrame([], figures.schema).write.parquet(f"{sink}/updates/batch_id=-1")
    return query


def latest_state(
    spark: SparkSession, sink_dir: str, keys: list[str], values: list[str], last_batch: int | None = None
) -> DataFrame:
    """The newest value per key, from the last merged table and the updates since.

    ``last_batch`` leaves out what later batches wrote, the merge of that batch included.
    """
    sink = sink_dir.rstrip("/")

    def batches(kind: str) -> dict[int, str]:
        found = {int(p.rpartition("=")[2]): p for p in list_paths(spark, f"{sink}/{kind}/batch_id=*")}
        return {b: p for b, p in found.items() if last_batch is None or b < last_batch + (kind == "updates")}

    merged = batches("merged")
    start = max(merged, default=-2)
    paths = [(b, p) for b, p in batches("updates").items() if b > start] + [(b, merged[b]) for b in merged if b == start]
    rows = reduce(DataFrame.unionByName, [spark.read.parquet(p).withColumn("_batch", F.lit(b)) for b, p in paths])
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# Reference SQL (DuckDB): what each drained stream equals, over the same rows.

STREAM_DAILY_SALES_SQL = """
SELECT CAST(sold_at AS DATE) AS day,
       CAST(SUM(total) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale_headers
WHERE status <> 'anulada' AND sold_at IS NOT NULL
GROUP BY 1
"""

# The lines that a checkout of the ledger's carts adds, taken off its stock.
STREAM_STOCK_LEVELS_SQL = CHECKOUT_SQL + """
, left_over AS (
  SELECT p.product_id, CAST(p.stock - SUM(i.quantity) AS INTEGER) AS stock, p.min_stock
  FROM products p JOIN new_items i ON i.product_id = p.product_id
  GROUP BY p.product_id, p.stock, p.min_stock
)
SELECT product_id, stock,
       CASE WHEN stock = 0 THEN 'Sin stock'
            WHEN stock <= floor(min_stock / 2.0) THEN 'Crítico'
            WHEN stock <= min_stock THEN 'Bajo'
            ELSE 'Normal' END AS stock_status
FROM left_over
"""

STREAM_INVOICE_BALANCES_SQL = """
WITH pays AS (SELECT DISTINCT payment_id, sale_id, amount FROM payments)
SELECT s.sale_id, CAST(SUM(p.amount) AS DECIMAL(22,2)) AS paid,
       CAST(s.total - SUM(p.amount) AS DECIMAL(22,2)) AS balance,
       SUM(p.amount) >= s.total AS settled
FROM sale_headers s JOIN pays p ON p.sale_id = s.sale_id
WHERE s.is_credit AND s.status = 'pendiente'
GROUP BY s.sale_id, s.total
"""

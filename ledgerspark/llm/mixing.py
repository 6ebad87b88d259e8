"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, passed as often as its
target needs. A document gets a virtual finish time, the words its source has put
out by then divided by the source's target, so that all sources would finish at 1.
Documents that start before 1 are sorted by their finish time over all sources and
taken until the budget is spent. Only ids, sizes and hashes are shuffled, and a
source that holds most documents is cut into slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T
from ledgerspark.operators.common import materialize
from ledgerspark.operators.ids import assign_ids
from ledgerspark.operators.running import running_aggregate

WORD = r"[^\x20\x09-\x0D]+"
MOST_PASSES = 3
WHOLE = "decimal(38,0)"


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by code point of ``source``, NULL last."""
    ranked = assign_ids(sources.withColumn("_none", F.col("source").isNull()), "_rank", ["_none", "source"], 0)
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    return ranked.withColumn("weight", turn).drop("_none", "_rank")


def source_targets(sources: DataFrame, budget: int, most_passes: int = MOST_PASSES) -> DataFrame:
    """``sources`` (with ``source_size`` and ``weight``) with the words each should give.

    The budget is shared by weight. No source gives more than ``most_passes`` times
    its size; what it cannot give is shared by the others until no share is above.
    """
    most = F.lit(float(most_passes)) * F.col("source_size")
    full, share = F.lit(False), 0.0
    while True:  # each turn fills a source at least; the last one none
        over = F.sum(F.when(full, most)).alias("given")
        left = sources.agg(over, F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if not left["weights"]:
            break
        share = (budget - (left["given"] or 0.0)) / left["weights"]
        now_full = most <= F.lit(share) * F.col("weight")
        if sources.where(now_full & ~full).isEmpty():
            break
        full = now_full
    return sources.withColumn("target", F.when(full, most).otherwise(F.lit(share) * F.col("weight")))


def mixing_plan(docs: DataFrame, weigh=repeating_weights, budget: int | None = None, seed: int = 1) -> DataFrame:
    """How often the mix takes each row of ``docs``, and when.

    ``weigh`` adds a ``weight`` to a table of sources; the ``budget`` in words is the
    size of all documents unless given. Returns ``row`` (a number for each row of
    ``docs``), ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``
    and ``finish``, the times at which the row is taken (none, or one for each pass).
    A document without words, NULL texts included, is never taken. NULL is a source of
    its own. Repeated rows are documents of their own; equal ones share a place in the
    shuffle, so the mix is the same however the table is stored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")).alias("_place"),
        )
    )
    sources = materialize(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    if budget is None:
        budget = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = source_targets(sources, budget).withColumnRenamed("source", "_source")
    # An equal hash leaves rows of one size apart by id, and only equal rows by number.
    order = [F.col(c) for c in ("_place", "doc_id", "size", "row")]
    queued = running_aggregate(sized.where("size > 0"), ["source"], order, "size", "_passed")
    timed = queued.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    start = (F.col("_pass") * F.col("source_size") + F.col("_passed") - F.col("size")) / F.col("target")
    due = (
        timed.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
        .where((F.col("target") > 0) & (start < 1))
        .withColumn("finish", start + F.col("size") / F.col("target"))
    )
    served = running_aggregate(
        due.select("row", "size", "finish", "_place", "_pass"),
        [],
        [F.col(c) for c in ("finish", "_place", "row", "_pass")],
        "size",
        "_served",
    )
    taken = served.where(F.col("_served") <= budget).groupBy("row").agg(F.sort_array(F.collect_list("finish")).alias("finish"))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "row", "left")
        .select("row", "doc_id", "source", "size", "source_size", "target", F.coalesce("finish", F.array().cast("array<double>")).alias("finish"))
    )


def mix_documents(docs: DataFrame, weigh=repeating_weights, budget: int | None = None, seed: int = 1) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document is taken, in order of virtual time."""
    own = [F.col(f"`{c}`") for c in docs.columns]
    stored = materialize(docs.select(F.struct(*own).alias("_doc")))
    rows = stored.select("_doc", F.monotonically_increasing_id().alias("row"))
    plan = mixing_plan(stored.select("_doc.doc_id", "_doc.source", "_doc.text"), weigh, budget, seed)
    times = plan.select("row", F.explode("finish").alias("finish"))
    return rows.join(times, "row").orderBy("finish", "row").select("_doc.*")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    taken: Column = (F.size("finish") * F.col("size")).alias("taken")
    return mixing_plan(T.read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", taken)

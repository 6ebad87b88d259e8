"""How far the word use of each source is from the others and from its language.

Texts are cut at white space into chunks, which are counted document by document and
summed over a batch. Each distinct chunk is then cut into its terms once, however
often it occurs, and the terms are joined back to the counts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.llm import tables as T
from ledgerspark.operators.common import materialize

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
PARTS = 1_000_000_000
# A chunk's first and last document are all that it has unless it has three or more.
MIN_DOCS = 3
BATCH_BYTES = 24 << 20
COUNTS = "chunk string, lang string, source string, n long, docs long, first long, last long"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about BATCH_BYTES of text; a longer document is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // BATCH_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        split = pc.ascii_split_whitespace(batch.column("text"))
        chunks, at = pc.list_flatten(split), pc.list_parent_indices(split)
        some = pc.not_equal(chunks, "")
        coded = chunks.filter(some).dictionary_encode()
        at = at.filter(some).to_numpy(zero_copy_only=False).astype(np.int64)
        words = len(coded.dictionary)
        if not words:
            continue
        in_doc, n = np.unique(at * words + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
        doc, chunk = np.divmod(in_doc, words)
        group = batch.column("grp").dictionary_encode()
        key = group.indices.to_numpy(zero_copy_only=False)[doc] * np.int64(words) + chunk
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        ends = np.append(starts[1:], len(order)) - 1
        ids = batch.column("row").to_numpy(zero_copy_only=False)[doc[order]]
        head = order[starts]
        names = batch.select(["lang", "source"]).take(pa.array(doc[head]))
        yield pa.record_batch(
            [
                coded.dictionary.take(pa.array(chunk[head])), names.column("lang"), names.column("source"),
                pa.array(np.add.reduceat(n[order], starts)), pa.array(ends - starts + 1), pa.array(ids[starts]), pa.array(ids[ends]),
            ],
            ["chunk", "lang", "source", "n", "docs", "first", "last"],
        )


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term in each ``lang`` and ``source``.

    A term is a run of letters and of characters beyond ASCII, in lower case as far
    as A to Z go. A language keeps the terms that three or more of its documents hold.
    """
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    rows = docs.select(*named, F.monotonically_increasing_id().alias("row")).withColumn("grp", F.to_json(F.struct("lang", "source")))
    in_lang = Window.partitionBy("chunk", "lang")
    counts = (
        rows.mapInArrow(_count_chunks, COUNTS)
        .repartition("chunk")
        .groupBy("chunk", "lang", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("docs", F.sum("docs").over(in_lang))
    )
    # One row a chunk, with an entry for each source that has it, so that its terms are found once.
    lowered = F.translate("chunk", string.ascii_uppercase, string.ascii_lowercase)
    distinct = counts.groupBy("chunk").agg(F.collect_list(F.struct("lang", "source", "n", "docs", "first", "last")).alias("counts"))
    terms = distinct.select("counts", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    joined = terms.select("term", F.inline("counts"))
    found = joined.select("lang", "term", "source", "n").repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    # Three made-up documents stand for those of a chunk that has enough by itself.
    holders = F.when(F.col("docs") < MIN_DOCS, F.array("first", "last")).otherwise(F.array(*[F.lit(-i) for i in range(1, MIN_DOCS + 1)]))
    held = joined.select("lang", "term", F.explode(holders).alias("row")).distinct()
    kept = held.groupBy("lang", "term").agg(F.count("*").alias("docs")).where(F.col("docs") >= MIN_DOCS)
    return found.join(kept.select("lang", "term"), ["lang", "term"])


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term in thousand millionths, rounded down, and one more."""
    return F.expr(f"1 + (CAST({count} AS DECIMAL(20, 0)) + 1) * {PARTS} div CAST({total} + terms AS DECIMAL(20, 0))")


def _gap(p: str, q: str) -> str:
    """How far share ``p`` lies from share ``q``, relative to ``q``."""
    return f"({p} - {q}) * ({p} - {q}) div {q}"


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """For each two sources of a language, the gaps of all its terms summed.

    Most terms are missing from most sources. Their gaps depend on one count or none,
    so the sum starts from sources without any term, adds what the terms of either
    source change, and joins terms only where both sources hold them.
    """
    mine = groups.select("lang", "source", "terms", F.col("none").alias("p0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("q0"))
    differ = F.col("source") != F.col("item")
    pairs = mine.join(other, "lang").where(differ)
    held = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("times"))
    left = held.withColumnRenamed("share", "p").join(pairs, ["lang", "source"])
    right = held.withColumnsRenamed({"share": "q", "source": "item"}).join(pairs, ["lang", "item"])
    ours = shares.select("lang", "term", "source", F.col("share").alias("p"), F.col("none").alias("p0"))
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("q"), F.col("none").alias("q0"))
    both = ours.join(theirs, ["lang", "term"]).where(differ)
    nothing = _gap("p0", "q0")
    steps = (
        (pairs, f"terms * ({nothing})"),
        (left, f"times * ({_gap('p', 'q0')} - {nothing})"),
        (right, f"times * ({_gap('p0', 'q')} - {nothing})"),
        (both, f"{_gap('p', 'q')} - {_gap('p', 'q0')} - {_gap('p0', 'q')} + {nothing}"),
    )
    summed = [df.groupBy("lang", "source", "item").agg(F.sum(F.expr(value)).alias("value")) for df, value in steps]
    return reduce(DataFrame.unionByName, summed).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, most_terms: int = 200) -> DataFrame:
    """How far each source of ``docs`` is from the others of its language, and by which terms.

    Rows of part ``pair`` hold the summed gaps between the shares that the terms have
    in ``source`` and in the source ``item``. Rows of part ``term`` hold the
    ``most_terms`` terms by which ``source`` exceeds its language most. ``rank`` goes
    by falling value, then by item. NULL texts, languages and sources read as empty;
    every row counts as a document, repeated ones too, and a source without terms is
    compared as well. An empty table gives no rows.
    """
    counts = materialize(term_counts(docs).withColumn("in_lang", F.sum("n").over(Window.partitionBy("lang", "term"))))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    terms = counts.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.countDistinct("term").alias("terms"))
    groups = materialize(
        docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
        .join(sizes, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0)
        .withColumn("none", F.when(F.col("terms") > 0, _share("0", "size")).otherwise(1))
    )
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share("n", "size").alias("share"), _share("in_lang", "lang_size").alias("usual")
    )
    typical = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), F.expr(_gap("share", "usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        df.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in (("pair", _source_pairs(groups, shares)), ("term", typical))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of all sources of the documents table."""
    return source_divergence(T.read(spark, tables_dir, "documents"))

"""Exact duplicates by two passes over the text hashes.

The first pass gathers which positions of a bit filter were hit more than once
by any text; the second probes that filter. A text whose positions were all hit
again may be repeated, and only such rows are shuffled and compared by their
SHA-256. Every other row is certainly alone and passes straight through. The
filter has a fixed largest size, so beyond it more rows are compared, and the
result stays exact at every size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T
from ledgerspark.llm.bitfilter import bits_for, gather, hit
from ledgerspark.operators.common import materialize

BLANKS = r"[\x20\x09-\x0D]+"
BITS_PER_TEXT = 16
MOST_BITS = 1 << 31  # 256 MB


def text_digest(text: str) -> Column:
    """SHA-256 of the text without its ASCII white space; NULL reads as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, ""), 256))


def maybe_repeated(docs: DataFrame, digest: str) -> Column:
    """Whether another row of ``docs`` may have the same ``digest``; never false for one that has."""
    bits = bits_for(docs.count(), BITS_PER_TEXT, MOST_BITS)
    found = gather(docs.select(F.xxhash64(digest).alias("h")), lambda b: b["h"].to_numpy(np.int64), bits, twice=True)
    marks = docs.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def probe(hashes: pd.Series) -> pd.Series:
        return pd.Series(hit(marks.value, hashes.to_numpy(np.int64), bits))

    return probe.asNondeterministic()(F.xxhash64(digest))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which document stands for its text.

    Texts are equal when they agree after their ASCII white space is deleted.
    Of equal texts the longest original stays, then the smallest ``doc_id`` (a
    NULL id last), and one row only where whole rows repeat. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            text_digest("text").alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    marked = rows.withColumn("again", maybe_repeated(rows, "digest"))
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    alone = marked.where(~F.col("again")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha
    )
    shared = marked.where("again")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    groups = shared.groupBy("digest").agg(F.count("*").alias("group_size"), best)
    return alone.unionByName(
        shared.join(groups, "digest").select(
            "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), sha
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, chosen as in ``duplicate_groups``.

    Rows whose text is certainly alone are not shuffled; of the others each task
    sends on only the best row of a text.
    """
    # Whole rows are one column here, so no column of theirs can clash with the digest.
    keyed = docs.select(text_digest("text").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    marked = keyed.withColumn("again", maybe_repeated(keyed, "digest"))
    order = F.struct(-F.coalesce(F.char_length("row.text"), F.lit(0)), F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"))
    best = marked.where("again").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return marked.where(~F.col("again")).select("row.*").unionByName(best.select("row.*"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate groups of the whole documents table."""
    return duplicate_groups(T.read(spark, tables_dir, "documents"))

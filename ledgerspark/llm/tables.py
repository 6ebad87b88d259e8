"""Reading the text tables, and the hash split between training and held-out rows."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for the rows that no model may learn from: one hash fold of the ids.

    A NULL id is never held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def utf8(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, one at a time; NULL reads as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows_per_class`` training documents of each class.

    The rows are those with the smallest hashes of their ids, so the sample does
    not depend on how the tables are partitioned; where an id repeats, its smallest
    text counts. Only the sample's ids, whose number is bounded, are broadcast to the
    scan of the documents, and its texts stay spread over tasks.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", 5, 0))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .withColumn("_order", F.xxhash64("doc_id"))
    )
    chosen = [known.where(F.col("label") == c).orderBy("_order", "doc_id").limit(rows_per_class) for c in (0, 1)]
    ids = chosen[0].unionByName(chosen[1]).select("doc_id", "label")
    return docs.join(F.broadcast(ids), "doc_id").groupBy("doc_id", ids["label"]).agg(F.min(docs["text"]).alias("text"))

"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. ``run`` writes each result as Parquet in the shared folder and
reads it back, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import exact_dedup, packing, pii, quality, simhash, tables
from ledgerspark.operators.common import materialize


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return quality.keep_good(docs, tables.read(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def private_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced; ``n_chars``, where present, is counted anew."""
    out = pii.pseudonymise(docs, pii.run_key()).select(docs.columns)
    return pii.recount_characters(out)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2,048."""
    return packing.pack_documents(docs, tables.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("personal data", private_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = tables.read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs

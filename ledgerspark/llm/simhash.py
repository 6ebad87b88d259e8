"""Near duplicates by SimHash fingerprints, searched with vantage-point trees.

A tree node splits fingerprints by their Hamming distance to a vantage point.
By the triangle inequality two fingerprints within ``r`` bits differ by at most
``r`` in that distance, so a side needs, besides its own points, only those in a
band of width ``r`` along the boundary. Each shard builds such a tree down to small
leaves and compares those exactly. No linked pair is lost, and a shard returns one
link per fingerprint instead of all pairs.

Bands overlap at every cut, so a tree over a whole large table would copy each
fingerprint ever more often. The table is therefore dealt by ``r`` + 1 blocks of bits
first: linked fingerprints agree in one block at least. Only where a shard is still too
large does a tree fitted to a bounded sample cut it, with overlapping bands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T
from ledgerspark.llm.components import connected_components
from ledgerspark.operators.common import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SAMPLE_ROWS = 50_000  # fingerprints that the routing tree is fitted to
SHARD_ROWS = 40_000  # fingerprints that a shard should hold
LARGEST_SHARD = 1_000_000  # above this a shard is cut
LEAF_ROWS = 512


def fingerprint(raw: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A bit is set when it is set in over half of the shingles' XXH64 hashes,
    repeated shingles counted each time. A text with fewer words is one shingle.
    """
    words = raw.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    spans = zip(starts[:n].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[s:e], 42) for s, e in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's 64 bits as a long, for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t, shingle_words) for t in T.utf8(b, "text")), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fp long")


def _split(fps: np.ndarray) -> tuple[np.uint64, int]:
    vantage = fps[len(fps) // 2]
    return vantage, int(np.median(np.bitwise_count(fps ^ vantage)))


def _sides(fps: np.ndarray, vantage: np.uint64, middle: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Members of both sides; the outer side also gets the band inside the boundary."""
    d = np.bitwise_count(fps ^ vantage).astype(np.int64)
    return np.flatnonzero(d <= middle), np.flatnonzero(d > middle - radius)


def routing_tree(sample: np.ndarray, rows: int, radius: int) -> tuple | None:
    """Nested (vantage, boundary, inner, outer); a leaf is None and holds a shard."""
    if rows <= SHARD_ROWS or len(sample) < 8:
        return None
    cut = _split(sample)
    sides = _sides(sample, *cut, radius)
    if max(map(len, sides)) > 0.9 * len(sample):
        return None
    return (*cut, *(routing_tree(sample[s], math.ceil(rows * len(s) / len(sample)), radius) for s in sides))


def route(tree: tuple | None, fps: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, indexes of its fingerprints) for each shard that gets any."""
    todo = [(tree, np.arange(len(fps)), 1)]
    while todo:
        node, at, name = todo.pop()
        if node is None:
            yield name, at
        else:
            inner, outer = _sides(fps[at], node[0], node[1], radius)
            todo += [(node[2], at[inner], 2 * name), (node[3], at[outer], 2 * name + 1)]


def bucket_of(fps: np.ndarray, block: int, blocks: int, buckets: int) -> np.ndarray:
    """The bucket of each fingerprint by one of its ``blocks`` blocks of bits; equal blocks share a bucket."""
    start, end = 64 * block // blocks, 64 * (block + 1) // blocks
    bits = (fps >> np.uint64(start)) & np.uint64((1 << (end - start)) - 1)
    return (block * buckets + (bits * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _leaf_roots(fps: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of one member of its component, compared exactly."""
    n = len(fps)
    roots = np.arange(n)
    if n <= LEAF_ROWS:
        near = np.bitwise_count(fps[:, None] ^ fps) <= radius
        if np.count_nonzero(near) > n:
            while True:
                new = np.where(near, roots, n).min(1)
                if (new == roots).all():
                    break
                roots = new
        return roots
    rest = np.arange(n)  # a dense cluster that no vantage point splits: grow components one front at a time
    while len(rest):
        front, root, rest = [rest[0]], rest[0], rest[1:]
        while front and len(rest):
            some, front = fps[front[:64]], front[64:]
            near = (np.bitwise_count(some[:, None] ^ fps[rest]) <= radius).any(0)
            found, rest = rest[near], rest[~near]
            roots[found] = root
            front.extend(found.tolist())
    return roots


def local_links(fps: np.ndarray, radius: int) -> np.ndarray:
    """Links (a, b) that join every component of ``fps`` into a star, by a local tree."""
    parent = list(range(len(fps)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    todo = [np.arange(len(fps))]
    while todo:
        at = todo.pop()
        if len(at) > LEAF_ROWS:
            inner, outer = _sides(fps[at], *_split(fps[at]), radius)
            if max(len(inner), len(outer)) <= 0.95 * len(at):
                todo += [at[inner], at[outer]]
                continue
        roots = _leaf_roots(fps[at], radius)
        for i in np.flatnonzero(roots != np.arange(len(at))).tolist():
            a, b = find(int(at[i])), find(int(at[roots[i]]))
            parent[max(a, b)] = min(a, b)
    pairs = [(i, r) for i in range(len(fps)) if (r := find(i)) != i]
    return fps[np.array(pairs, np.int64).reshape(-1, 2)]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach, or NULL where no
    member has an id. Texts without words share fingerprint 0 and are linked.
    """
    spark = docs.sparkSession
    rows = materialize(fingerprints(docs, shingle_words))
    points = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    buckets = -(-points.count() // SHARD_ROWS)
    blocks = max_bits + 1 if buckets > 1 else 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for block in range(blocks):
                yield pd.DataFrame({"bucket": bucket_of(b["fp"].to_numpy(np.int64).view(np.uint64), block, blocks, max(buckets, 1)), "fp": b["fp"]})

    dealt = points.select("fp").mapInPandas(deal, "bucket long, fp long")
    largest = dealt.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
    tree = None
    if largest > LARGEST_SHARD:
        sample = points.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE_ROWS).toPandas()["fp"]
        tree = routing_tree(sample.to_numpy(np.int64).view(np.uint64), largest, max_bits)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for shard, at in route(tree, b["fp"].to_numpy(np.int64).view(np.uint64), max_bits):
                yield b.iloc[at].assign(shard=shard)

    shards = dealt.mapInPandas(cut, "bucket long, fp long, shard long") if tree else dealt.withColumn("shard", F.lit(1))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        fps = np.sort(shard["fp"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame(local_links(fps, max_bits).view(np.int64), columns=["a", "b"])

    links = shards.groupBy("bucket", "shard").applyInPandas(link, "a long, b long")
    parts = connected_components(links)
    member = points.join(parts, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("part"))
    first = member.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = member.join(first, "part").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates.

    Rows that share an id stay or go together, and stay if any of them stands for
    its group; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits).where("doc_id IS NOT NULL")
    gone = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("gone")).where("gone")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of the whole documents table."""
    return near_duplicates(T.read(spark, tables_dir, "documents"))

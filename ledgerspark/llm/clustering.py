"""Centroid clustering of 64-component vectors by counting bits.

The components, as integers, are cut into bit planes: plane j packs bit j of all 64
components into one 64-bit word. A dot product is then the sum over pairs of planes
of 2^(i+j) times the number of bits that both words share, which is exact. Vectors
are packed once and stored as a few words each; every round reads those, and sends
on one row of sums per task and cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T
from ledgerspark.operators.common import materialize

WIDTH = 64
SCALE = 64
MOST_PLANES = 28  # a distance of wider components would not fit a 64-bit integer
BATCH = 4096


def usable(vector: str) -> F.Column:
    """True for vectors of 64 components, none of them NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == WIDTH) & finite, F.lit(False))


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 integers in 0 .. 2^planes - 1 as rows of ``planes`` 64-bit words."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def unpack(words: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` packed."""
    bits = np.unpackbits(np.ascontiguousarray(words)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return (bits.astype(np.int64) << np.arange(words.shape[1])[:, None]).sum(axis=1)


def dots(words: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Dot product of each packed row with one packed centroid."""
    total = np.zeros(len(words), np.int64)
    for i in range(words.shape[1]):
        for j, plane in enumerate(centre):
            total += np.bitwise_count(words[:, i] & plane).astype(np.int64) << (i + j)
    return total


def nearest(words: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each packed row; of equal ones the first."""
    planes = words.shape[1]
    packed = pack(centres, planes)
    norms = [dots(row[None], row)[0] for row in packed]
    own = sum(np.bitwise_count(words[:, i] & words[:, j]).astype(np.int64) << (i + j) for i in range(planes) for j in range(planes))
    distances = np.stack([own + n - 2 * dots(words, c) for n, c in zip(norms, packed)])
    best = distances.argmin(axis=0)
    return best, distances[best, np.arange(len(words))]


def _words(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return batch.column("words").flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, planes)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, BATCH) for at in range(0, batch.num_rows, BATCH))


def _packed(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The usable vectors as ``vec_id`` and ``words``, the number of planes, and what was added to make components positive."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.where(usable("embedding")).select("vec_id", "embedding")
    ends = kept.select(F.array_min(scaled).alias("low"), F.array_max(scaled).alias("high")).agg(F.min("low"), F.max("high")).first()
    low, high = (ends[0] or 0), (ends[1] or 0)
    planes = max(1, int(high - low).bit_length())
    if planes > MOST_PLANES:
        raise ValueError(f"components from {low} to {high} are too far apart for exact 64-bit distances")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            flat = pack(values - low, planes).reshape(-1).view(np.int64)
            offsets = pa.array(np.arange(0, len(flat) + 1, planes, dtype=np.int32))
            yield pa.record_batch([batch.column("vec_id"), pa.ListArray.from_arrays(offsets, pa.array(flat))], ["vec_id", "words"])

    ids = F.col("vec_id").cast("long").alias("vec_id")
    rows = kept.select(ids, scaled.alias("values")).mapInArrow(words_of, "vec_id long, words array<long>")
    return materialize(rows), planes, -int(low)


def _first_centres(packed: DataFrame, clusters: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = packed.orderBy(order.asc_nulls_last(), "words").select("words").limit(clusters).collect()
    return unpack(np.array([r["words"] for r in rows], np.int64).view(np.uint64)) if rows else np.zeros((0, WIDTH), np.int64)


def _moved(packed: DataFrame, planes: int, centres: np.ndarray) -> np.ndarray:
    """Every centroid as the rounded-down mean of the vectors nearest to it; one without vectors stays."""

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for batch in _slices(batches):
            words = _words(batch, planes)
            best, _ = nearest(words, centres)
            values = unpack(words)
            for c in np.unique(best):
                sums[c] += values[best == c].sum(axis=0)
            counts += np.bincount(best, minlength=len(centres))
        yield pa.record_batch([pa.array(np.arange(len(centres))), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = packed.mapInArrow(sums_of, "cluster long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"c{i}") for i in range(WIDTH)]
    out = centres.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *totals).collect():  # a row per cluster
        if row["n"]:
            out[row["cluster"]] = [int(row[f"c{i}"]) // row["n"] for i in range(WIDTH)]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """The nearest of ``clusters`` centroids for each usable vector of ``vectors``, after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as floor(64 x).
    The first centroids are the vectors with the smallest SHA-256 of their id, or all
    where there are fewer. Vectors with another number of components, a NULL or a
    component that is no finite number are left out; repeated rows count as often as
    they occur, and a NULL id is kept. Returns ``vec_id``, ``cluster``, the squared
    ``distance``, its sum over the cluster and over all, and a digest of the centroid.
    """
    packed, planes, added = _packed(vectors)
    centres = _first_centres(packed, clusters)
    for _ in range(rounds if len(centres) else 0):
        centres = _moved(packed, planes, centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            best, distance = nearest(_words(batch, planes), centres)
            yield pa.record_batch([batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = materialize(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    digests = [(c, hashlib.sha256(",".join(str(v - added) for v in row.tolist()).encode()).hexdigest()) for c, row in enumerate(centres)]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.sum("distance").alias("inertia"))
    per_cluster = F.broadcast(spread.join(named, "cluster").crossJoin(whole))  # a row per cluster
    return assigned.join(per_cluster, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clusters of the whole embeddings table."""
    return cluster_vectors(T.read(spark, tables_dir, "embeddings"))

"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs over all training documents are quantised to
powers of two: a count of 2^j or more is stored as the levels 1 to j + 1, in a bit
filter that grows with the counts and is cut by gram hash into shards of bounded
size. Texts are held in blocks. Each block sends its distinct grams to their shards
once, with the counts that its training texts add. A shard sums them up, builds its
part of the filter and sends the levels back. A level is read by probing level 1, 2,
... until one is missing, and a pair's share of its first word is smoothed with the
second word's own probability.

Beside it stands the exact add-one word score, from the words' exact counts,
which the shards return with the levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T
from ledgerspark.llm.bitfilter import bits_for, hit, positions
from ledgerspark.operators.common import materialize

BITS_PER_ENTRY = 12
LEAST_SHARDS = 32  # and as many as blocks, so that a shard gets no more grams than a block has
BLOCK_TOKENS = 1_000_000
PAIR_WEIGHT = 0.1
END = xxhash.xxh64_intdigest(b"", 42) | 1


def token_hashes(raw: bytes) -> np.ndarray:
    """Odd 64-bit hashes of a text's words in lower case (A-Z only), and of its end."""
    digest, words = xxhash.xxh64_intdigest, raw.lower().split()
    out = np.fromiter((digest(w, 42) for w in words), np.uint64, len(words))
    return np.append(out | np.uint64(1), np.uint64(END))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Even hashes of each token with the one before it; a text's first token follows an end."""
    before = np.concatenate([[np.uint64(END)], tokens[:-1]])
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (tokens * np.uint64(0xC2B2AE3D27D4EB4F))
    return (mixed ^ (mixed >> np.uint64(29))) & ~np.uint64(1)


def level_hashes(grams: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    x = grams ^ (np.asarray(level).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(raw: bytes, length: int, dtype: type) -> np.ndarray:
    """The ``length`` values that ``squeezed`` packed."""
    return np.frombuffer(pa.decompress(raw, length * np.dtype(dtype).itemsize, codec="zstd"), dtype)


def text_blocks(docs: DataFrame) -> DataFrame:
    """Texts by the million tokens: ids, sizes, whether to learn from each, the distinct words and each token's place among them."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        rows, held, tokens = [], [], 0

        def flush() -> pa.RecordBatch:
            word, at = np.unique(np.concatenate(held), return_inverse=True)
            size = np.fromiter(map(len, held), np.int64, len(held))
            ids, learn, scored = zip(*rows)
            row = block, ids, learn, scored, size.tobytes(), word.tobytes(), squeezed(at.astype(np.uint32))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for b in batches:
            for *row, raw in zip(*(b.column(c).to_pylist() for c in ("doc_id", "learn", "scored")), T.utf8(b, "text")):
                rows.append(row)
                held.append(token_hashes(raw))
                tokens += len(held[-1])
                if tokens >= BLOCK_TOKENS:
                    yield flush()
                    block, rows, held, tokens = block + 1, [], [], 0
        if held:
            yield flush()

    names = ["block", "doc_ids", "learn", "scored", "sizes", "words", "at"]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary()]
    schema = "block long, doc_ids array<long>, learn array<boolean>, scored array<boolean>, sizes binary, words binary, at binary"
    return docs.select(F.col("doc_id").cast("long"), "text", "learn", "scored").mapInArrow(build, schema)


def block_grams(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct grams, words first, where each token and each pair stands among them, and the texts' sizes."""
    size, word = np.frombuffer(block["sizes"], np.int64), np.frombuffer(block["words"], np.uint64)
    token = unsqueezed(block["at"], size.sum(), np.uint32)
    pair, to = np.unique(pair_hashes(word[token]), return_inverse=True)
    return np.concatenate([word, pair]), token, to + len(word), size


def by_shard(grams: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that holds some of ``grams``, with their places in order."""
    shard = (level_hashes(grams, 0) >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    return ((s, order[cuts[s] : cuts[s + 1]]) for s in np.flatnonzero(np.diff(cuts)).tolist())


def levels_of(n: np.ndarray) -> np.ndarray:
    """How many levels a count is stored as."""
    return np.frexp(n.astype(float))[1]


def shard_filter(grams: np.ndarray, n: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of the filter that holds every level of ``grams``."""
    marks, level = np.zeros(bits, bool), levels_of(n)
    for k in range(1, level.max(initial=0) + 1):
        marks[positions(level_hashes(grams[level >= k], k), bits)] = True
    return np.packbits(marks, bitorder="little")


def read_levels(marks: np.ndarray, grams: np.ndarray, bits: int, top: int) -> np.ndarray:
    found, alive = np.zeros(len(grams), np.uint8), np.arange(len(grams))
    for k in range(1, top + 1):
        alive = alive[hit(marks, level_hashes(grams[alive], k), bits)]
        found[alive] = k
    return found


def score_marked(docs: DataFrame) -> DataFrame:
    """Score the rows of ``docs`` that are ``scored`` by a model of those that are marked ``learn``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (exact add-one log10
    probability) and ``score`` (the filter model's). NULL texts read as empty, and
    repeated rows are scored and learnt from each; without training texts every token
    is equally unlikely.
    """
    blocks = materialize(text_blocks(docs))
    shards = max(LEAST_SHARDS, blocks.count())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's distinct grams and their training counts in it, in one row for each shard."""
        for block in (row for b in batches for row in b.to_pylist()):
            grams, token, pair, size = block_grams(block)
            learn = np.repeat(np.array(block["learn"], bool), size)
            n = np.bincount(np.concatenate([token[learn], pair[learn]]), minlength=len(grams)).astype(np.uint32)
            rows = [(s, block["block"], grams[i].tobytes(), squeezed(n[i])) for s, i in by_shard(grams, shards)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["shard", "block", "grams", "n"])

    def answer(asked: pa.Table) -> pa.Table:
        """The levels of each block's grams, the exact counts of its words, and how many grams each level has."""
        parts = [np.frombuffer(raw, np.uint64) for raw in asked.column("grams").to_pylist()]
        counts = [unsqueezed(raw, len(p), np.uint32) for raw, p in zip(asked.column("n").to_pylist(), parts)]
        gram, at = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.zeros(len(gram), np.int64)
        np.add.at(total, at, np.concatenate(counts))
        level, is_word = levels_of(total), gram & np.uint64(1) == 1
        bits = bits_for(int(level.sum()), BITS_PER_ENTRY, 1 << 32)
        marks = shard_filter(gram, total, bits)
        found = read_levels(marks, gram, bits, int(level.max()))
        (shard,) = set(asked.column("shard").to_pylist())
        rows, start = [], 0
        for block, part in zip(asked.column("block").to_pylist(), parts):
            own = at[start : start + len(part)]
            start += len(part)
            rows.append((block, shard, squeezed(found[own]), squeezed(total[own[is_word[own]]]), None, None, None, None))
        for word, k in sorted(set(zip(is_word[total > 0].tolist(), level[total > 0].tolist()))):
            those = total[(is_word == word) & (level == k)]
            rows.append((None, shard, None, None, word, k, len(those), int(those.sum())))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), answer_types)], answer_names)

    answer_names = ["block", "shard", "levels", "n", "word", "level", "grams", "total"]
    answer_types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.bool_(), pa.int32(), pa.int64(), pa.int64()]
    asked = blocks.mapInArrow(ask, "shard int, block long, grams binary, n binary")
    answers = materialize(
        asked.groupBy("shard").applyInArrow(answer, "block long, shard int, levels binary, n binary, word boolean, level int, grams long, total long")
    )
    # A row for each level of words and of pairs. A level stands for the mean count of its grams.
    shape = answers.where("block IS NULL").groupBy("word", "level").agg(F.sum("grams").alias("grams"), F.sum("total").alias("n")).collect()
    total = sum(r["n"] for r in shape if r["word"])
    distinct = sum(r["grams"] for r in shape if r["word"])
    means = np.zeros((2, max([r["level"] for r in shape], default=0) + 2))
    for r in shape:
        means[int(r["word"]), r["level"]] = r["n"] / r["grams"]

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        (block,) = own.to_pylist()
        grams, token, pair, size = block_grams(block)
        level, n = np.zeros(len(grams), np.uint8), np.zeros(len(grams), np.int64)
        places = dict(by_shard(grams, shards))
        for shard, levels, exact in zip(*(answers.column(c).to_pylist() for c in ("shard", "levels", "n"))):
            at = places[shard]
            words = at[grams[at] & np.uint64(1) == 1]
            level[at] = unsqueezed(levels, len(at), np.uint8)
            n[words] = unsqueezed(exact, len(words), np.int64)
        seen = means[1][level[token]]
        before = np.roll(seen, 1)  # a block's last token is an end, which its first one follows
        alone = (seen + 1) / (total + distinct + 1)
        share = np.minimum(1, means[0][level[pair]] / np.maximum(before, 1))
        start = size.cumsum() - size
        columns = [
            pa.array(block["doc_ids"], pa.int64()), size, np.add.reduceat(n[token] > 0, start, dtype=np.int64), np.full(len(size), total, np.int64),
            np.add.reduceat(np.log10((n[token] + 1) / (total + distinct + 1)), start),
            np.add.reduceat(np.log10(PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * alone), start),
        ]
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names).filter(pa.array(block["scored"]))

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    back = answers.where("block IS NOT NULL").select("block", "shard", "levels", "n")
    return blocks.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(score, schema)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each row of ``docs`` by a model of all ``training`` texts, as ``score_marked`` does."""
    sides = [df.select("doc_id", "text", F.lit(learn).alias("learn"), F.lit(not learn).alias("scored")) for df, learn in ((docs, False), (training, True))]
    return score_marked(sides[0].unionByName(sides[1]))


def run_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of those outside the held-out seventh."""
    held_out = T.held_out("doc_id", 7, 2)
    docs = T.read(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"), F.lit(True).alias("scored"))
    return score_marked(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

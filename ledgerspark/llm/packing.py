"""Documents packed into training sequences of a fixed number of tokens.

Each task tokenises its documents and packs them as it goes: best fit first,
longest piece first, then a local search that moves documents between underfull
sequences, one for one or two for one, so that full ones get fuller and the
emptiest can be dissolved. Full sequences are done. The documents of underfull ones
are shuffled, which mixes the lengths of different files, and packed again in the
same way, so that documents fill gaps wherever in the input they stood.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T
from ledgerspark.operators.common import materialize

SEQUENCE_TOKENS = 2048
END = b"\0\0\0\0"  # id 0 closes every document
WINDOW_TOKENS = 4_000_000  # tokens that a task holds before it packs them
SHUFFLED_TOKENS = 1_000_000  # tokens for each task that packs shuffled documents
SHUFFLED_IDS = 1 << 62  # their sequences are numbered from here
FULL = 0.99
WORDS_KEPT = 400_000
# How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_THEN_VISIBLE, SPACE_THEN_BLANK = re.compile(r" (?=\S)"), re.compile(r" \s")


CONTROL = "<|endoftext|>"


class WordIds:
    """Ids of whole texts as little-endian 32-bit bytes, each distinct word encoded once.

    A byte-level vocabulary never joins characters across a space that a visible
    character follows, so a text's ids are those of its words, each with its
    space, in a row. The first words seen, common ones among them, are remembered.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        # The vocabulary's one control token follows its ranks.
        self.model = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={CONTROL: len(ranks)})
        self.known: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        return array("I", self.model.encode_ordinary(text)).tobytes()

    def after_space(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(self.known) < WORDS_KEPT:
            self.known[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of ``text``; the control token gets its own id, as the vocabulary's own encoder gives it."""
        if CONTROL in text:
            return array("I", self.model.encode(text, allowed_special={CONTROL})).tobytes()
        words = SPACE_THEN_VISIBLE.split(text) if SPACE_THEN_BLANK.search(text) else text.split(" ")
        get, new = self.known.get, self.after_space
        return self.plain(words[0]) + b"".join([get(w) or new(w) for w in words[1:]])


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-level vocabulary file: on each line a token in base64 and its id."""
    with open(path, "rb") as f:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def pieces(n: int, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be short."""
    first = n % size or size
    return [(0, min(first, n)), *((s, size) for s in range(first, n, size))]


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of piece indexes: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(size + 1)]
    free = 0  # bit r is set while some bin has r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = free >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                free &= ~(1 << r)
            bins[b].append(i)
        else:
            r, b = size, len(bins)
            bins.append([i])
        room[r - n].append(b)
        free |= 1 << (r - n)
    return bins


def dissolve(bins: list[list[int]], lengths: np.ndarray, size: int, patience: int = 40) -> list[list[int]]:
    """Empty underfull bins by local search, until no more could be saved.

    For the emptiest bin, each of its pieces is moved into another bin, or
    exchanged for one or two shorter pieces there, or two of its pieces for one,
    always by the exchange that fills the other bin most: the sum of squared
    fills rises. Ends at the least possible number of bins, or when ``patience``
    bins in a row could not be emptied.
    """
    n = lengths.tolist()
    fill = [sum(n[i] for i in b) for b in bins]
    least = -(-sum(fill) // size)
    order = sorted((b for b in range(len(bins)) if fill[b] < size), key=fill.__getitem__)
    left, failed = len(bins), 0
    for at, donor in enumerate(order):
        if left <= least or failed >= patience:
            break
        others = [b for b in order[at + 1 :] if fill[b] < size]
        # What each other bin could give back: nothing, one piece, or two.
        offers = [(b, o) for b in others for o in [(), *((i,) for i in bins[b]), *(combinations(bins[b], 2) if len(bins[b]) <= 8 else ())]]
        gives = np.array([sum(n[i] for i in o) for _, o in offers], np.int64)
        room = np.array([size - fill[b] for b, _ in offers], np.int64)
        owner = np.array([b for b, _ in offers], np.int64)
        touched = np.zeros(len(bins), bool)
        moved = True
        while bins[donor] and moved and len(offers):
            moved = False
            own = bins[donor]
            for take in [*((i,) for i in sorted(own, key=lambda i: -n[i])), *(combinations(own, 2) if len(own) <= 8 else ())]:
                gain = sum(n[i] for i in take) - gives
                fits = (gain > 0) & (gain <= room) & ~touched[owner]
                if fits.any():
                    k = int(np.where(fits, gain, 0).argmax())
                    b, back = offers[k]
                    bins[b] = [i for i in bins[b] if i not in back] + list(take)
                    bins[donor] = [i for i in own if i not in take] + list(back)
                    fill[b] += int(gain[k])
                    fill[donor] -= int(gain[k])
                    touched[b] = moved = True  # its other offers are out of date
                    break
        if bins[donor]:
            failed += 1
        else:
            left, failed = left - 1, 0
    return [b for b in bins if b]


NAMES = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def packed_rows(parts: Iterator[tuple], size: int, first_id: int, only_full: bool) -> Iterator[pa.RecordBatch]:
    """``parts`` (doc_id, piece, start, ids) packed by the window into sequences from ``first_id`` on.

    With ``only_full``, parts of underfull sequences get numbers of their own below zero.
    """
    sequence, loose = first_id, -1 - first_id

    def close(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        nonlocal sequence, loose
        lengths = np.array([len(p[3]) // 4 for p in held], np.int64)
        rows = []
        for b in dissolve(best_fit(lengths, size), lengths, size):
            full, fill = not only_full or sum(int(lengths[i]) for i in b) >= FULL * size, 0
            for i in b:
                doc, piece, start, ids = held[i]
                rows.append((doc, piece, start, int(lengths[i]), ids, sequence if full else loose, fill))
                fill += int(lengths[i])
                loose -= not full
            sequence += full
        for i in range(0, len(rows), 2000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 2000]), TYPES)], NAMES)

    held, tokens = [], 0
    for part in parts:
        held.append(part)
        tokens += len(part[3]) // 4
        if tokens > WINDOW_TOKENS:
            yield from close(held)
            held, tokens = [], 0
    if held:
        yield from close(held)


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the whole text of every row of ``docs`` into sequences.

    ``tokenizer_path`` is a byte-level vocabulary file of token ranks, read once
    by the session's driver. A document is its text's ids, then id 0; NULL and empty texts
    are that one id. Only documents longer than a sequence are cut. Returns one
    row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian 32-bit integers), ``sequence_id``
    and ``offset`` in the sequence.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(vocabulary.value)

        def parts() -> Iterator[tuple]:
            for batch in batches:
                for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                    ids = words.of(text.as_py() or "") + END
                    for k, (start, n) in enumerate(pieces(len(ids) // 4, sequence_tokens)):
                        yield doc.as_py(), k, start, ids[4 * start : 4 * (start + n)]

        yield from packed_rows(parts(), sequence_tokens, TaskContext.get().partitionId() << 33, only_full=True)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for b in batches for part in zip(*(b.column(c).to_pylist() for c in NAMES[:3] + ["ids"])))
        yield from packed_rows(parts, sequence_tokens, SHUFFLED_IDS + (TaskContext.get().partitionId() << 33), only_full=False)

    first = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA))
    loose = first.where("sequence_id < 0")
    tasks = 1 + (loose.agg(F.sum("length")).first()[0] or 0) // SHUFFLED_TOKENS
    return first.where("sequence_id >= 0").unionByName(loose.repartition(tasks, "sequence_id").mapInArrow(pack_again, SCHEMA))


def run_packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole documents table in sequences of 2,048 tokens; the ids as their checksum.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    packed = pack_documents(T.read(spark, tables_dir, "documents"), T.tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

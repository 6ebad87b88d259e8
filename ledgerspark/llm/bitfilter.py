"""Bit filters over 64-bit hashes, gathered in segments by many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SEGMENT = 1 << 16
HELD_HASHES = 2_000_000  # that a task gathers before it sends their offsets


def bits_for(entries: int, bits_per_entry: int, most_bits: int) -> int:
    """A power of two that gives each entry its bits, up to ``most_bits``."""
    bits = SEGMENT
    while bits < min(most_bits, bits_per_entry * entries):
        bits *= 2
    return bits


def positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two positions of each hash, as rows of a 2 x n array; at most 2^32 bits."""
    h = hashes.view(np.uint64)
    return np.stack([h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


def hit(marks: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether both positions of each hash are marked."""
    at = positions(hashes, bits)
    return (marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(0)


def gather(rows: DataFrame, hashes: Callable[[pd.DataFrame], np.ndarray], bits: int, twice: bool = False) -> np.ndarray:
    """Bytes of the filter that marks each position hit by ``hashes(rows)``, or hit ``twice``.

    Tasks send, for each segment of the filter, only the offsets that they hit;
    segments are merged apart from each other, and ``bits / 8`` bytes at most
    reach the session's driver.
    """

    def sent(hashed: list[np.ndarray]) -> pd.DataFrame:
        at, times = np.unique(positions(np.concatenate(hashed), bits), return_counts=True)
        cuts = np.flatnonzero(np.diff(at // SEGMENT, prepend=-1))
        return pd.DataFrame(
            [
                (int(p[0]) // SEGMENT, (p % SEGMENT).astype("<u2").tobytes(), (p[t > 1] % SEGMENT).astype("<u2").tobytes())
                for p, t in zip(np.split(at, cuts)[1:], np.split(times, cuts)[1:])
            ],
            columns=["segment", "once", "again"],
        )

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for b in batches:
            held.append(hashes(b))
            if sum(map(len, held)) > HELD_HASHES:
                yield sent(held)
                held = []
        if held:
            yield sent(held)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        seen, again = np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
        for once, more in zip(parts["once"], parts["again"]):
            at = np.frombuffer(once, "<u2")
            again[at] |= seen[at]
            seen[at] = True
            again[np.frombuffer(more, "<u2")] = True
        marked = np.packbits(again if twice else seen, bitorder="little").tobytes()
        return pd.DataFrame({"segment": parts["segment"][:1], "bits": [marked]})

    parts = rows.mapInPandas(hits, "segment int, once binary, again binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.groupBy("segment").applyInPandas(merge, "segment int, bits binary").collect():
        at = row["segment"] * (SEGMENT // 8)
        out[at : at + SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return out

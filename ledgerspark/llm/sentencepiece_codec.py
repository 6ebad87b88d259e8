"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct new words of a batch are joined to one text with a suffix array. A
binary search finds for every piece of the vocabulary the range of suffixes that
start with it, and so all edges from a position to the end of a piece there.
Edges are relaxed in order of their end. A byte-pair vocabulary has no path
costs: it keeps an edge only where merging would leave exactly that piece after
the one before it, and one edge into each position passes that test.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T

SPACE = "▁"
LONGEST = 16  # characters of the longest piece
UNKNOWN, START = -2, -1
NEVER = 1 << 30  # later than any merge
WORDS_KEPT = 500_000  # in a worker's memory
TEXTS_AT_ONCE = 1000


def merged(text: str, rank: dict[str, int]) -> list[str]:
    """Byte-pair merging of ``text`` until two symbols or fewer are left, or none can merge."""
    symbols = list(text)
    while len(symbols) > 2:
        best, at = min((rank.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        if best == 1 << 30:
            break
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols


class Pieces:
    """The vocabulary as arrays: characters, merge order, halves and mergeable pairs."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        names = {i: sp.id_to_piece(i) for i in ids}
        if max(map(len, names.values())) > LONGEST or any(SPACE in p.strip(SPACE) or SPACE in p[1:] and p.strip(SPACE) for p in names.values()):
            raise ValueError("pieces must be short and hold a space only at their start")
        self.spaces = {len(p): i for i, p in names.items() if not p.strip(SPACE)}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b""] * sp.get_piece_size()
        for i, p in names.items():
            self.text[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        ids = [i for i in ids if len(names[i]) == 1 or names[i].strip(SPACE)]
        pieces = sorted((names[i] for i in ids), key=lambda p: (len(p) > 1, -sp.get_score(sp.piece_to_id(p))))
        at = {p: k for k, p in enumerate(pieces)}
        rank = {p: k for p, k in at.items() if len(p) > 1}
        self.id = np.array([sp.piece_to_id(p) for p in pieces], np.int64)
        self.length = np.array([len(p) for p in pieces], np.int64)
        self.order = np.array([rank.get(p, -1) for p in pieces], np.int32)
        halves = [merged(p, rank) for p in pieces]
        self.reached = np.array([len(h) <= 2 for h in halves])
        self.halves = np.array([[at[h[0]], at[h[-1]]] if len(h) == 2 else [k, k] for k, h in enumerate(halves)], np.int32)
        pairs = sorted((at[p[:i]] * len(pieces) + at[p[i:]], k) for p, k in rank.items() for i in range(1, len(p)) if p[:i] in at and p[i:] in at)
        self.pair, self.pair_order = (np.array(x, t) for x, t in zip(zip(*pairs), (np.int64, np.int32)))
        letters = sorted({c for p in pieces for c in p})
        code = {c: k + 1 for k, c in enumerate(letters)}  # code 0: not in the vocabulary
        self.code = np.zeros(0x110000, np.uint16)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        # Marks that no piece holds after a letter always start a piece of their own there.
        joined = {b for p in pieces for a, b in zip(p, p[1:]) if a.isalpha()}
        self.apart = "".join(c for c in letters if c in ",.!?;:" and c not in joined)
        self.codes = np.zeros((len(pieces), LONGEST), np.int64)
        for k, p in enumerate(pieces):
            self.codes[k, : len(p)] = [code[c] for c in p]

    def follows(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging the two pieces' text would leave just these two.

        Undoes their merges from the last one on. If two symbols that once stood at
        the boundary could merge earlier than either's next own merge, they would have.
        """
        ok = np.ones(len(before), bool)
        live = np.flatnonzero((before >= 0) & (piece >= 0))
        x, y = before[live].astype(np.int32), piece[live].astype(np.int32)
        next_x = next_y = np.full(len(live), NEVER, np.int32)
        while len(live):
            key = x * np.int64(len(self.id)) + y
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            cross = np.where(self.pair[at] == key, self.pair_order[at], np.int32(NEVER + 1))
            crossed = (cross < next_x) & (cross <= next_y)
            ok[live[crossed]] = False
            order_x, order_y = self.order[x], self.order[y]
            left = order_x > order_y
            next_x, next_y = np.where(left, order_x, next_x), np.where(left, next_y, order_y)
            new_x, new_y = np.where(left, self.halves[x, 1], x), np.where(left, y, self.halves[y, 0])
            go = ~crossed & ((order_x >= 0) | (order_y >= 0))
            live, x, y, next_x, next_y = live[go], new_x[go], new_y[go], next_x[go], next_y[go]
        return ok

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, piece) of every occurrence of every piece in the coded text.

        Characters are numbered anew among those present, so that as many as
        possible fit one 64-bit key; keys are ranked and paired until suffixes are
        in order by as many characters as the longest piece has.
        """
        n = len(codes)
        present = np.flatnonzero(np.bincount(codes))
        number = np.zeros(int(self.codes.max()) + 1, np.uint64)
        number[present] = np.arange(len(present))
        bits = int(len(present) + 1).bit_length()
        per_key = min(64 // bits, LONGEST)
        shifts = [np.uint64(bits * (per_key - 1 - i)) for i in range(per_key)]
        padded = np.concatenate([number[codes], np.zeros(3 * LONGEST, np.uint64)])
        key = padded[: n + 2 * LONGEST] << shifts[0]
        for i in range(1, per_key):
            key |= padded[i : i + n + 2 * LONGEST] << shifts[i]
        both, sorted_by = key, per_key
        while sorted_by < LONGEST:
            place = np.concatenate([np.unique(both, return_inverse=True)[1], np.zeros(sorted_by, np.int64)])
            both = (place[:-sorted_by].astype(np.uint64) << np.uint64(32)) | place[sorted_by:].astype(np.uint64)
            sorted_by *= 2
        suffixes = np.argsort(both[:n])
        keys = [key[suffixes + k] for k in range(0, LONGEST, per_key)]
        here = np.flatnonzero(self.reached & ((number[self.codes] > 0) | (self.codes == 0)).all(1))
        pieces, found = self.codes[here], []
        for after in (False, True):  # pad with the least, then with more than the greatest character
            pad = np.uint64((1 << bits) - 1 if after else 0)
            filled = np.pad(np.where(pieces == 0, pad, number[pieces]), ((0, 0), (0, per_key)), constant_values=pad)
            target = [sum(filled[:, k + i] << shifts[i] for i in range(per_key)) for k in range(0, LONGEST, per_key)]
            low, high = np.zeros(len(here), np.int64), np.full(len(here), n)
            while (low < high).any():
                middle = np.minimum((low + high) // 2, n - 1)
                less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
                for k, t in zip(keys, target):
                    at = k[middle]
                    less |= same & (at < t)
                    same &= at == t
                less = (less | (same & after)) & (low < high)
                low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(high, np.maximum(middle, low)))
            found.append(low)
        times = found[1] - found[0]
        which = np.repeat(np.arange(len(here)), times)
        rest = np.arange(len(which)) - np.repeat(times.cumsum() - times, times)
        return suffixes[found[0][which] + rest], here[which]

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids, as 32-bit bytes, of words that hold no space but follow one."""
        text = np.frombuffer("".join(SPACE + w + "\0" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        size = np.array([len(w) + 1 for w in words])
        end = (size + 1).cumsum() - 1
        start = end - size
        codes = self.code[text].astype(np.int64)
        codes[end] = 0
        position, piece = self.edges(codes)
        strange = np.setdiff1d(np.flatnonzero(codes == 0), end)
        position, piece = np.concatenate([position, strange]), np.concatenate([piece, np.full(len(strange), UNKNOWN)])
        length = np.where(piece < 0, 1, self.length[piece])
        reach = position + length
        depth = reach - np.repeat(start, size + 1)[reach]
        order = np.argsort(depth.astype(np.uint16 if size.max() < 1 << 16 else np.int64), kind="stable")
        last = np.full(len(text) + 1, START)
        for edge in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            good = edge[self.follows(last[position[edge]], piece[edge])]
            last[reach[good]] = piece[good]
        # `last` of a word's start belongs to no edge, so it is still START there.
        used, now, first = np.zeros(len(text) + 1, bool), end, start
        while len(now):
            used[now] = True
            p = last[now]
            now = now - np.where(p < 0, 1, self.length[p])
            now, first = now[now > first], first[now > first]
        ends = np.flatnonzero(used)
        tokens = last[ends]
        ids = np.where(tokens < 0, UNKNOWN, self.id[tokens]).astype("<i4")
        cuts = np.searchsorted(ends, end, side="right").tolist()
        out = [ids[a:b].tobytes() for a, b in zip([0, *cuts], cuts)]
        for w in np.unique(np.searchsorted(end, strange)).tolist():  # characters outside the vocabulary become their bytes
            a = cuts[w - 1] if w else 0
            whole: list[int] = []
            for i, e in zip(ids[a : cuts[w]].tolist(), ends[a : cuts[w]].tolist()):
                whole += [i] if i != UNKNOWN else [self.bytes[b] for b in chr(text[e - 1]).encode("utf-8", "surrogatepass")]
            out[w] = np.array(whole, "<i4").tobytes()
        return out


_seen: dict[str, dict[str, bytes]] = {}


def words_seen(model_path: str) -> dict[str, bytes]:
    """This worker's known words of one model, kept for its next tasks; another model's are let go."""
    if model_path not in _seen:
        _seen.clear()
        _seen[model_path] = {}
    return _seen[model_path]


class Codec:
    """Encodes and decodes whole texts, remembering the first words it has seen."""

    def __init__(self, pieces: Pieces, known: dict[str, bytes] | None = None):
        self.pieces, self.known = pieces, {} if known is None else known
        self.alone = np.array([pieces.spaces[1]], "<i4").tobytes()
        self.marks = {m: pieces.encode(["a" + m])[0][-4:] for m in pieces.apart}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        known = self.known
        new = set().union(*split).difference(known, [""])
        marked = [w for w in new if w[-1] in self.marks and w[-2:-1].isalpha()]
        plain = list(new.difference(marked).union(b for w in marked if (b := w[:-1]) not in known))
        known.update(zip(plain, self.pieces.encode(plain) if plain else []))
        known.update((w, known[w[:-1]] + self.marks[w[-1]]) for w in marked)
        get = known.__getitem__
        out = [b"".join(map(get, words)) if "" not in words else self._with_runs(words, known) for words in split]
        if len(known) > WORDS_KEPT:
            for w in [*plain, *marked]:
                del known[w]
        return out

    def _with_runs(self, words: list[str], codes: dict[str, bytes]) -> bytes:
        """Runs of spaces merge last, so they take what no word has taken, longest pieces first."""
        out, run = [], 0
        for w in [*words, None]:
            ids = codes[w] if w else b""
            if w == "" or ids[:4] == self.alone:
                run += 1
                ids = ids[4:]
            if run and (ids or w is None):
                longest = max(self.pieces.spaces)
                sizes = [longest] * (run // longest) + [run % longest] * (run % longest > 0)
                out.append(np.array([self.pieces.spaces[s] for s in sizes], "<i4").tobytes())
                run = 0
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        raw = b"".join(map(self.pieces.text.__getitem__, ids))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; NULL and empty texts have no ids.

    ``model_path`` is a byte-pair SentencePiece model, read once by the session's driver.
    """
    with open(model_path, "rb") as f:
        pieces = Pieces(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(pieces, words_seen(model_path))
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                b = batch.slice(i, TEXTS_AT_ONCE)
                codes = codec.encode([t or "" for t in b.column("text").to_pylist()])
                ends = np.cumsum([0, *(len(c) // 4 for c in codes)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(coded: DataFrame, model_path: str) -> DataFrame:
    """``coded`` (doc_id, ids) with the ``text`` of its ids; NULL ids read as none."""
    with open(model_path, "rb") as f:
        pieces = Pieces(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(pieces)
        for b in batches:
            for i in range(0, b.num_rows, TEXTS_AT_ONCE):
                part = b.slice(i, TEXTS_AT_ONCE)
                ids = part.column("ids")
                flat, size = ids.flatten().to_numpy().tolist(), pc.fill_null(pc.list_value_length(ids), 0).to_numpy(False)
                ends = size.cumsum().tolist()
                texts = [codec.decode(flat[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return coded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def run_piece_codes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids, and the text read back from them.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    path = T.tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return decode_ids(encode_texts(T.read(spark, tables_dir, "documents"), path), path)

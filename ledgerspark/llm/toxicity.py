"""Toxicity scores of texts whose disguised words are restored first.

A disguise ("1d10t", "i d i o t", "idioooot") is read as a noisy channel: each
run of equal characters may stand for itself, for the letter it looks like, for
fewer repeats or for nothing, and between spaced letters a word may end. Viterbi
decoding picks the likeliest path through that lattice under a character trigram
model learned from training texts. The
restored words are then matched against words and word beginnings that mark the
toxic texts among the training labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T

THRESHOLD = 0.5
# Letters that a character is written for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SEPARATORS = "-_.*~'"
PUNCTUATION = ".,;:!?\"'()[]{}<>#%&*$|-_…«»“”„"
OPENING = PUNCTUATION.replace("$", "")  # a leading $ may be a letter
CLOSING = "".join(c for c in PUNCTUATION if c not in "$|(")  # and so may these at the end
LONGEST = 24  # characters that may be one disguised word, long runs counted as three; longer ones are several
SHORT = 40
REMEMBERED = 200_000  # results kept for words seen again; then they are worked out anew
ALIKE = 0.8  # share of common runs from which texts are copies
SPACED = re.compile(r"(?<!\S)[\w@$!|+€](?:[\s.\-_*/]{1,2}[\w@$!|+€]){2,}(?![^\s.,;:!?])")
# Cyrillic letters that look like Latin ones, used inside Latin words.
CYRILLIC = str.maketrans("аеорсухіј", "aeopcyxij")
ANY_CYRILLIC = re.compile("[аеорсухіј]")
MIXED = re.compile(r"(?<![^\W\d_])[^\W\d_]*?(?:[a-z][аеорсухіј]|[аеорсухіј][a-z])[^\W\d_]*")
# Words with a letter and, anywhere, a look-alike, a separator or a repeated character; bare numbers are none.
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+(€.\-_*~']|.*(.)\1)", re.S)
LONG_RUN = re.compile(r"(.)\1{3,}", re.S)
# Costs, as log probabilities, of writing a letter by its look-alike, repeating or inserting a character.
SWAP, REPEAT, INSERT = math.log(0.3), math.log(0.2), math.log(0.05)


def words_of(text: str) -> set[str]:
    """Distinct words in lower case without the punctuation around them."""
    return {w.rstrip(PUNCTUATION).lstrip(OPENING) for w in set(text.lower().split())}


# Look-alikes as one letter each (i and l share theirs), and no separators.
OUTLINE = str.maketrans({c: "i" if "i" in letters else letters for c, letters in LOOKALIKES.items()} | {"l": "i"} | dict.fromkeys(SEPARATORS))
RUN = re.compile(r"([^\n])\1+")


def outline(token: str) -> str:
    """What a token, or each line's, shares with everything that it may be a disguise of."""
    return RUN.sub(r"\1", token.translate(OUTLINE))


@dataclass
class CharacterModel:
    """Smoothed trigram log probabilities of letters in words."""

    pairs: Counter = field(default_factory=Counter)
    triples: Counter = field(default_factory=Counter)
    letters: int = 60
    known: dict[str, float] = field(default_factory=dict)

    def learn(self, word: str, times: int = 1) -> None:
        self.known.clear()
        w = f"  {word} "
        for i in range(2, len(w)):
            self.pairs[w[i - 2 : i]] += times
            self.triples[w[i - 2 : i + 1]] += times

    def log(self, before: str, letter: str) -> float:
        found = self.known.get(before + letter)
        if found is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            found = math.log((self.triples[before + letter] + 0.1) / (self.pairs[before] + 0.1 * self.letters))
            self.known[before + letter] = found
        return found


@lru_cache(10_000)
def _readings(run: str) -> list[tuple[str, float]]:
    """What a run of one repeated character may stand for, with the cost of writing it so."""
    c, n = run[0], len(run)
    out = [(x, SWAP + (n > 1) * REPEAT) for x in LOOKALIKES.get(c, "")]
    if c in SEPARATORS:
        out.append(("", n * INSERT))
    if c.isalpha():
        out += [(c, REPEAT if n > 1 else 0.0)] + [(c * 2, REPEAT if n > 2 else 0.0)] * (n > 1)
    return out or [(c, 0.0)]


def restore(token: str, model: CharacterModel, spaced: bool = False) -> str:
    """The likeliest word behind ``token``: Viterbi over its last two letters.

    When the token's letters stood ``spaced``, a word may end after each of them.
    """
    best: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    for run in re.finditer(r"(.)\1*", token, re.S):
        following: dict[str, tuple[float, tuple]] = {}
        for state, (score, path) in best.items():
            for text, cost in _readings(run.group()):
                s, p = state, score + cost
                for letter in text:
                    p += model.log(s, letter)
                    s = s[1] + letter
                if s not in following or p > following[s][0]:
                    following[s] = (p, (path, text))
        if spaced:
            ends = [(p + model.log(s, " "), path) for s, (p, path) in following.items() if s != "  "]
            if ends:
                p, path = max(ends, key=lambda e: e[0])
                following["  "] = (p, (path, " "))
        best = following
    _, path = max(((p + (model.log(s, " ") if s != "  " else 0.0), path) for s, (p, path) in best.items()), key=lambda e: e[0])
    parts = []
    while path:
        path, text = path
        parts.append(text)
    return "".join(reversed(parts)).strip()


@dataclass
class ToxicityModel:
    characters: CharacterModel = field(default_factory=CharacterModel)
    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 0.0
    intercept: float = -4.0
    restored: dict[str, str] = field(default_factory=dict)
    token_signs: dict[str, dict[str, float]] = field(default_factory=dict)
    beginnings: set[str] = field(default_factory=set)
    shared: int = 0

    def signs(self, text: str) -> float:
        """Summed weight of the three strongest signs among the plain and restored words."""
        low = text.lower()
        if ANY_CYRILLIC.search(low):
            low = MIXED.sub(lambda m: m.group().translate(CYRILLIC), low)
        found: dict[str, float] = {}
        for token in self.suspects([*set(low.split())]):
            signs = self.token_signs.get(token)
            if signs is None:
                signs = self.signs_of(token)
            if signs:
                found.update(signs)
        for s in {m.group().translate(BLANKS) for m in SPACED.finditer(low)}:
            one = {self.restored_word(part) for part in (s, s[1:], s[:-1])} if len(s) <= LONGEST else set()
            for word in one | set(restore(s, self.characters, spaced=True).split()):
                found[word] = self.weight(word)
        return sum(sorted(found.values())[-3:])

    def signs_of(self, token: str) -> dict[str, float]:
        """The signs among a token's word and what may be disguised in it, with their weights."""
        word, end = token.rstrip(PUNCTUATION).lstrip(OPENING), token.rstrip(CLOSING).lstrip(OPENING)
        found = {word: self.weight(word)}
        for t in {word, end}:
            if not found.get(t) and DISGUISED.search(t):
                short = LONG_RUN.sub(r"\1\1\1", t)
                if len(short) >= 3:
                    found.update((w, self.weight(w)) for w in self.restored_words(short))
        signs = {w: weight for w, weight in found.items() if weight}
        if len(token) <= 4 * LONGEST:
            if len(self.token_signs) > REMEMBERED:
                self.token_signs.clear()
            self.token_signs[token] = signs or NO_SIGNS
        return signs

    def suspects(self, tokens: list[str]) -> list[str]:
        """All tokens but those whose every reading is a word without weight, so that they need no decoding.

        All readings of a token have its outline, and so do the signs among them. Tokens
        that may be several words, or begin with punctuation, are kept unseen.
        """
        if not self.weights:
            return []
        if not self.beginnings:
            outlines = {outline(sign.rstrip("-")) for sign in self.weights}
            self.shared = min(3, *map(len, outlines))
            self.beginnings.update(o[: self.shared] for o in outlines)
        n, known = self.shared, self.beginnings
        shapes = outline("\n".join(tokens)).split("\n")
        return [t for t, shape in zip(tokens, shapes) if shape[:n] in known or len(t) > LONGEST or not t[0].isalnum()]

    def weight(self, word: str) -> float:
        get = self.weights.get
        return max(get(word, 0.0), get(word[:5] + "-", 0.0), get(word[:4] + "-", 0.0))

    def restored_words(self, token: str) -> list[str]:
        """The word behind ``token``, or the words where it is too long for one."""
        if len(token) <= LONGEST:
            return [self.restored_word(token)]
        parts = [p for p in re.split(r"[\W_]+", token) if len(p) >= 3]
        whole = [self.restored_word(p) for p in parts if len(p) <= LONGEST]
        return whole + [w for p in parts if len(p) > LONGEST for w in restore(p, self.characters, spaced=True).split()]

    def restored_word(self, token: str) -> str:
        if len(self.restored) > REMEMBERED:
            self.restored.clear()
        if token not in self.restored:
            self.restored[token] = restore(token, self.characters)
        return self.restored[token]

    def score(self, text: str | None) -> float:
        x = self.slope * self.signs(text or "") + self.intercept
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


NO_SIGNS: dict[str, float] = {}
BLANKS = str.maketrans("", "", " \t\n\r\f\v.-_*/")


def text_runs(text: str) -> np.ndarray:
    """Hashes of the whole text's distinct runs of five words.

    In texts under ``SHORT`` words one other word says something else, so their one run is the text.
    """
    words = text.lower().split()
    runs = {" ".join(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= SHORT else {" ".join(words)}
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs)))


def copy_marks(text: str) -> set[int]:
    """Four min-hashes over the text's runs, of which near copies share some."""
    return min_hashes(text_runs(text))


def min_hashes(runs: np.ndarray) -> set[int]:
    return {int((runs * np.uint64(factor)).min()) for factor in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)}


def without_copies(texts: list[tuple[str, int]]) -> Iterator[tuple[str, int]]:
    """The texts that share less than ``ALIKE`` of their runs with every earlier one of their label."""
    earlier: defaultdict[tuple[int, int], list[np.ndarray]] = defaultdict(list)
    for text, label in texts:
        runs = text_runs(text)
        marks = [(label, m) for m in min_hashes(runs)]

        def alike(other: np.ndarray) -> bool:
            if min(len(runs), len(other)) < ALIKE * max(len(runs), len(other)):
                return False
            both = len(np.intersect1d(runs, other, assume_unique=True))
            return both >= ALIKE * (len(runs) + len(other) - both)

        copied = any(alike(other) for m in marks for other in earlier[m])
        for m in marks:
            earlier[m].append(runs)
        if not copied:
            yield text, label


def fit_words(texts: list[tuple[str, int]], least: float = 20.0) -> ToxicityModel:
    """Learn the character model, the signs and the scale of scores from labelled texts.

    A word, or the first 4 or 5 letters of longer ones, is a sign when its texts
    are toxic far beyond chance (a likelihood ratio over ``least``). Without both
    kinds of labels every text gets the same low score.
    """
    model, n, seen = ToxicityModel(), Counter(), (Counter(), Counter())
    for text, label in without_copies(texts):  # copies of one text are one witness
        n[label] += 1
        words = words_of(text)
        seen[label].update(words | {w[:k] + "-" for w in words for k in (4, 5) if len(w) > k})
    for word, times in (seen[0] + seen[1]).items():
        if word.isalpha() and times > 1:
            model.characters.learn(word, times)
    if not n[0] or not n[1]:
        return model
    share = n[1] / (n[0] + n[1])
    for sign, t in seen[1].items():
        f = seen[0][sign]
        ratio = 2 * (t * math.log(t / ((t + f) * share)) + (f * math.log(f / ((t + f) * (1 - share))) if f else 0))
        weight = math.log((t + 0.5) / (n[1] + 1)) - math.log((f + 0.5) / (n[0] + 1))
        if ratio > least and weight > math.log(8):
            model.weights[sign] = weight
    x = np.array([model.signs(text) for text, _ in texts])
    y = np.array([label for _, label in texts], float)
    beta, design = np.zeros(2), np.stack([x, np.ones(len(x))])
    for _ in range(25):  # Newton steps of a ridge-penalised logistic fit
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        hessian = (design * p * (1 - p)) @ design.T + 0.1 * np.eye(2)
        beta += np.linalg.solve(hessian, design @ (y - p) - 0.1 * beta)
    model.slope, model.intercept = float(beta[0]), float(beta[1])
    model.restored.clear()
    model.token_signs.clear()
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4_000) -> ToxicityModel:
    """Learn from at most ``rows_per_class`` labelled training documents of each class.

    Their texts are read one part at a time by the session's driver.
    """
    sample = T.labelled_sample(docs, labels, "toxic", rows_per_class)
    return fit_words(sorted((r["text"] or "", r["label"]) for r in sample.select("text", "label").toLocalIterator()))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text, from 0 to 1; NULL scores as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return score.asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 when the score reaches 0.5).

    Columns of ``docs`` with these names are replaced.
    """
    scored = docs.withColumn("score", toxicity_score(model, F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the ``held_out`` fifth was never learned from."""
    docs = T.read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, T.read(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", T.held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")

"""Quality classifier: an additive model of text statistics with pairwise interactions.

Every feature has a lookup table over its quantile bins, and the strongest
pairs of features have a two-dimensional one. The tables are learned by cyclic
gradient boosting: each step fits a tree of at most four leaves to one
feature's (or pair's) binned gradients and adds it to that table. A score is
the logistic of the sum of one cell from each table, so scoring a batch is one
binning and one table lookup per feature.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T

FEATURES = (
    "log_words", "word_length", "distinct_words", "top_word", "adjacent_repeats", "upper", "digits",
    "symbols", "exclamations", "sentence_marks", "non_ascii", "log_line_words", "repeated_lines", "byte_entropy",
)
SYMBOLS = np.frombuffer(b"#*$%&|<>=^~_{}[]\\/@+", np.uint8)
THRESHOLD = 0.3


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; NULL and empty texts give zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    raw = text.encode("utf-8", "surrogatepass")
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = len(raw)
    share = seen[seen > 0] / size
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        math.log1p(n),
        min(40.0, sum(map(len, words)) / n),
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        seen[65:91].sum() / size,
        seen[48:58].sum() / size,
        seen[SYMBOLS].sum() / size,
        seen[33] / size,
        (seen[44] + seen[46]) / n,
        seen[128:].sum() / size,
        math.log1p(n / len(lines)),
        1 - len(set(lines)) / len(lines),
        float(-(share * np.log2(share)).sum()),
    ]


def _leaves(grad: np.ndarray, hess: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Step of a shallow tree over ordered bins: each bin gets its leaf's Newton step."""
    g, h = grad.sum(), hess.sum()
    if depth and len(grad) > 1:
        left_g, left_h = grad.cumsum()[:-1], hess.cumsum()[:-1]
        gain = left_g**2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g**2 / (h + ridge) + 1e-9:
            sides = (slice(None, cut), slice(cut, None))
            return np.concatenate([_leaves(grad[s], hess[s], depth - 1, ridge) for s in sides])
    return np.full(len(grad), g / (h + ridge))


def _quadrants(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and step of the best four-leaf tree that cuts both features of a pair once."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (grad, hess))
    parts = []
    for x in (g, h):
        low, top, all_ = x[1:-1, 1:-1], x[1:-1, -1:], x[-1, -1]
        side = x[-1:, 1:-1]
        parts.append(np.stack([low, top - low, side - low, all_ - top - side + low]))
    steps = parts[0] / (parts[1] + ridge)
    gain = (parts[0] * steps).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty(grad.shape)
    for k, (a, b) in enumerate(((slice(None, i + 1), slice(None, j + 1)), (slice(None, i + 1), slice(j + 1, None)),
                                (slice(i + 1, None), slice(None, j + 1)), (slice(i + 1, None), slice(j + 1, None)))):
        out[a, b] = steps[k, i, j]
    return float(gain[i, j] - g[-1, -1] ** 2 / (h[-1, -1] + ridge)), out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; small enough to travel with each task."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        total = np.full(len(x), self.intercept)
        bins = self.bins(x)
        for b, table in zip(bins, self.tables):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(
    x: np.ndarray, y: np.ndarray, rounds: int = 60, pair_rounds: int = 20, n_pairs: int = 6,
    n_bins: int = 24, rate: float = 0.2, ridge: float = 5.0,
) -> AdditiveModel:
    """Learn the lookup tables by cyclic boosting, then those of the strongest pairs.

    With labels of one class only (or none) the model is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(math.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return model
    model.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins + 1)[1:-1])) for f in range(x.shape[1])]
    bins, size = model.bins(x), [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(s) for s in size]
    total = np.full(len(y), model.intercept)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, b in enumerate(bins):
            g, h = gradients()
            step = rate * _leaves(np.bincount(b, g, size[f]), np.bincount(b, h, size[f]), 2, ridge)
            model.tables[f] += step
            total += step[b]

    def on_pair(i: int, j: int) -> tuple[float, np.ndarray]:
        g, h = gradients()
        cell, shape = bins[i] * size[j] + bins[j], (size[i], size[j])
        return _quadrants(*(np.bincount(cell, v, size[i] * size[j]).reshape(shape) for v in (g, h)), ridge)

    wide = [f for f in range(len(size)) if size[f] > 1]
    gains = {pair: on_pair(*pair)[0] for pair in combinations(wide, 2)}
    model.pairs = {p: np.zeros((size[p[0]], size[p[1]])) for p in sorted(gains, key=gains.get)[-n_pairs:]}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            step = rate * on_pair(i, j)[1]
            table += step
            total += step[bins[i], bins[j]]
    return model


def _features_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 10_000) -> AdditiveModel:
    """Learn from at most ``rows_per_class`` labelled training documents of each class.

    Features are computed where the texts lie; the session's driver receives
    only the feature values of that bounded sample.
    """
    schema = "doc_id long, label int, " + ", ".join(f"{f} double" for f in FEATURES)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = pd.DataFrame(_features_of(b["text"]), columns=list(FEATURES))
            out.insert(0, "label", b["label"].to_numpy())
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            yield out

    sample = T.labelled_sample(docs, labels, "quality", rows_per_class).select("doc_id", "label", "text")
    rows = sorted(tuple(r) for r in sample.mapInPandas(measure, schema).collect())
    data = np.array(rows, float).reshape(len(rows), 2 + len(FEATURES))
    return fit_additive(data[:, 2:], data[:, 1])


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Score of each whole text, from 0 to 1; NULL scores as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(_features_of(texts)))

    # Not deterministic for the optimizer only: a filter on the score must not evaluate it again.
    return score.asNondeterministic()(text)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 when the score reaches 0.3).

    Columns of ``docs`` with these names are replaced; an empty table stays
    empty, and repeated rows are scored alike.
    """
    scored = docs.withColumn("score", quality_score(model, F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged."""
    score = "_quality_score"
    scored = docs.withColumn(score, quality_score(fit_quality(docs, labels), F.col("text")))
    return scored.where(F.col(score) >= THRESHOLD).drop(score)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the ``held_out`` fifth was never learned from."""
    docs = T.read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, T.read(spark, tables_dir, "labels"))
    return score_quality(docs, model).select("doc_id", T.held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")

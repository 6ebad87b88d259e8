"""Source mixing, source divergence and vector clustering against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerspark.llm import clustering, divergence, mixing

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def made_up_rows(n: int = 400) -> list[tuple]:
    """Short texts of several sources, one with a third of the rows, and odd ones."""
    rng = random.Random(7)
    words = ["the", "The", "sea", "sea,", "well-known", "x1y", "élan", "ÉLAN", "a-a", "#", "12", "ünique"]
    rows = []
    for i in range(n):
        source = "hot" if i % 3 == 0 else rng.choice(["a", "b", "é", "z", None])
        extra = [f"rare{rng.randrange(60)}"] * rng.randrange(2)
        rows.append((i, " ".join(rng.choices(words, k=rng.randrange(1, 60)) + extra), rng.choice(["en", "de", None]), source, "mine"))
    odd = [(5, None, "en", "only null", "x"), (None, "the sea", None, None, None), (9, "", "xx", "empty", "x"), (10, "12 \t\n ##", "xx", "signs", "x")]
    return rows + odd + [rows[0]] * 3 + [(900, "one\x1ctwo three \x0b" * 2000, "en", "long", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def word_count(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets_of(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s for s in rest if share[s] > 3 * sizes[s]}
        if not over:
            return share | {s: 3 * sizes[s] for s in full}
        full |= over


def test_mix_meets_the_targets(docs, no_docs):
    rows = mixing.mixing_plan(docs).collect()
    made = made_up_rows()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((d[0], word_count(d[1])) for d in made)
    sizes, longest, taken = Counter(), Counter(), Counter()
    for _, text, _, source, _ in made:
        sizes[source] += word_count(text)
        longest[source] = max(longest[source], word_count(text))
    want = targets_of(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and math.isclose(r["target"], want[r["source"]], rel_tol=1e-9)
        assert len(r["finish"]) <= 3 and r["finish"] == sorted(r["finish"])
        taken[r["source"]] += r["size"] * len(r["finish"])
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in sizes)
    assert 0 <= sum(sizes.values()) - sum(taken.values()) <= max(longest.values())
    assert mixing.mixing_plan(no_docs).count() == 0


def test_mix_does_not_depend_on_partitions(docs):
    def taken(df):
        return Counter((r["doc_id"], r["source"], r["size"], len(r["finish"])) for r in mixing.mixing_plan(df).collect())

    assert taken(docs.coalesce(1)) == taken(docs.repartition(7, "text"))


def test_mixed_documents_come_in_turn(docs, no_docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    plan = mixing.mixing_plan(docs).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter({r["doc_id"]: 0 for r in plan}) + Counter(r["doc_id"] for r in plan for _ in r["finish"])
    half = Counter(r["source"] for r in rows[: len(rows) // 2] if r["source"] in ("a", "b", "z"))
    whole = Counter(r["source"] for r in rows if r["source"] in ("a", "b", "z"))
    assert all(0.3 < half[s] / whole[s] < 0.7 for s in whole)
    assert mixing.mix_documents(no_docs).count() == 0


def divergence_of(rows: list[tuple], most: int) -> set:
    counts, held, groups = defaultdict(Counter), defaultdict(set), set()
    for at, (_, text, lang, source, _) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered):
            counts[lang, source][term] += 1
            held[lang, term].add(at)
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (la, t), d in held.items() if la == lang and len(d) >= 3]
        sources = sorted(s for la, s in groups if la == lang)

        def shares(count):
            whole = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (whole + len(kept)) for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum((of[s][t] - of[o][t]) ** 2 // of[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (of[s][t] - usual[t]) ** 2 // usual[t]) for t in kept if counts[lang, s][t] and of[s][t] > usual[t]]
            for part, values, last in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:last]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("most", [200, 3])
def test_divergence_against_brute_force(docs, no_docs, most):
    rows = [tuple(r) for r in divergence.source_divergence(docs, most).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == divergence_of(made_up_rows(), most)
    assert divergence.source_divergence(no_docs).count() == 0


def test_divergence_in_small_slices(docs, monkeypatch):
    monkeypatch.setattr(divergence, "BATCH_BYTES", 500)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == divergence_of(made_up_rows(), 200)


VECTORS = "vec_id long, embedding array<float>, cluster string"


def made_up_vectors(n: int = 300) -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=64) / 8 + i % 5 / 4).astype(np.float32).tolist(), "mine") for i in range(n)]
    bad = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [float("nan")] + [0.5] * 63, [float("-inf")] + [0.5] * 63]
    return rows + [(1000 + i, v, None) for i, v in enumerate(bad)] + [rows[3]] * 40 + [(2000, [0.0] * 64, ""), (2001, [-0.0] * 64, "")]


def clusters_of(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in kept[:k]]

    def best(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[best(v)[1]].append(v)
        centres = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if groups[i] else old for i, old in enumerate(centres)]
    found = [(i, *best(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, c, d, inertia[c], sum(inertia.values()), sha[c]) for i, c, d in found]


@pytest.mark.parametrize("k, rounds", [(16, 3), (400, 1)])
def test_clusters_against_brute_force(spark, k, rounds):
    rows = made_up_vectors()
    got = clustering.cluster_vectors(spark.createDataFrame(rows, VECTORS), k, rounds)
    assert sorted(map(tuple, got.collect())) == sorted(clusters_of(rows, k, rounds))


def test_clusters_of_few_or_wide_vectors(spark):
    assert clustering.cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    only_bad = spark.createDataFrame([(1, [1.0], "x"), (2, None, None)], VECTORS)
    assert clustering.cluster_vectors(only_bad).count() == 0
    wide = [(1, [30000.0] * 64, ""), (2, [-30000.0] * 64, "")]
    assert sorted(map(tuple, clustering.cluster_vectors(spark.createDataFrame(wide, VECTORS)).collect())) == sorted(clusters_of(wide, 16, 3))
    with pytest.raises(ValueError, match="too far apart"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1e30] + [0.0] * 63, "")], VECTORS))


def test_bit_planes_give_exact_dot_products():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1 << 9, (50, 64))
    words = clustering.pack(values, 9)
    assert (clustering.unpack(words) == values).all()
    assert (clustering.dots(words, words[7]) == values @ values[7]).all()

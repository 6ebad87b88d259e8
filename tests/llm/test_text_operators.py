"""The text operators against brute force, exact round trips and odd rows.

All texts, labels and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import chat, components, exact_dedup, lm, packing, pii, quality, quality_rules, sentencepiece_codec, simhash, tables, toxicity

BLANK = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score string"
PROSE = "the cat sat on the mat and it was a fine day for all of them by the sea in the old town"
ROWS = [
    (1, PROSE), (2, PROSE.replace(" ", "\n")), (3, PROSE), (3, PROSE), (4, None), (5, ""), (6, " \t\n"),
    (None, "no id"), (None, "no id"), (7, "á\u2581 b<|end|>  \x00 c"), (8, "word " * 3000), (9, "one two"), (10, "x" * 5000),
    (11, PROSE + " again"), (12, "the cat\nthe cat\n\nthe cat"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with an extra column whose name several operators use for their result."""
    return spark.createDataFrame([(i, t, "mine") for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, no_docs):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[BLANK.sub("", t or "")].append((-len(t or ""), i is None, i or 0, i))
    best = {hashlib.sha256(k.encode()).hexdigest(): (min(g)[3], len(g)) for k, g in groups.items()}
    rows = exact_dedup.duplicate_groups(docs).collect()
    assert len(rows) == len(ROWS)
    assert all((r["keep_id"], r["group_size"]) == best[r["text_sha256"]] for r in rows)
    assert Counter(r["text_sha256"] for r in rows if r["kept"]) == Counter(best.keys())
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(i for i, _ in best.values())
    assert exact_dedup.duplicate_groups(no_docs).count() == exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def test_columns_of_the_caller_stay(docs):
    clashing = ["words", "lines", "windows", "own", "digest", "again", "row", "_digest"]
    wide = docs.withColumns({c: F.lit(c) for c in clashing})
    kept = exact_dedup.drop_exact_duplicates(wide)
    ruled = quality_rules.apply_rules(wide)
    assert kept.columns == wide.columns
    for df in (kept, ruled):
        assert [tuple(r) for r in df.select(*clashing).distinct().collect()] == [tuple(clashing)]


def test_stop_words_count_in_capitals(spark):
    docs = spark.createDataFrame([(1, PROSE), (2, PROSE.upper())], "doc_id long, text string")
    first, second = quality_rules.apply_rules(docs).orderBy("doc_id").collect()
    assert first["n_stop_words"] == second["n_stop_words"] > 0 and second["kept"]


def test_labelled_sample_takes_an_id_once(spark):
    docs = spark.createDataFrame([(i, f"text {i} {n}", "mine") for i in range(40) for n in range(5)], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    rows = tables.labelled_sample(docs, labels, "quality", 10).collect()
    assert Counter(r["label"] for r in rows) == {0: 10, 1: 10}
    assert all(r["text"] == f"text {r['doc_id']} 0" for r in rows)


def test_near_duplicates_against_all_pairs(spark, docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    points = {r["fingerprint"] for r in rows}
    assert len(rows) == len(ROWS) and "0" * 16 in points
    reach = {p: {p} for p in points}
    for _ in points:
        for a in points:
            reach[a] |= {b for m in list(reach[a]) for b in points if (int(m, 16) ^ int(b, 16)).bit_count() <= 3}
    ids = defaultdict(list)
    for r in rows:
        ids[r["fingerprint"]].append(r["doc_id"])
    for r in rows:
        near = [i for p in reach[r["fingerprint"]] for i in ids[p] if i is not None]
        assert r["component_id"] == (min(near) if near else None)
    assert simhash.near_duplicates(no_docs).count() == 0
    assert set(simhash.drop_near_duplicates(docs).columns) == set(docs.columns)


def test_every_group_keeps_a_document_when_ids_repeat(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    docs = spark.createDataFrame([(3, one), (5, one), (5, two)], "doc_id long, text string")
    assert {r["text"] for r in simhash.drop_near_duplicates(docs).collect()} == {one, two}


def test_near_copies_share_a_mark():
    words = [f"w{i}" for i in range(300)]
    text, copy, other = " ".join(words), " ".join(words[:150] + ["new"] + words[151:]), " ".join(words[::-1])
    assert toxicity.copy_marks(text) & toxicity.copy_marks(copy)
    assert not toxicity.copy_marks(text) & toxicity.copy_marks(other)
    assert toxicity.copy_marks("")


def test_texts_with_a_common_passage_are_no_copies():
    passage = " ".join(f"p{i}" for i in range(100))
    texts = [(f"{passage} " + " ".join(f"w{k}x{i}" for i in range(100)), 1) for k in range(20)]
    copy = texts[0][0].replace("w0x50", "new")
    assert list(toxicity.without_copies([*texts, (copy, 1), (copy, 0)])) == [*texts, (copy, 0)]


def test_tree_search_loses_no_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 3000, np.uint64)
    flipped = base[:900] ^ (np.uint64(1) << rng.integers(0, 63, 900).astype(np.uint64)) ^ (np.uint64(1) << np.uint64(5))
    cluster = base[0] ^ (np.uint64(1) << (np.arange(1200) % 40).astype(np.uint64)) ^ (np.uint64(1) << (np.arange(1200) // 40).astype(np.uint64))
    fps = np.unique(np.concatenate([base, flipped, cluster]))

    def parts(links) -> set[frozenset]:
        group = {int(f): {int(f)} for f in fps}
        for a, b in links:
            a, b = group[int(a)], group[int(b)]
            if a is not b:
                a |= b
                group.update((x, a) for x in b)
        return {frozenset(g) for g in group.values()}

    exact = [(f, g) for f in fps for g in fps[np.bitwise_count(fps ^ f) <= 3]]
    assert parts(simhash.local_links(fps, 3)) == parts(exact)


def test_copies_of_a_fingerprint_do_not_grow_with_the_table(spark, monkeypatch):
    rng = np.random.default_rng(2)
    fps = rng.integers(0, 1 << 63, 2000, np.uint64)
    near = fps ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 2000)).astype(np.uint64))
    for buckets in (25, 1600, 40_000):
        both = [np.stack([simhash.bucket_of(f, block, 4, buckets) for block in range(4)]) for f in (fps, near)]
        assert both[0].shape == (4, 2000) and (both[0] == both[1]).any(axis=0).all()
    words = [[f"w{rng.integers(400)}" for _ in range(60)] for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(words[i % 150][: 60 - i // 150])) for i in range(450)], "doc_id long, text string")
    whole = Counter(simhash.near_duplicates(docs).collect())
    monkeypatch.setattr(simhash, "SHARD_ROWS", 20)
    assert Counter(simhash.near_duplicates(docs).collect()) == whole
    monkeypatch.setattr(simhash, "LARGEST_SHARD", 25)
    assert Counter(simhash.near_duplicates(docs).collect()) == whole


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 99}


def test_pseudonyms_keep_format_and_link_equal_values(spark, docs, no_docs):
    text = "card 4111111111111111, 4111-1111-1111-1111, not 4111111111111112; ip 10.0.0.7 not 10.0.0.999; born 1984-02-29 not 1983-02-29; +1 (212) 555-0147 a.b@mail.example.com"
    out = pii.pseudonymise(spark.createDataFrame([(1, text), (2, text + " v1.2")], "doc_id long, text string"), "key").orderBy("doc_id").collect()
    new = out[0]["text"]
    assert out[1]["text"] == new + " v1.2" and out[0]["n_replaced"] == 6
    card, dashed = re.match(r"card (\d{16}), (\d{4}-\d{4}-\d{4}-\d{4}), not 4111111111111112; ip", new).groups()
    digits = [int(c) for c in reversed(card)]
    assert dashed.replace("-", "") == card != "4111111111111111"
    assert sum(digits[::2] + [d * 2 // 10 + d * 2 % 10 for d in digits[1::2]]) % 10 == 0
    assert re.search(r"ip (?!10\.0\.0\.7 )\d+\.\d+\.\d+\.\d+ not 10\.0\.0\.999; born (?!1984-02-29)\d{4}-\d\d-\d\d not 1983-02-29; \+1 \(\d{3}\) \d{3}-\d{4} user", new)
    assert "a.b@" not in new and "555-0147" not in new
    same = pii.pseudonymise(docs, "key")
    assert same.columns == [*docs.columns, "n_replaced"]
    assert Counter(r["text"] for r in same.collect()) == Counter(t for _, t in ROWS)
    assert pii.pseudonymise(no_docs, "key").count() == 0


def test_credentials_are_replaced_whole(spark):
    # All credentials here are made up for the test.
    long, signed = "Ab3" * 70, "eyJhbGciOi.eyJzdWIiOiIx.c2lnbmF0dXJl-_"
    cases = [
        (f"token={long} end", "token=", 210, " end"), (f"token: {signed}\nend", "token: ", len(signed), "\nend"),
        ("password=p@ssw0rd end", "password=", 8, " end"), ('{"token":"a b,c.d!e","n":1}', '{"token":"', 9, '","n":1}'),
        (r'"secret": "abc\"defgh", 1', '"secret": "', 10, '", 1'), (r'{\"token\":\"abcdefgh\",\"n\":1}', r'{\"token\":\"', 8, r'\",\"n\":1}'),
        ("api_key='abcdefgh' end", "api_key='", 8, "' end"), ("curl -d 'password=abcdefgh' end", "curl -d 'password=", 8, "' end"),
        ('password="abcdefgh end', 'password="', 8, " end"),
    ]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")
    for r in pii.pseudonymise(docs, "key").collect():
        text, before, n, after = cases[r["doc_id"]]
        assert re.fullmatch(re.escape(before) + f"[0-9a-f]{{{n}}}" + re.escape(after), r["text"]), r["text"]
    plain = ['"token":"dog","n":"something long"', "the token: a b"]
    kept = pii.pseudonymise(spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string"), "key")
    assert sorted(r["text"] for r in kept.collect()) == plain


def test_prose_stays_and_the_key_is_in_no_plan(spark, capsys):
    # Credentials and numbers made up for the test.
    plain = ["The secret: everything was planned", "a token: self-explanatory words"]
    private = ["call 555 123 4567 now", "020 7946 0958", "Authorization: Bearer abcDEF123456.ghiJKL-789", "secret: abc123def456"]
    docs = spark.createDataFrame(list(enumerate(plain + private)), "doc_id long, text string")
    out = pii.pseudonymise(docs, "key")
    texts = [r["text"] for r in out.orderBy("doc_id").collect()]
    assert texts[:2] == plain and all(a != b and len(a) == len(b) for a, b in zip(texts[2:], private))
    assert texts[4].startswith("Authorization: Bearer ")
    out.explain("extended")
    assert hashlib.sha256(b"key").hexdigest() not in capsys.readouterr().out


def test_dates_are_permuted_one_to_one(spark):
    days = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("CAST(date_add(DATE'1990-01-01', CAST(id AS INT)) AS STRING)").alias("text"))
    out = [r["text"] for r in pii.pseudonymise(days, "key").collect()]
    assert len(set(out)) == 3000 and all(re.fullmatch(r"(19|20)\d\d-\d\d-\d\d", t) for t in out)


def test_dates_with_the_month_first_are_replaced(spark):
    days = [(d, f"04/{d}/1987") for d in range(13, 31)] + [(31, "04/31/1987"), (32, "25/04/1987")]
    out = {r["doc_id"]: r["text"] for r in pii.pseudonymise(spark.createDataFrame(days, "doc_id long, text string"), "key").collect()}
    assert out.pop(31) == "04/31/1987" and re.fullmatch(r"[0-3]\d/[01]\d/\d{4}", out.pop(32))
    assert len(set(out.values()) - {t for _, t in days}) == 18 and all(re.fullmatch(r"(0\d|1[0-2])/[0-3]\d/\d{4}", t) for t in out.values())


def test_packing_round_trip(docs, no_docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), 256).collect()
    whole, fill = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 256
        whole[r["doc_id"]].append((r["start"], r["piece"], ids))
        fill[r["sequence_id"]].append((r["offset"], r["length"]))
    for i in {i for i, _ in ROWS} - {3, None}:
        parts = sorted(whole[i])
        assert [p for _, p, _ in parts] == list(range(len(parts))) and all(len(x) == 256 for _, _, x in parts[1:])
        assert sum((x for *_, x in parts), []) == model.encode(dict(ROWS)[i] or "", add_special_tokens=False).ids + [0]
    for parts in fill.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(no_docs, vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_control_tokens_in_texts_get_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "a  <|endoftext|>\n b<|endoftext|>", "<|endoftext", "x <|END|> y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken")).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == [*model.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0]


def test_documents_fill_gaps_of_other_partitions(spark):
    rows = [(i, "a" + " a" * ((190 if i < 100 else 66) - 2)) for i in range(200)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    packed = packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), 256).collect()
    assert len(packed) == 200 and {r["length"] for r in packed} == {190, 66}
    assert len({r["sequence_id"] for r in packed}) == 100


def test_local_search_empties_a_bin():
    lengths = np.array([6, 2, 5, 3, 4])  # three bins of 10, where two suffice
    bins = packing.dissolve([[0, 1], [2, 3], [4]], lengths, 10)
    assert sorted(sum(bins, [])) == [0, 1, 2, 3, 4] and len(bins) == 2


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>", "<", "|turn|>", None, "a\\<|x|>\n"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "us<|er", t) for i, t in enumerate(texts)] + [(None, None, None, None)], "conv_id long, turn int, role string, text string")
    chats = chat.format_chats(turns.withColumn("parts", chat.text_content("text")))
    back = chats.select("conv_id", chat.read_turns(chat.formatted_text()).alias("t"), chat.learned_text().alias("learned"))
    rows = {r["conv_id"]: r for r in back.collect()}
    assert [(t["role"], t["text"]) for t in rows[1]["t"]] == [("assistant" if i % 2 else "us<|er", t or "") for i, t in enumerate(texts)]
    assert rows[1]["learned"] == "".join(t or "" for t in texts[1::2])
    assert [(t["role"], t["text"]) for t in rows[None]["t"]] == [("", "")]


def test_chat_attachments_in_order(spark):
    parts = [("text", "see <", None, None), ("image", None, "a.png", 4), ("text", "|end|> and", None, None), ("audio", None, "b.wav", None), ("odd kind", None, "c", 1)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts {chat.PARTS_TYPE}")
    row = chat.format_chats(turns).select("attachments", chat.formatted_text().alias("text")).first()
    assert [(a["kind"], a["ref"], a["tokens"]) for a in row["attachments"]] == [("image", "a.png", 1024), ("audio", "b.wav", 25), ("odd kind", "c", 0)]
    assert row["text"].index("<|image|>") < row["text"].index("<|audio|>") < row["text"].index("<|oddkind|>")


def test_quality_rules_against_brute_force(docs, no_docs):
    def counts(text: str) -> tuple:
        words = [w for w in BLANK.split(text) if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if BLANK.sub("", x)]
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = quality_rules.apply_rules(docs).collect()
    assert Counter((r["doc_id"], *(r[n] for n in names)) for r in rows) == Counter((i, *counts(t or "")) for i, t in ROWS)
    assert {r["doc_id"] for r in rows if r["kept"]} == {1, 2, 3, 11}
    assert quality_rules.apply_rules(no_docs).count() == 0


def test_language_scores(docs, no_docs):
    tokens = [[*(t or "").encode().lower().split(), None] for _, t in ROWS]
    count = Counter(sum(tokens, []))
    total = sum(count.values())
    base = Counter((i, len(t), round(sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in t), 6)) for (i, _), t in zip(ROWS, tokens))
    rows = lm.score_texts(docs, docs).collect()
    assert Counter((r["doc_id"], r["n_tokens"], round(r["base_score"], 6)) for r in rows) == base
    assert all(r["n_known"] == r["n_tokens"] and r["train_tokens"] == total and r["score"] < 0 for r in rows)
    unseen = lm.score_texts(docs, no_docs).collect()
    assert len(unseen) == len(ROWS) and all(r["n_known"] == 0 for r in unseen)
    assert lm.score_texts(no_docs, docs).count() == 0


def test_language_scores_keep_every_level_in_many_shards(spark, monkeypatch):
    texts = [" ".join(f"w{i}" for i in range(k, k + 2000)) for k in range(0, 16000, 2000) for _ in range(2)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = [(k, f"w{k} w{k + 1}" if k % 2 else f"w{k} w{k + 3}") for k in range(10, 1010)]
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 700)
    score = {r["doc_id"]: r["score"] for r in lm.score_texts(spark.createDataFrame(pairs, "doc_id long, text string"), training).collect()}
    seen, unseen = (np.array([score[k] for k, _ in pairs if k % 2 == odd]) for odd in (1, 0))
    assert len(score) == 1000 and seen.min() > np.quantile(unseen, 0.9) + 1


def test_language_scores_equal_a_plain_model(docs):
    """The filter is roomy here, so every level read back is the true one."""
    texts = [[*(t or "").encode().lower().split(), None] for _, t in ROWS]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    mean = {}
    for kind in (words, pairs):
        levels = defaultdict(list)
        for n in kind.values():
            levels[n.bit_length()].append(n)
        mean |= {(kind is words, k): sum(v) / len(v) for k, v in levels.items()}
    whole = sum(words.values()) + len(words) + 1

    def score(text):
        total = 0.0
        for before, word in zip([None, *text], text):
            first, second, both = mean[True, words[before].bit_length()], mean[True, words[word].bit_length()], mean[False, pairs[before, word].bit_length()]
            total += log10(lm.PAIR_WEIGHT * min(1, both / first) + (1 - lm.PAIR_WEIGHT) * (second + 1) / whole)
        return total

    got = sorted(r["score"] for r in lm.score_texts(docs, docs).collect())
    assert np.allclose(got, sorted(map(score, texts)))


def test_language_scores_know_what_was_seen_once(spark):
    training = spark.createDataFrame([(1, PROSE)], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "old town"), (2, "town old"), (3, "new city")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in lm.score_texts(docs, training).collect()}
    assert score[1] > score[2] + 0.3 and score[2] > score[3] + 0.3


def test_piece_codes_equal_the_library(docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = sentencepiece_codec.decode_ids(sentencepiece_codec.encode_texts(docs, path), path).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in rows) == Counter((i, tuple(model.encode(t or "")), (t or "").replace("\u2581", " ")) for i, t in ROWS)
    assert sentencepiece_codec.encode_texts(no_docs, path).count() == 0
    codec = sentencepiece_codec.Codec(sentencepiece_codec.Pieces(open(path, "rb").read()))
    odd = ["  a  b ", " " * 40 + "y", "aaaaaaaaaaaaaaaaaaaaaaaaaaa", "Привет, мир. 漢字 👍🏽", "if a==b:\n    return x", "\r\n\t", "Unbelievable, internationalization."]
    assert [np.frombuffer(x, "<i4").tolist() for x in codec.encode(odd)] == [model.encode(t) for t in odd]


def labelled(spark, junk: str, label: str):
    good = [(i, f"{PROSE} number{i % 7}") for i in range(200)]
    bad = [(i, junk if i % 2 else f"{PROSE} {junk}") for i in range(200, 400)]
    labels = [(i, int((i >= 200) == (label == "toxic"))) for i in range(400)]
    return spark.createDataFrame(good + bad, "doc_id long, text string"), spark.createDataFrame(labels, f"doc_id long, {label} int")


def test_quality_classifier(spark, docs, no_docs):
    rows, labels = labelled(spark, "$$$ BUY!! BUY!! BUY!! " * 9, "quality")
    model = quality.fit_quality(rows, labels)
    assert {r["doc_id"] < 200 for r in quality.score_quality(rows, model).where("predicted = 1").collect()} == {True}
    assert quality.keep_good(rows, labels).count() == 200
    scored = quality.score_quality(docs, model)
    assert scored.columns == [*docs.columns, "predicted"] and scored.where("score BETWEEN 0 AND 1").count() == len(ROWS)
    blank = quality.fit_quality(no_docs, labels)
    assert quality.score_quality(docs, blank).where("score = 0.5").count() == len(ROWS)


def test_toxicity_restores_disguises_anywhere():
    insults = ("idiot", "shit", "loser", "")  # labelled texts made up for the test
    model = toxicity.fit_words([(f"w{i} {PROSE} you are {insults[i % 4]}", int(i % 4 < 3)) for i in range(400)])
    for w in ("sh17", "idi07", "1d107", "l" + "o" * 40 + "ser", "y o u i d i o t", "y o u a r e a n i d i o t a n d a l o s e r",
              "you_are_such_a_l0ser_id10t", "! d ! o t", "i/d/i/o/t", "i  d  i  o  t", "i\nd\ni\no\nt", "\u0456diot"):
        assert model.score(f"it was {w} by the sea") > 0.5, w
    assert all(model.score(f"it was {w} by the sea") < 0.5 for w in ("1984", "b2b", "a b c d", "good", "x" * 100))


def test_toxicity_restores_disguised_words(spark, docs, no_docs):
    _, labels = labelled(spark, "", "toxic")
    insults = ("stupid", "clown", "")
    model = toxicity.fit_words([(f"w{i} " + "e" * (i % 5) + f" {PROSE} {insults[i % 3]}", int(i % 3 < 2)) for i in range(300)])
    assert toxicity.restore("stup1d", model.characters) == "stupid" and toxicity.restore("clooown", model.characters) == "clown"
    assert all(model.score(f"it was a {w} day") > 0.5 for w in ("stupid", "stup1d", "s t u p i d", "$tupid", "STUPIIIID"))
    assert all(model.score(t) < 0.5 for _, t in ROWS)
    assert toxicity.score_toxicity(docs, model).where("predicted = 0").count() == len(ROWS)
    assert toxicity.fit_toxicity(no_docs, labels).score("stupid") < 0.5


def test_only_harmless_words_are_spared_decoding():
    model = toxicity.ToxicityModel(weights={"idiot": 3.0, "stup-": 2.0})
    for word in ("idiot", "stupid"):
        model.characters.learn(word, 50)
    disguises = ["1d10t", "i-d-i-o-t", "(idi0t)", "iiidiot!", "$tupid", "5tup1d", "idiot"]
    assert model.suspects([*disguises, "stone", "idea", "letter"]) == disguises
    assert all(model.signs(f"letter {d} stone") > 0 for d in disguises)
    assert model.signs("letter stone idea") == 0

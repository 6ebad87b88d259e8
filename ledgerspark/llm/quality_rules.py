"""Quality rules: one table of limits, compiled into one projection without user functions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables as T

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Common words of English, Spanish, French and German prose.
STOP_WORDS = (
    "the of and to a in is it that was for on are with as by this be at from or an not have "
    "el la de que y en un una los las por con para del se no es lo como su al "
    "le les des et une du est dans pour sur par pas avec au qui ce il elle ne "
    "der die das und ist von zu den mit dem ein eine im nicht sich auf für des er sie"
).split()
# (what is counted, per what, least share, largest share)
LIMITS = (
    ("word_chars", "n_words", 2.0, 25.0),
    ("n_symbols", "n_words", 0.0, 0.25),
    ("n_stop_words", "n_words", 0.02, 1.0),
    ("n_dup_lines", "n_lines", 0.0, 0.4),
)


def _repeat_words() -> Column:
    """Words that lie in a window of 8 words which the text holds twice or more."""
    return F.expr(f"""
        IF(size(array_distinct(windows)) = size(windows), 0L,
          element_at(transform(
            array(array_sort(transform(windows, (h, i) -> named_struct('h', h, 'at', i)))),
            s -> aggregate(
              array_sort(transform(filter(s, (x, i) -> x.h <=> get(s, i - 1).h OR x.h <=> get(s, i + 1).h), x -> x.at)),
              named_struct('n', 0L, 'end', 0L),
              (a, at) -> named_struct('n', a.n + at + {WINDOW} - greatest(a.end, CAST(at AS BIGINT)), 'end', CAST(at + {WINDOW} AS BIGINT)),
              a -> a.n)), 1))""")


def _within(limits: tuple) -> Column:
    what, per, low, high = limits
    return F.col(what).between(low * F.col(per), high * F.col(per))


def apply_rules(docs: DataFrame, limits: tuple = LIMITS) -> DataFrame:
    """``docs`` without ``text``, with the counts, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 20 words or with over 30%
    repeated words; ``kept`` also needs every share of ``limits``. NULL and empty
    texts have no words and fail. Stop words count in upper and lower case. Columns of
    ``docs`` with the names of the counts are replaced, all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    made = ["word_chars", "n_symbols", "n_words", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words", "base_failed", "kept"]
    # The caller's columns travel as one, so that none clashes with the working columns.
    own = F.struct(F.lit(0).alias("text"), *[F.col(f"`{c}`") for c in docs.columns if c not in (*made, "text")]).alias("own")
    split = docs.select(
        own,
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.char_length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    counted = split.select(
        "own",
        "word_chars",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("windows"),
    )
    measured = counted.withColumn("n_repeat_words", _repeat_words()).drop("windows")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~failed & reduce(and_, map(_within, limits)))
    return judged.select("own.*", *made).drop("text")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and verdict of every document."""
    docs = T.read(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "base_failed", "kept")

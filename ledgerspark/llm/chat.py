"""Chats with typed content written as training text, in DataFrame functions only.

A turn's content is a list of typed parts. Each part is visited in order: text
is escaped, and an image, audio clip or document leaves a placeholder, with its
reference and the number of tokens that the placeholder stands for recorded
beside it. Everything that looks like a control string inside a text is escaped,
so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that one unit of an attachment becomes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
TURN, SAYS, PART, END = "<|turn|>", "<|says|>", "<|part|>", "<|end|>"
# Openings of control strings, this template's and common others', and what follows them.
OPENING, REST = r"([<\[])", r"(?=\||/?s>|/?INST\])"
PARTS_TYPE = "array<struct<type: string, text: string, ref: string, units: int>>"


def escape(text: Column) -> Column:
    """Text without control strings: a backslash parts each opening from its rest."""
    return F.regexp_replace(text, OPENING + r"(\\*)" + REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + REST, "$1$2")


def text_content(text: str) -> Column:
    """The parts of a turn that has nothing but the text column ``text``."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), nothing.alias("ref"), nothing.alias("units"))).cast(PARTS_TYPE)


def _tokens(part: Column) -> Column:
    """Expanded length of an attachment; one unit where none is given, 0 for an unknown kind."""
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    return (F.coalesce(part["units"], F.lit(1)) * F.coalesce(per_unit[part["type"]], F.lit(0))).cast("long")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``segments`` holds the chat's text in order, each piece with ``loss``: true
    for what ``learn_role`` says, false for all else. ``attachments`` lists
    ``kind``, ``ref`` and ``tokens`` in the order of their placeholders. Turns
    are ordered by ``turn``, NULL first, equal ones by role and text. NULL roles,
    texts and part lists read as empty; rows with a NULL id form one chat.
    """
    visit = F.transform(
        F.coalesce("parts", F.array().cast(PARTS_TYPE)),
        lambda p: F.when(_is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(
            F.concat(F.lit("<|"), F.regexp_replace(F.lower(p["type"]), "[^a-z]", ""), F.lit("|>"))
        ),
    )
    attached = F.transform(
        F.filter(F.coalesce("parts", F.array().cast(PARTS_TYPE)), lambda p: ~_is_text(p)),
        lambda p: F.struct(p["type"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")),
    )
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(visit, PART).alias("body"), attached.alias("attached"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS))
        return F.array(segment(head, F.lit(False)), segment(t["body"], t["role"] == learn_role), segment(F.lit(END), F.lit(False)))

    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", written)).alias("segments"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
    )


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def plain(text: Column) -> Column:
    """A formatted turn's own words: without placeholders, and unescaped."""
    return unescape(F.regexp_replace(text, r"<\|[a-z]*\|>", ""))


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, unescaped, with nothing between its pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: plain(s["text"])), "")


def read_turns(text: Column) -> Column:
    """``role`` and ``text`` of each turn, read back from a formatted chat."""
    written = F.filter(F.split(text, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(
        written,
        lambda t: F.struct(
            unescape(F.substring_index(t, SAYS, 1)).alias("role"),
            plain(F.regexp_replace(t, r"^(?s).*?<\|says\|>", "")).alias("text"),
        ),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format text-only ``turns`` (conv_id, turn, role, text) and sum up what can be read back.

    Returns per chat the number of turns, a digest over its roles and texts, the
    length and digest of the learned text, and the length of the whole.
    """
    chats = format_chats(turns.withColumn("parts", text_content("text")))
    read = chats.select("conv_id", formatted_text().alias("formatted"), learned_text().alias("learned"))
    back = read.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

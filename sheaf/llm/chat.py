r"""Chat formatting with Spark expressions only.

A conversation becomes one string.  Each run of adjacent turns with the same role is one
block, ``<|role=user|>`` + its texts joined by ``<|+|>`` + ``<|end|>`` and a line feed.  Control strings
inside roles and texts are escaped with a backslash, so that ``parse_chats`` gets every
turn back exactly: ``\`` becomes ``\\`` and ``<|`` becomes ``<\|`` (in roles every ``|`` is escaped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, PART, END = "<|role=", "|>", "<|+|>", "<|end|>\n"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: the key, ``formatted`` and ``loss_spans``.

    Turns are sorted by turn, then role, then text; repeated rows all stay.  A NULL role
    or text counts as empty, a NULL turn sorts first, and rows with a NULL key form one
    conversation.  ``loss_spans`` are the code point ranges of ``formatted`` (``start``,
    ``end`` exclusive) that hold the texts of role ``learn``, to be trained on.
    """
    rows = turns.select(
        F.col(key).alias("key"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("one"),
    )
    chats = rows.groupBy("key").agg(F.sort_array(F.collect_list("one")).alias("turns"))

    def piece(one: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        after = F.get(F.col("turns"), i + 1)["role"]
        return F.struct(
            F.when(before.eqNullSafe(one["role"]), F.lit(PART))
            .otherwise(F.concat(F.lit(OPEN), _escape_role(one["role"]), F.lit(CLOSE)))
            .alias("head"),
            _escape(one["text"]).alias("body"),
            F.when(after.eqNullSafe(one["role"]), F.lit("")).otherwise(F.lit(END)).alias("tail"),
            (one["role"] == learn).alias("learn"),
        )

    pieces = chats.select("key", F.transform("turns", piece).alias("pieces"))
    formatted = F.array_join(
        F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), ""
    )
    # A running position over the pieces; each step appends the range of its text.
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")
    )

    def step(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + F.length(p["tail"])).alias("at"),
            F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return pieces.select(
        F.col("key").alias(key),
        formatted.alias("formatted"),
        F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("loss_spans"),
    )


def parse_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|end\|>\n")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.regexp_extract(block, r"(?s)^<\|role=((?:[^\\|]|\\.)*)\|>", 1)
        body = F.substring(block, F.length(role) + len(OPEN + CLOSE) + 1, F.length(block))
        return F.transform(
            F.split(body, r"<\|\+\|>"),
            lambda part: F.struct(_unescape(role).alias("role"), _unescape(part).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text inside the loss spans, unescaped and concatenated in order."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: _unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])),
        ),
        "",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of its turns and learned text as read back from the format."""
    chats = format_chats(turns)
    parsed = chats.withColumn("turns", parse_chats(F.col("formatted"))).withColumn(
        "learned", learned_text(F.col("formatted"), F.col("loss_spans"))
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

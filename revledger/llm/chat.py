"""Conversations as training text with a loss mask, and back again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
ROLE = r"[\w.*+%-]*"
#: Control strings inside texts get one more backslash after their first character.
ESCAPES = [(r"<(\\*)/turn>", r"<\\$1/turn>"), (rf"#(\\*)## (?={ROLE}: )", r"#\\$1## ")]
UNESCAPES = [(r"<\\(\\*)/turn>", r"<$1/turn>"), (rf"#\\(\\*)## (?={ROLE}: )", r"#$1## ")]


def escaped(text: Column) -> Column:
    """A text in which no control string stands."""
    for pattern, by in ESCAPES:
        text = F.regexp_replace(text, pattern, by)
    return text


def unescaped(text: Column) -> Column:
    """The text that was escaped."""
    for pattern, by in UNESCAPES:
        text = F.regexp_replace(text, pattern, by)
    return text


def format_chats(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id, formatted, pieces``: one text for each conversation, with what it is learned from.

    Turns are in the order of ``turn``, then of role and text; null comes first. Adjacent turns
    of one role are merged under one header, ``### role: ``; each still ends with ``</turn>``
    and a line feed, so they can be told apart again. ``pieces`` are the parts of
    ``formatted`` in order, ``loss`` marking the texts of the ``learned`` role.

    Null texts and roles count as empty. Rows without a ``conv_id`` make up one conversation.
    Repeated rows are repeated turns.
    """
    role = F.url_encode(F.coalesce(F.col("role").cast("string"), F.lit("")))
    text = escaped(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = turns.select("conv_id", F.struct(F.col("turn"), role.alias("role"), text.alias("text")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(turn: Column, i: Column) -> Column:
        merged = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        header = F.when(merged, "").otherwise(F.concat(F.lit("### "), turn["role"], F.lit(": ")))
        return F.array(piece(header, F.lit(False)), piece(turn["text"], turn["role"] == learned), piece(F.lit(END), F.lit(False)))

    chats = chats.select("conv_id", F.flatten(F.transform("turns", parts)).alias("pieces"))
    return chats.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns ``role, text`` of a formatted conversation, with the original texts."""

    def turns(run: Column) -> Column:
        role = F.url_decode(F.regexp_extract(run, rf"^### ({ROLE}): ", 1))
        texts = F.split(F.regexp_replace(run, rf"^### {ROLE}: ", ""), END, -1)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.split(formatted, rf"(?=### {ROLE}: )"), turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read back from it: turns, learned text and sizes, with checksums."""
    line = F.lit("\n")
    learned = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"]))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

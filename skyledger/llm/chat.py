"""Chat transcripts as training text that parses back to exactly the turns it was made from.

A turn is written as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. Each conversation is first rendered as it is
and read back with the parser below. Where the turns read differ from the
source, because a text holds control strings itself, its texts are escaped and
rendered again. Everything is built from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """Puts one more backslash into each control string, so that none is left and each can be told from what was escaped before."""
    return F.regexp_replace(text, r"<(\\*)\|im_(start|end)\|>", r"<$1\\|im_$2|>")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|im_(start|end)\|>", r"<$1|im_$2|>")


def escape_role(role: Column) -> Column:
    """A role is one line: percent signs, line breaks and ``<`` are written as percent codes."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(turns: Column) -> Column:
    """One string from an array of (role, text)."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")


def parse(formatted: Column) -> Column:
    """An array of (role, text) from rendered text, unescaped.

    Every start mark begins a turn, its first line is the role, and its text
    ends at the first end mark.
    """
    after_starts = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.char_length(role) + 2, F.char_length(piece))
        return F.struct(unescape_role(role).alias("role"), unescape_text(F.substring_index(body, END, 1)).alias("text"))

    return F.transform(F.slice(after_starts, F.lit(2), F.greatest(F.size(after_starts) - 1, F.lit(0))), turn)


def _segments(turns: Column, trained_role: str) -> Column:
    """The rendered text in pieces, each with whether the loss covers it."""

    def of_turn(t: Column) -> Column:
        opening = F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss"))
        body = F.struct(t["text"].alias("text"), (t["role"] == trained_role).alias("loss"))
        return F.array(opening, body, F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))

    return F.flatten(F.transform(turns, of_turn))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows of (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` (the training text), ``segments`` (the
    same text in pieces of ``text`` and ``loss``; the loss covers the texts of
    ``trained_role``), and ``escaped`` (whether control strings had to be
    escaped). Null texts and roles count as empty. Turns are taken by ``turn``,
    null first; rows with the same turn by role and text; repeated rows are
    repeated turns. Rows without a ``conv_id`` form one conversation. Other
    columns are left out.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )
    escaped = F.transform("turns", lambda t: F.struct(escape_role(t["role"]).alias("role"), escape_text(t["text"]).alias("text")))
    checked = source.withColumn("escaped", parse(render(F.col("turns"))) != F.col("turns"))
    written = checked.withColumn("written", F.when(F.col("escaped"), escaped).otherwise(F.col("turns")))
    return written.select("conv_id", render(F.col("written")).alias("formatted"), _segments(F.col("written"), trained_role).alias("segments"), "escaped")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a trainer reads: adds ``turns`` and ``loss_text``, the unescaped text under the loss in order."""
    under_loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape_text(s["text"]))
    return formatted.withColumns({"turns": parse(F.col("formatted")), "loss_text": F.array_join(under_loss, "")})

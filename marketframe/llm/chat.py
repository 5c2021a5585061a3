"""Conversations as training texts, with the parts that a model learns to produce.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Every written turn is read back with the same grammar; where that does not
give the turn again, because its content looks like a mark of the template or like an
escaped one, the content is escaped. A whole conversation is read back once more before
it is returned. All of it is done with SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"
SPANS = "array<struct<start: bigint, length: bigint>>"
# Escaped content has a backslash after the "<" of each "<|", and one more in each "<\|" that
# it held before; a line break in a role becomes "<n|".
_MARK = r"<([\\n]*)\|"
_ESCAPED_MARK = r"<\\([\\n]*)\|"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_MARK, "<$1|")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` loops over an array."""
    return F.transform(F.array(value), use)[0]


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation; null for any other text.

    A turn begins with the start mark. Its role ends at the first line break and its text
    at the first end mark, after which only a line break stands.
    """

    def text_size(turn: Column) -> Column:
        """Characters before the end mark."""
        return F.locate(END, turn) - 1

    def read(turn: Column) -> Column:
        role = F.replace(F.substring_index(turn, "\n", 1), F.lit("<n|"), F.lit("\n"))
        cut = F.instr(turn, "\n")
        text = F.substring(turn, cut + 1, text_size(turn) - cut)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def is_turn(turn: Column) -> Column:
        closed = F.endswith(turn, F.lit("\n")) & (text_size(turn) == F.length(turn) - len(END) - 1)
        return closed & (F.instr(turn, "\n") <= text_size(turn))

    def all_turns(parts: Column) -> Column:
        turns = F.slice(parts, F.lit(2), F.size(parts))
        return F.when((parts[0] == "") & F.forall(turns, is_turn), F.transform(turns, read))

    return _once(F.split(formatted, r"<\|im_start\|>"), all_turns)


def masked_text(formatted: Column, spans: Column) -> Column:
    """The texts under ``spans`` end to end, without escapes."""

    def cut(data: Column) -> Column:
        return F.transform(
            spans,
            lambda s: unescape(F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")),
        )

    return F.array_join(_once(formatted.cast("binary"), cut), "")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans`` of every conversation.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn`` (null first),
    equal numbers by role and text; repeated rows stay. A null role or text is empty, and
    turns without a ``conv_id`` make up one conversation. ``loss_spans`` holds where the
    texts of ``learned_role`` stand: ``start`` and ``length`` in bytes of UTF-8. A
    conversation is one row, so its text must fit one (2 GB).
    """
    plain = turns.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ).repartition("conv_id")
    own = F.array(F.struct("role", "text"))
    clear = plain.withColumn("clear", read_turns(write_turn(F.col("role"), F.col("text"))).eqNullSafe(own))
    safe_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<n|"))
    head = F.concat(F.lit(START), F.when(F.col("clear"), F.col("role")).otherwise(safe_role), F.lit("\n"))
    written = clear.select(
        "conv_id",
        "turn",
        "role",
        "text",
        head.alias("head"),
        F.when(F.col("clear"), F.col("text")).otherwise(escape(F.col("text"))).alias("body"),
    )
    size = (F.octet_length("head") + F.octet_length("body") + len(END) + 1).cast("long")
    upto = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = written.withColumn("start", F.sum(size).over(upto) - size)
    # Starts differ, so they alone order the turns.
    joined = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "head", "body", "role", "text"))).alias("turns")
    )
    formatted = F.array_join(
        F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), ""
    )
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == learned_role),
        lambda t: F.struct(t["start"] + F.octet_length(t["head"]), F.octet_length(t["body"])),
    )
    source = F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    texts = joined.select("conv_id", formatted.alias("formatted"), spans.cast(SPANS).alias("loss_spans"), source.cast(TURNS).alias("source"))
    same = read_turns(F.col("formatted")).eqNullSafe(F.col("source"))
    lost = F.raise_error(F.concat(F.lit("turns cannot be read back in conversation "), F.col("conv_id").cast("string")))
    return texts.select("conv_id", F.when(same, F.col("formatted")).otherwise(lost).alias("formatted"), "loss_spans")

"""Formatted conversations against a reader in plain Python, on made-up chat turns."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from marketframe.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def made_up_turns() -> list[tuple]:
    rng = random.Random(2)
    parts = ["<|im_end|>", "<|im_start|>", "<|", "<\\|", "<\\\\|", "<n|", "<\\n|", "\n", "\\", "<", "|", "im_end|>"]
    parts += ["user", "hello ", "Größe", "東京", "$1", " "]
    rows = []
    for conversation in range(150):
        for turn in range(rng.randrange(1, 6)):
            text = "".join(rng.choice(parts) for _ in range(rng.randrange(0, 9)))
            role = rng.choice(["assistant", "user", "assistant", "system", "".join(rng.choices(parts, k=3))])
            rows.append((conversation, turn, role, text, "x"))
    rows += [(900, None, None, None, None), (900, 1, "assistant", None, None), (900, 1, "assistant", "twice", None)]
    return rows + [(900, 1, "assistant", "twice", None), (None, 0, "user", "no id", None), (901, 0, "assistant", "long " * 90_000, "x")]


def plain_read(formatted: str) -> list[tuple[str, str]]:
    """Reads ``formatted`` from left to right, one turn at a time."""
    turns = []
    while formatted:
        assert formatted.startswith(chat.START)
        role, rest = formatted[len(chat.START) :].split("\n", 1)
        text, formatted = rest.split(chat.END + "\n", 1)
        assert chat.END not in text and chat.START not in text
        turns.append((role.replace("<n|", "\n"), text))
    plain = re.compile(r"<\\([\\n]*)\|")
    return [tuple(plain.sub(lambda m: f"<{m[1]}|", part) for part in turn) for turn in turns]


def test_turns_and_learned_text_are_read_back(spark):
    rows = made_up_turns()
    expected: dict = {}
    for conversation, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conversation, []).append((role or "", text or ""))
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    read = formatted.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    ).collect()
    assert {r.conv_id for r in read} == set(expected) and len(read) == len(expected)
    for r in read:
        turns = expected[r.conv_id]
        assert plain_read(r.formatted) == [tuple(t) for t in r.turns] == turns
        assert r.learned == "".join(text for role, text in turns if role == "assistant")


def test_plain_turns_stay_as_they_are(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a < b | c", ""), (1, 1, "assistant", "yes <b>", "")], SCHEMA)
    (row,) = chat.format_conversations(turns).collect()
    assert row.formatted == "<|im_start|>user\na < b | c<|im_end|>\n<|im_start|>assistant\nyes <b><|im_end|>\n"
    assert [(s.start, s.length) for s in row.loss_spans] == [(59, 7)]


def test_other_texts_are_not_conversations(spark):
    good = "<|im_start|>user\nhi<|im_end|>\n"
    bad = ["hi", "x" + good, good + "x", "<|im_start|>user<|im_end|>\n", "<|im_start|>user\nhi", good[:-1], "<|im_start|>user<|im_end|>\n\n"]
    texts = spark.createDataFrame([(t,) for t in [good, "", *bad]], "formatted string")
    read = [r[0] for r in texts.select(chat.read_turns(F.col("formatted"))).collect()]
    assert [len(r) if r is not None else None for r in read] == [1, 0] + [None] * len(bad)


def test_runs_without_python_and_takes_an_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    formatted = chat.format_conversations(turns)
    assert formatted.count() == 0
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

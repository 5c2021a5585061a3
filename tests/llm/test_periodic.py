"""Periodic runs against a search of all periods, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from marketframe.llm import periodic


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run, by trying each period everywhere."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            if words[i] != words[i + period]:
                i += 1
                continue
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            part = words[start : start + length]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "one", "a a a a a", "a a a a a a", "a b a b a b a b", "a b a b a b a"]
    for _ in range(600):
        letters = "ab" if rng.random() < 0.4 else "abcdefgh"
        words: list[str] = []
        while len(words) < rng.choice([5, 30, 120]):
            phrase = [rng.choice(letters) for _ in range(rng.choice([1, 1, 2, 3, 7]))]
            words += (phrase * rng.choice([1, 1, 1, 4, 5, 9]))[: rng.choice([3, 20, 60])]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += ["x " * 3000, "y z " * 900 + "y", "Été no " * 7]
    # No word stands three times in a row here, though parts of it look alike.
    texts.append(" ".join("ab"[bin(i).count("1") % 2] for i in range(1 << 14)))
    return texts


def test_runs_and_collapsed_texts_equal_a_search_of_all_periods():
    texts = made_up_texts()
    counts, runs, collapsed = periodic.describe(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = plain_runs(words) if len(words) < 2000 else None
        got = [(r["start"], r["length"], r["period"]) for r in runs[i].as_py()]
        assert counts[i].as_py() == len(words)
        assert expected is None or got == expected, text
        assert collapsed[i].as_py() == plain_collapsed(words, got)
    assert [r["length"] for r in runs[len(texts) - 4].as_py()] == [3000]
    assert runs[len(texts) - 1].as_py() == []


def test_runs_do_not_depend_on_the_other_texts_of_a_batch():
    texts = made_up_texts()[:200]
    together = periodic.describe(pa.array(texts, pa.string()))[1].to_pylist()
    alone = [periodic.describe(pa.array([t], pa.string()))[1].to_pylist()[0] for t in texts]
    assert together == alone


def test_copies_of_a_phrase_are_searched_once_and_found_everywhere():
    phrase = "p q r s " * 5
    symbols = np.unique((f"{phrase}u v w {phrase}x " * 3).split(), return_inverse=True)[1]
    runs = periodic.find_runs(symbols.astype(np.uint64), np.array([0, len(symbols)]))
    assert runs.start.tolist() == [0, 23, 44, 67, 88, 111]
    assert set(runs.period.tolist()) == {4}


def test_job_keeps_rows_and_takes_clashing_names(spark):
    rows = [(1, "go " * 8, "x"), (1, "go " * 8, "y"), (2, None, None), (None, "fine words", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = periodic.periodic_runs(documents, ["doc_id"]).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in out) == [
        (0, 0, "fine words"),
        (1, 1, "go"),
        (1, 1, "go"),
        (2, 0, ""),
    ]
    assert periodic.periodic_runs(documents.limit(0), ["doc_id"]).count() == 0

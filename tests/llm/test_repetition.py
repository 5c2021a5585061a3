"""Words, lines and repeated passages against plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from marketframe.llm import repetition
from marketframe.llm.words import find_words, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["a", "be", "sea", "Öl", "naïve", "東京", "#x#", "\x1c", " ", "|", "zoo"]
    texts = [None, "", " ", "\n", "\n\n a\n a\n", "one", "x\r\nx\r\ny\n", " lead", "trail ", "a\n", "\na"]
    for _ in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 9, 30, 200]))]
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words))
    phrase = " ".join(f"w{i}" for i in range(12))
    texts += [f"{phrase} apart {phrase}\n{phrase}", "long" * 70_000 + " tail", phrase + "\n" + phrase]
    return texts


def plain_measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(8)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": sum(n - 1 for n in lines.values()),
        "n_repeat_words": len(covered),
    }


def test_measures_equal_plain_python():
    texts = odd_texts()
    found = repetition.measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {k: int(found[k][i]) for k in plain_measures(text)} == plain_measures(text), text


def test_share_of_repeated_ngrams_counts_characters_of_later_copies():
    words = [f"w{i:02d}" for i in range(10)]
    text = " ".join(words + ["x"] + words)
    found = repetition.measure(pa.array([text]))
    assert found["repeated_10_grams"][0] == 30 / 61
    assert found["repeated_lines"][0] == 0


def test_equal_words_have_equal_hashes_wherever_they_stand():
    texts = odd_texts()
    found = find_words(pa.array(texts, pa.string()), lower=True)
    plain = [w for t in texts for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    assert len(plain) == len(found.starts)
    pairs = set(zip(plain, found.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(plain)) == len({h for _, h in pairs})


def test_windows_stay_inside_texts():
    found = find_words(pa.array(["a b c", "", "a b", "c a b c"]))
    hashes, places = windows(found.hashes(), found.first, 3)
    assert places.tolist() == [0, 5, 6]
    assert hashes[0] == hashes[2] != hashes[1]


def test_rules_keep_prose_and_drop_repeats(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    chant = " ".join(["again and again we say the same old thing"] * 9)
    rows = [(1, prose, "x"), (2, chant, "x"), (3, None, None), (4, "short text", "x"), (4, prose, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    out = repetition.apply_rules(documents, ["doc_id"]).collect()
    assert sorted((r.doc_id, r.kept) for r in out) == [(1, True), (2, False), (3, False), (4, False), (4, True)]
    assert repetition.apply_rules(documents.limit(0), ["doc_id"]).count() == 0
    assert np.isclose(sum(r.repeated_lines for r in out), 0)

"""The block-wise automaton against a plain n-gram model, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketframe.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_scores(texts, learned, order, strength):
    tokens = [[*WORD.findall((t or "").lower()), "</end>"] for t in texts]
    counts = Counter(
        tuple(doc[i : i + n])
        for doc, used in zip(tokens, learned, strict=True)
        if used
        for n in range(1, order + 1)
        for i in range(len(doc) - n + 1)
    )
    total = sum(c for g, c in counts.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in counts)

    def chance(doc, i, n):
        if n == 1:
            return (counts[(doc[i],)] + 0.1) / (total + 0.1 * (distinct + 1))
        history = tuple(doc[i - n + 1 : i])
        shorter = chance(doc, i, n - 1)
        return (counts[(*history, doc[i])] + strength * shorter) / (counts[history] + strength)

    return [
        (
            len(doc),
            sum(counts[(w,)] > 0 for w in doc),
            total,
            sum(math.log10(chance(doc, i, 1)) for i in range(len(doc))),
            sum(math.log10(chance(doc, i, min(order, i + 1))) for i in range(len(doc))),
        )
        for doc in tokens
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, order):
    rng = random.Random(5)
    words = ["a", "b", "cc", "ÄÖ", "Dd", "e.", "f,"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40]))) for _ in range(60)]
    texts += [None, "", "unheard words only", texts[0], texts[0]]
    rows = [(i, t, i % 4 != 0, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, used boolean, score string")
    out = lm.score_documents(documents, F.col("used"), order=order, strength=2.0, block_bytes=1 << 10)
    found = {r.doc_id: tuple(r)[1:] for r in out.collect()}
    expected = plain_scores(texts, [r[2] for r in rows], order, 2.0)
    assert len(found) == len(texts)
    for i, row in enumerate(expected):
        assert np.allclose(found[i], row), (i, found[i], row)


def test_empty_table_and_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_documents(documents.limit(0), F.lit(True)).count() == 0
    row = lm.score_documents(documents, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.score == row.base_score == 0


def test_packed_keys_come_back():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**63, 1000).astype(np.uint64) * np.uint64(2))
    assert (lm.unpack_keys(lm.pack_keys(keys)) == keys).all()
    assert len(lm.unpack_keys(lm.pack_keys(keys[:0]))) == 0


def test_two_words_of_context_count(spark):
    rows = [(i, "a b c" if i % 2 else "x b d") for i in range(40)] + [(40, "a b c"), (41, "a b d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scored = lm.score_documents(documents, F.col("doc_id") < 40, order=3)
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert scores[40] > scores[41] + 0.1


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_segments_do_not_change_a_score(order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("abcd", k=k)) for k in (0, 1, 2, 3, 50, 200)] + ["x a b x x a"]
    hashes, first = lm.token_hashes(pa.array(texts))
    grams = lm.ngrams(hashes, first, order)
    counts = Counter(h for g in grams for h in g[: first[5]].tolist() if h)
    look_up = np.vectorize(lambda h: counts[int(h)], otypes=[np.int64])
    automaton = lm.Automaton(grams, look_up, 500.0, 2.0)
    whole = automaton.traverse(first, order, 10_000)
    for segment in (1, 2, 7, 64):
        assert np.allclose(automaton.traverse(first, order, segment), whole)
    assert (automaton.failure < np.arange(len(automaton.failure)) + (np.arange(len(automaton.failure)) == 0)).all()

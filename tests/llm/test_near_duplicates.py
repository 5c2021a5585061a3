"""Near-duplicate classes against all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import near_duplicates as nd
from marketframe.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def plain_components(ids, sets):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, a in enumerate(ids):
        for y, b in enumerate(ids[:x]):
            shared = len(sets[x] & sets[y])
            if shared and 100 * shared >= 80 * len(sets[x] | sets[y]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def made_up_texts():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "a b", "A B", "a b c", "a b c d e", "a b c d e f"]
    for size in (30, 60, 200):
        for _ in range(12):
            base = rng.choices(words, k=size)
            texts.append(" ".join(base))
            for edits in (1, 2, size // 40, size // 30, size // 20):
                copy = list(base)
                for place in rng.sample(range(size), edits):
                    copy[place] = "edit"
                texts.append(" ".join(copy))
            texts.append(" ".join(base + base[: size // 5]))
    passage = " ".join(rng.choices(words, k=50))
    texts += [f"{passage} {' '.join(rng.choices(words, k=40))}" for _ in range(20)]
    return texts + texts[8:12]


@pytest.mark.parametrize("tile", [1000, 3])
def test_classes_equal_all_pairs(spark, tile):
    texts = made_up_texts()
    ids = [(7 * i) % 1009 for i in range(len(texts))]
    sets = [plain_set(t) for t in texts]
    rows = [(i, t, "x") for i, t in zip(ids, texts, strict=True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = {r.doc_id: r for r in nd.similar_components(documents, tile=tile).collect()}
    assert len(found) == len(ids)
    assert {i: found[i].n_shingles for i in ids} == {i: len(s) for i, s in zip(ids, sets, strict=True)}
    assert {i: found[i].component_id for i in ids} == plain_components(ids, sets)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert nd.similar_components(documents).count() == 0


def test_similar_sets_share_a_band_key():
    rng = np.random.default_rng(2)
    missed = 0
    for _ in range(400):
        pool = np.unique(rng.integers(0, 2**63, 110).astype(np.uint64) * np.uint64(2))[:108]
        pair = np.sort(pool[:96]), np.sort(np.concatenate([pool[:0], pool[12:108]]))
        keys = nd.band_keys(np.concatenate(pair), np.array([0, 96, 192]))
        missed += not (keys[0] == keys[1]).any()
    assert missed == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, 6), (6, 7), (6, 8)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, 6: 6, 7: 6, 8: 6}


def test_a_large_group_of_copies_needs_no_pairs_of_its_own(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=200)
    texts = [" ".join([*base[:i], "edit", *base[i + 1 :]]) for i in range(0, 200, 2)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    large = documents.select(F.col("doc_id").alias("node"), F.lit(0).alias("component"), F.lit(23).alias("band"))
    links = nd._compare(documents, nd._pivot_tiles(large, 10), nd.SHINGLE, nd.PERCENT)
    marked = nd._mark_core(large, links)
    assert marked.where("core = 1").count() == len(texts)
    assert nd._paired_tiles(marked, 10).count() == 0
    assert {r.component_id for r in nd.similar_components(documents, tile=10).collect()} == {0}

"""Hard negatives against a full search, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import hard_negatives
from marketframe.llm.hard_negatives import CodedRows, mine, rotation

SCHEMA = "vec_id long, label int, embedding array<float>, scores string"


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    """All results for anchors whose id is divisible by ``every``, by scoring all pairs."""
    whole = {}
    for vec_id, label, vector in sorted((r for r in rows if None not in r[:3]), key=lambda r: r[:2]):
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            whole.setdefault(vec_id, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, la) for i, (la, v) in whole.items() if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(i, -t) for t, i, la in scored if la != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(anchor, positive, rank, i, -s, t) for rank, (i, t) in enumerate(fits, 1)]
    return sorted(out)


def made_up_vectors(rng: random.Random, count: int, width: int) -> list[tuple]:
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [c + rng.gauss(0, 0.5) for c in rng.choice(centres)]) for i in range(count)]
    rows += [(count + i, i % 3, centres[0]) for i in range(40)]
    rows += [(9000, None, centres[0]), (9010, 1, None), (9020, 1, [float("nan")] * width), (9030, 1, [])]
    return rows + [(9040, 1, [None, *centres[0][1:]]), (9050, 2, centres[1][:3]), (9060, 0, [0.0] * width), rows[10]]


@pytest.mark.parametrize(("width", "per_block"), [(64, (64, 64)), (5, (4096, 100_000)), (70, (50, 100))])
def test_results_equal_a_full_search(spark, monkeypatch, width, per_block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", per_block)
    rows = made_up_vectors(random.Random(width), 400, width)
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in mine(table, F.col("vec_id") % 10 == 0).collect())
    assert got == plain_negatives(rows, 10)
    assert len(got) > 100


def test_codes_rule_out_most_rows_but_never_a_better_one():
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((3000, 64)) * 40).astype(np.int64)
    rows = CodedRows(np.arange(3000), np.zeros(3000, np.int64), vectors, rotation(64))
    scored = []
    rows.vectors = type("Counted", (), {"__getitem__": lambda self, i: (scored.append(len(i)), vectors[i])[1]})()
    for query in vectors[:50]:
        exact = vectors @ query
        ((ids, scores),) = rows.best(query, np.arange(3000), [(-np.inf, np.inf)], 5)
        order = np.lexsort((np.arange(3000), -exact))
        assert ids.tolist() == order[:5].tolist()
        assert scores.tolist() == exact[ids].tolist()
    assert sum(scored) < 0.5 * 50 * 3000
    rows.vectors = vectors
    ((banded, _),) = rows.best(query, np.arange(3000), [(0, 5000)], 5)
    assert banded.tolist() == [i for i in order if 0 <= exact[i] <= 5000][:5]


def test_empty_tables_and_huge_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine(empty, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0], "x"), (1, 1, [1.0], "x")], SCHEMA)
    assert mine(alone, F.col("vec_id") % 10 == 0).count() == 0
    huge = spark.createDataFrame([(0, 1, [1e30], "x")], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        mine(huge, F.col("vec_id") % 10 == 0)

"""Vector search against all pairs, and token counts of flat files, on made-up data."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import nearest, separators


@pytest.mark.parametrize("rows_per_block", [20_000, 300])
def test_search_equals_all_pairs(spark, rows_per_block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 1500)] + 0.2 * rng.normal(size=(1500, 16))
    vectors[100:400] = vectors[100]
    vectors[5] *= 9
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(2000, None, 0), (2100, [float("nan")] * 16, 0), (2200, [None] * 16, 0), (2300, [float("inf")] * 16, 0)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = nearest.top_k(embeddings, F.col("vec_id") % 100 == 0, 10, rows_per_block=rows_per_block).collect()
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = []
    for query in range(0, 1500, 100):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        expected += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0])], "vec_id long, embedding array<float>")
    found = nearest.top_k(rows, F.col("vec_id") % 100 == 0).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 2), (2, 1)]
    assert nearest.top_k(rows.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_vectors_of_unequal_and_huge_length(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, [1.0, 1.0, 5.0]), (3, [1e300, 0.0]), (4, [])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_k(embeddings, F.col("vec_id") == 0).collect()
    # Scores are in units of 1/1024 squared.
    assert sorted((r.rank, r.vec_id, r.score >> 20) for r in found) == [(1, 1, 3), (2, 2, 3)]


@pytest.mark.parametrize("end_of_last", [True, False])
def test_documents_run_through_files(spark, tmp_path, end_of_last):
    rng = np.random.default_rng(6)
    lengths = [1, 1, 7, 3000, 2, 1, 500]
    tokens = np.concatenate([np.append(rng.integers(10, 60_000, n - 1), 9) for n in lengths]).astype("<u2")
    if not end_of_last:
        tokens = tokens[:-1]
        lengths[-1] -= 1
    cuts = [0, 0, 2, 5, 900, 2000, len(tokens)]
    for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(tokens)], strict=True)):
        (tmp_path / f"part-{i}").write_bytes(tokens[a:b].tobytes())
    found = separators.count_tokens(spark, str(tmp_path), 9).orderBy("document").collect()
    assert [r.tokens for r in found] == lengths
    assert [r.start for r in found] == np.cumsum([0, *lengths[:-1]]).tolist()
    assert [r.document for r in found] == list(range(len(lengths)))
    assert (found[-1].file is None) != end_of_last
    assert os.path.basename(found[0].file) == "part-1"


def test_half_an_id_and_no_tokens(spark, tmp_path):
    # Made-up files: one broken off inside an id, one empty, one whole.
    (tmp_path / "part-0").write_bytes(np.array([5, 9, 6], "<u2").tobytes() + b"\x07")
    (tmp_path / "part-1").write_bytes(b"")
    found = separators.count_tokens(spark, str(tmp_path), 9).orderBy("document").collect()
    assert [(r.document, r.start, r.tokens) for r in found] == [(0, 0, 2), (1, 2, 1)]
    (tmp_path / "part-2").write_bytes(np.array([8, 9], "<u2").tobytes())
    found = separators.count_tokens(spark, str(tmp_path), 9).orderBy("document").collect()
    assert [(r.document, r.start, r.tokens) for r in found] == [(0, 0, 2), (1, 2, 3)]

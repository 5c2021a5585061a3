"""The quality classifier on held-out labels, and the pipeline's stages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketframe.llm import mixing, quality_model
from marketframe.llm.jobs import quality_scores
from marketframe.sources.tables import read_table
from tests.conftest import folder


def test_held_out_labels_are_predicted(spark):
    path = folder("sf0.01")
    scores = quality_scores(spark, path).join(read_table(spark, path, "labels"), "doc_id")
    held_out = scores.where("held_out").select("predicted", "quality", "score").collect()
    assert len(held_out) > 50
    assert np.mean([r.predicted == r.quality for r in held_out]) > 0.9
    assert all(0 <= r.score <= 1 for r in held_out)


def test_odd_texts_have_scores(spark):
    rows = [(i, t) for i, t in enumerate([None, "", " ", "one", "plain words in a row " * 3, "%%% ### " * 30])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(4, 1), (5, 0), (3, None), (9, 1)], "doc_id long, quality int")
    scores = quality_model.score_documents(documents, labels, F.lit(True)).collect()
    assert len(scores) == len(rows)
    assert all(0 <= r.score <= 1 for r in scores)
    assert {r.doc_id: r.score > 0.5 for r in scores if r.doc_id in (4, 5)} == {4: True, 5: False}
    one_class = quality_model.score_documents(documents, labels.where("quality = 1"), F.lit(True))
    assert all(r.score > 0.5 for r in one_class.collect())
    unlabelled = quality_model.score_documents(documents, labels.limit(0), F.lit(True))
    assert [r.score for r in unlabelled.collect()] == [0.5] * len(rows)
    assert quality_model.score_documents(documents.limit(0), labels, F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def stages(spark):
    """The result of each stage over the odd documents, with a column of a clashing name."""
    path = folder("odd")
    docs = read_table(spark, path, "documents").withColumn("n_words", F.lit("unused"))
    results = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, path), "stage")
        results[name] = docs
    return results


def test_stages_keep_columns_and_shrink(stages):
    names = list(stages)
    for name in names[:-1]:
        assert stages[name].columns == stages["documents"].columns
    counts = [stages[n].count() for n in names]
    assert counts[0] > counts[1] > counts[3] > 0 and counts[1] >= counts[2] >= counts[3]


def test_packed_ids_belong_to_the_mix(stages):
    mixed = stages["source mix"].select("doc_id").distinct()
    packed = stages["packing"]
    assert packed.select("doc_id").distinct().count() == mixed.count()
    most = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert most.where("n > 2048 or n <> end").count() == 0
    assert packed.where(F.octet_length("ids") != 4 * F.col("length")).count() == 0


def test_of_repeated_rows_one_stays(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text), (1, text), (1, "another text with the same id"), (2, text), (3, "a text of its own"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.near_duplicate_removal(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == sorted([rows[0], *rows[2:3], *rows[4:]])


def test_rows_that_share_an_id_are_judged_apart(spark):
    path = folder("sf0.01")
    docs = read_table(spark, path, "documents")
    scores = quality_scores(spark, path).join(docs, "doc_id").where("text is not null")
    low, high = (scores.orderBy(order).select("text").first()[0] for order in (F.col("score"), F.desc("score")))
    copy = " ".join(f"word{i}" for i in range(30))
    columns = docs.select("doc_id", "text")
    odd = spark.createDataFrame([(-1, low), (-1, high), (None, low), (None, high)], columns.schema)
    left = corpus_pipeline.quality_classifier(spark, columns.unionByName(odd), path)
    found = left.where("doc_id is null or doc_id = -1").collect()
    assert sorted(map(tuple, found), key=str) == [(-1, high), (None, high)]

    rows = [(1, copy), (2, copy), (2, "a text of its own"), (None, copy), (None, "one more text"), (3, " "), (3, " ")]
    left = corpus_pipeline.near_duplicate_removal(spark, spark.createDataFrame(rows, columns.schema), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], rows[2], *rows[4:6]], key=str)


def test_the_mix_cuts_no_text(spark):
    sizes = {"a": [400, 30, 20, 900], "b": [50] * 9, "c": [5000], "d": [3, 4]}
    rows = [(i, f"{s}{i} " * n, s) for s, counts in sizes.items() for i, n in enumerate(counts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [tuple(r) for r in corpus_pipeline.source_mix(spark, docs, "").collect()]
    assert set(mixed) <= set(rows)
    sized, _ = mixing.mix_sources(docs)
    targets = {r.source: r.target for r in sized.select("source", "target").distinct().collect()}
    for source, counts in sizes.items():
        words = sum(len(text.split()) for _, text, s in mixed if s == source)
        # A single document is never left out, and else the nearest choice is off by half of one at most.
        assert words > 0
        assert len(counts) == 1 or abs(words - targets[source]) <= max(counts) / 2 + 1


def test_stages_pass_on_empty_tables(spark):
    path = folder("odd")
    docs = read_table(spark, path, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, path), "stage")
        assert docs.count() == 0

"""Shards of a weighted tree and the mix of sources, on made-up documents."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketframe.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, size string, shard string"


def test_slots_are_gapless_and_a_new_shard_only_takes(spark):
    texts = [None, "", "a", "ä 東京", *("x" * (i % 9) for i in range(3000))]
    rows = [(i, t, "s", "unused", "unused") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA)
    out = sharding.shard_documents(documents, sharding.grid(8), sharding.grid(9)).collect()
    slots: dict[int, list[int]] = {}
    for row in out:
        raw = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert row.grown_shard in (row.shard, 8)
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.2 / 9 < sum(r.grown_shard == 8 for r in out) / len(out) < 2 / 9
    assert sharding.shard_documents(documents.limit(0), sharding.grid(8), sharding.grid(9)).count() == 0


def test_weights_move_rows_only_through_their_subtree(spark):
    shards = sharding.grid(8)
    heavier = [replace(s, weight=3.0) if s.number == 5 else s for s in shards]
    keys = spark.range(20_000).select(
        sharding.place(F.col("id"), shards).alias("a"), sharding.place(F.col("id"), heavier).alias("b")
    )
    moved = Counter((r.a, r.b) for r in keys.collect() if r.a != r.b)
    region = {4, 5, 6, 7}
    assert moved and all(b in region for _, b in moved)
    assert all(b in (4, 5) for a, b in moved if a in region)


def test_null_and_repeated_ids_have_slots_of_their_own(spark):
    documents = spark.createDataFrame([(None, "a", None, None, None)] * 3 + [(1, "b", None, None, None)] * 2, SCHEMA)
    out = sharding.shard_documents(documents, sharding.grid(1), sharding.grid(2)).collect()
    assert sorted(r.slot for r in out) == [0, 1, 2, 3, 4]


def plain_targets(sizes, weights, repeats):
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(repeats * sizes[n] for n in full)
        open_ = sum(weight[n] for n in names if n not in full)
        target = {n: repeats * sizes[n] if n in full else left * weight[n] / open_ for n in names}
        over = {n for n in names if target[n] > repeats * sizes[n]} - full
        if not over:
            return target
        full |= over


def test_mix_follows_its_targets(spark):
    sources = ["b", None, "a", "Ä", "c", "d"]
    rows = []
    for i in range(600):
        source = sources[min(i % 17, 5)]
        rows.append((i, "word " * (i % 23 + 40 * (i % 97 == 0)), source, "unused", "unused"))
    rows += [(600, None, "a", None, None), (601, "", "void", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    sized, spans = mixing.mix_sources(documents)
    out = mixing.taken_words(sized, spans).collect()
    assert len(out) == len(rows)
    sizes: dict = {}
    for _, text, source, _, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = plain_targets(sizes, mixing.WEIGHTS, 3)
    taken = Counter()
    source_of = {r[0]: r[2] for r in rows}
    for row in out:
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source]
        assert row.target == pytest.approx(target[source])
        assert row.taken <= 3 * row.size
        taken[source] += row.taken
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 1 + 0.01 * wanted
    again = mixing.taken_words(*mixing.mix_sources(documents)).collect()
    assert sorted(again) == sorted(out)

    size_of = {r.doc_id: r.size for r in out}
    assert all(r.start >= 0 and 0 < r.length <= size_of[r.doc_id] - r.start for r in spans.collect())
    # At most two documents of each source are cut.
    assert sum(r.size > 0 and r.taken % r.size > 0 for r in out) <= 2 * len(sizes)


def test_sources_smaller_than_a_block_meet_their_targets(spark):
    sizes = {"a": 60_000, "b": 7, "c": 130, "d": 1100, "e": 2500, None: 40}
    rows = [(i, "word " * 10, "a", None, None) for i in range(6000)]
    for source, size in list(sizes.items())[1:]:
        rows += [(len(rows) + i, "word", source, None, None) for i in range(size)]
    documents = spark.createDataFrame(rows, SCHEMA)
    # Blocks of about a thousand words.
    sized, spans = mixing.mix_sources(documents, blocks=64)
    taken = mixing.taken_words(sized, spans)
    found = {r[0]: r[1] for r in taken.groupBy("source").agg(F.sum("taken")).collect()}
    target = plain_targets(sizes, mixing.WEIGHTS, 3)
    assert target["b"] == 21
    for source, wanted in target.items():
        assert abs(found[source] - wanted) <= 0.5
    assert taken.where("taken > 3 * size").count() == 0
    assert {r.shard for r in spans.select("shard").distinct().collect()} == set(range(8))


def test_rows_with_one_id_are_mixed_apart(spark):
    rows = [(7, "a b c", "s", None, None), (7, "a b c", "s", None, None), (7, "d " * 50, "s", None, None)]
    rows += [(None, "e f", "s", None, None), (None, None, "s", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.monotonically_increasing_id())
    sized, spans = mixing.mix_sources(documents, key="row")
    out = mixing.taken_words(sized, spans, key="row").collect()
    assert sorted((r.size, r.taken) for r in out) == [(0, 0), (2, 2), (3, 3), (3, 3), (50, 50)]


def test_mix_of_nothing(spark):
    documents = spark.createDataFrame([(1, None, "a", None, None)], SCHEMA)
    for rows in (documents, documents.limit(0)):
        sized, spans = mixing.mix_sources(rows)
        assert sized.count() == rows.count()
        assert spans.count() == 0


def plain_seats(words: dict, block: int, shards: int) -> Counter:
    """Blocks per source and shard, given out one by one to the highest quotient."""
    house = max(1, sum(words.values()) // block)
    seats = Counter()
    quotas = Counter()
    for place in range(house):
        open_ = [n for n in words if seats[n] * block < words[n]]
        best = min(open_, key=lambda n: (-Fraction(words[n], 2 * seats[n] + 1), n is None, n or ""))
        quotas[best, place * shards // house] += 1
        seats[best] += 1
    return quotas


@pytest.mark.parametrize("block", [1, 7, 100, 5000])
def test_quotas_equal_plain_apportionment(spark, block):
    words = {"a": 911, "b": 911, None: 340, "c": 77, "d": 3, "e": 0, "f": 49}
    rows = [(source, count, block) for source, count in words.items()]
    targets = spark.createDataFrame(rows, "source string, words long, block_words long")
    won = mixing.apportion(targets, 8)
    found = {(r.source, r.shard): r["count"] for r in won.groupBy("source", "shard").count().collect()}
    assert found == plain_seats({n: w for n, w in words.items() if w}, block, 8)

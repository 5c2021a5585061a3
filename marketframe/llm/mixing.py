"""Mixing of sources to target weights by Sainte-Lague apportionment.

The mix is cut into equal blocks of words. Sources win blocks by their highest
quotients ``target / (2 n + 1)``, which gives each source a whole number of blocks.
The order in which blocks are won keeps every stretch of it in proportion, so each
output shard gets the blocks of one stretch: its own quotas follow the targets too.

A source's documents are laid end to end in a seeded order and closed to a ring. Its
blocks follow each other on the ring from a seeded place on, so all of it is taken once
before any is repeated. What the whole blocks leave to the target is one last span, so
every source meets its target to the word, however small it is beside a block. What a
source gives is then a random set of documents, all of them whole but for the two where
the taking starts and ends.

Everything runs on per-source and per-block tables whose sizes are set by the
number of sources and blocks; documents are only read, measured and joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.tables import keep

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCKS = 100_000
SHARDS = 8
# Documents of a source are laid end to end inside this many hash buckets.
_BUCKETS = 1024


def count_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, size``: one row per source.

    Sources in order of their names, null last, take ``weights`` in turn and share
    the sum of all sizes. A target stops at ``max_repeats`` times its source's size,
    and what it leaves is shared by the others by weight. Sorted by how soon they
    reach that limit, the sources up to some point are full and the rest share one
    level; running sums find it without iterating.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = totals.withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    ).withColumn("_limit", (F.col("source_size") * max_repeats).cast("double"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    level = left / F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # The first source that its share would not fill, and so all after it, are open.
    ranked = ranked.withColumn(
        "_open", F.when(level * F.col("_weight") <= F.col("_limit"), level)
    ).withColumn(
        "_level",
        F.first("_open", ignorenulls=True).over(
            by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )
    share = F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))
    return ranked.select("source", "source_size", F.least("_limit", share).alias("target"))


def apportion(targets: DataFrame, shards: int) -> DataFrame:
    """``source, seat, shard``: one row per block that a source wins, numbered from 0.

    ``targets`` has ``source``, ``words``, its target in whole words, and in each row
    ``block_words``, the length of a block. As many blocks are given as fit in all targets
    together, each to the source with the highest quotient ``words / (2 seats + 1)``, ties
    to the first by name. No source is offered a block that would lie wholly beyond its
    target. Shards take equal stretches of the blocks in the order they are won.
    """
    begun = F.ceil(F.col("words") / F.col("block_words"))
    fitting = F.floor(F.sum("words").over(Window.partitionBy()) / F.col("block_words"))
    seats = (
        targets.where("words > 0")
        .withColumn("house", F.greatest(F.lit(1), fitting))
        .withColumn("seat", F.explode(F.sequence(F.lit(0).cast("long"), begun - 1)))
    )
    order = Window.orderBy(
        F.desc(F.col("words") / (2 * F.col("seat") + 1)), F.col("source").asc_nulls_last(), "seat"
    )
    won = seats.withColumn("place", F.row_number().over(order) - 1).where("place < house")
    shard = F.floor(F.col("place") * shards / F.col("house")).cast("int")
    return won.select("source", "seat", shard.alias("shard"))


def _lay_out(sized: DataFrame, key: str, seed: int) -> DataFrame:
    """Adds ``first``: the words of the document's source that stand before it."""
    drawn = F.xxhash64("doc_id", F.lit(seed))
    bucketed = sized.withColumn("_bucket", F.pmod(drawn, F.lit(_BUCKETS)))
    sums = bucketed.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    ahead = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("_words")
    offsets = sums.select(F.col("source").alias("_source"), F.col("_bucket").alias("_b"), ahead.alias("_ahead"))
    inside = Window.partitionBy("source", "_bucket").orderBy("doc_id", "size", key)
    inside = inside.rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b"))
    return (
        bucketed.withColumn("_upto", F.sum("size").over(inside))
        .join(offsets, same)
        .withColumn("first", F.col("_ahead") + F.col("_upto") - F.col("size"))
        .drop("_bucket", "_upto", "_source", "_b", "_ahead")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    blocks: int = BLOCKS,
    shards: int = SHARDS,
    seed: int = 0,
    key: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """``(sized, spans)``: every document's size and target, and what the mix takes.

    ``sized`` has ``doc_id, source, size, source_size, target``. ``spans`` has
    ``doc_id, start, length, shard``: the words ``start`` to ``start + length - 1`` of
    a document, one row for each time they are taken. A null text has no words and
    gives no spans; null is a source of its own; an empty table gives two empty ones.
    Where ids repeat or are null, ``key`` names a column that tells the rows apart;
    ``sized`` then has it too, and ``spans`` has it in place of ``doc_id``.
    """
    names = dict.fromkeys([key, "doc_id", "source"])
    sized = keep(documents.select(*names, count_words(F.col("text")).alias("size")), "mix-sizes")
    length = F.greatest(F.lit(1), F.ceil(F.sum("size") / blocks)).cast("long")
    drawn = F.xxhash64("source", F.lit(seed))
    targets = source_targets(sized, weights, max_repeats).crossJoin(
        F.broadcast(sized.groupBy().agg(length.alias("block_words")))
    )
    targets = keep(
        targets.withColumn("words", F.round("target").cast("long"))
        .withColumn("from", F.when(F.col("source_size") > 0, F.pmod(drawn, F.col("source_size"))))
        .withColumn("last_shard", F.pmod(drawn, F.lit(shards)).cast("int")),
        "mix-targets",
    )
    named = targets.withColumnRenamed("source", "_source")
    of_source = F.col("source").eqNullSafe(F.col("_source"))

    # ``at`` is where a document stands in what its source gives, once for each time
    # around the ring.
    laid = (
        _lay_out(sized.where("size > 0"), key, seed)
        .join(named, of_source)
        .drop("_source")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats))))
        .withColumn("at", F.col("first") + F.col("turn") * F.col("source_size") - F.col("from"))
        .withColumn("begin", F.greatest(F.lit(0), "at"))
        .withColumn("end", F.least(F.col("at") + F.col("size"), "words"))
        .where("begin < end")
    )
    parts = laid.withColumn(
        "place", F.explode(F.expr("sequence(begin div block_words, (end - 1) div block_words)"))
    )
    seats = apportion(targets, shards).withColumnRenamed("source", "_source")
    begin = F.greatest("begin", F.col("place") * F.col("block_words"))
    end = F.least("end", (F.col("place") + 1) * F.col("block_words"))
    spans = parts.join(seats, of_source & (F.col("place") == F.col("seat")), "left").select(
        key,
        (begin - F.col("at")).alias("start"),
        (end - begin).alias("length"),
        F.coalesce("shard", "last_shard").alias("shard"),
    )
    whole = sized.join(named.select("_source", "source_size", "target"), of_source).drop("_source")
    return whole, spans


def taken_words(sized: DataFrame, spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """``sized`` with ``taken``, the words the mix takes of each document, repeats counted,
    and ``shards``, the output shards they go to, in order."""
    taken = spans.groupBy(key).agg(
        F.sum("length").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards")
    )
    return sized.join(taken, key, "left").withColumns(
        {"taken": F.coalesce("taken", F.lit(0)), "shards": F.coalesce("shards", F.array().cast("array<int>"))}
    )


def whole_copies(sized: DataFrame, spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, copies``: how often each document is taken when none is cut.

    The one or two documents of a source that ``spans`` cut are taken whole or left, by
    whichever brings the source nearest to its target. A source of which anything is
    taken keeps at least one document. Documents without copies are left out.
    """
    taken = taken_words(sized, spans, key).where("taken > 0")
    taken = taken.select("source", key, "size", F.floor(F.col("taken") / F.col("size")).alias("copies"), "taken")
    whole = F.col("copies") * F.col("size")
    cut = F.when(F.col("taken") > whole, F.struct("size", F.col(key).alias("key")))
    sources = taken.groupBy("source").agg(
        F.sum(whole).alias("whole"), F.sum("taken").alias("taken"), F.array_sort(F.collect_list(cut)).alias("cut")
    )

    def words(documents: Column) -> Column:
        return F.aggregate(documents, F.col("whole"), lambda n, document: n + document["size"])

    choices = F.array(F.slice("cut", 1, 0), F.slice("cut", 1, 1), F.slice("cut", 2, 1), F.col("cut"))
    ranked = F.transform(
        F.filter(choices, lambda c: words(c) > 0),
        lambda c: F.struct(F.abs(words(c) - F.col("taken")).alias("off"), c.alias("documents")),
    )
    added = sources.select(F.explode(F.array_min(ranked)["documents"]["key"]).alias(key), F.lit(1).alias("added"))
    copies = F.col("copies") + F.coalesce("added", F.lit(0))
    return taken.join(added, key, "left").select(key, copies.alias("copies")).where("copies > 0")

"""Placement of documents on shards by a weighted hash tree.

Shards hang under racks, racks under regions. A document descends from the root:
at each level every child draws an exponential variate from a hash of the document
and the child's name, divided by the child's weight, and the smallest draw wins. A
child wins in proportion to its weight, and a draw depends on nothing else, so a
change of weight moves documents only into or out of the subtree that changed.

Placement is a column expression: no shuffle, no lookup table, no state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered inside this many hash buckets per shard; their counts, one row
# per shard and bucket, are what the offsets are computed from.
SLOT_BUCKETS = 1024


@dataclass(frozen=True)
class Shard:
    """A shard's place in the tree and its weight (its share of the rows)."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def grid(shards: int, racks: int = 2, per_rack: int = 2, base: int = 8) -> list[Shard]:
    """``base`` shards in regions of ``racks`` x ``per_rack``; each further shard is a
    region of its own, so that adding it moves rows into it and nowhere else."""
    region = racks * per_rack
    return [
        Shard(n, f"region-{n // region}", f"rack-{n // per_rack}")
        if n < base
        else Shard(n, f"region-of-{n}", f"rack-of-{n}")
        for n in range(shards)
    ]


def _draw(key: Column, child: str, weight: float) -> Column:
    """An exponential variate of rate ``weight`` fixed by ``key`` and ``child``."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 11)
    return -F.log((bits + 0.5) / F.lit(float(1 << 53))) / F.lit(float(weight))


def _descend(key: Column, shards: list[Shard], levels: tuple[str, ...]) -> Column:
    if not levels:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for shard in shards:
        children.setdefault(str(getattr(shard, levels[0])), []).append(shard)
    below = {name: _descend(key, members, levels[1:]) for name, members in children.items()}
    if len(below) == 1:
        return next(iter(below.values()))
    draws = {
        name: _draw(key, f"{levels[0]}/{name}", sum(s.weight for s in members))
        for name, members in children.items()
    }
    least = F.least(*draws.values())
    *others, last = below
    place = below[last]
    for name in reversed(others):
        place = F.when(draws[name] == least, below[name]).otherwise(place)
    return place


def place(key: Column, shards: list[Shard]) -> Column:
    """The shard number of ``key``; shards of weight 0 take nothing.

    Equal keys share a shard, and null is a key like any other.
    """
    used = [s for s in shards if s.weight > 0]
    if not used:
        raise ValueError("no shard has a positive weight")
    filled = F.coalesce(key.cast("string"), F.lit("null key"))
    return _descend(filled, used, ("region", "rack", "number")).cast("int")


def number_slots(placed: DataFrame, key: str, shard: str, slot: str) -> DataFrame:
    """Adds ``slot``: positions from 0 without gaps in each shard.

    A shard's rows are numbered inside hash buckets of their key, and the buckets'
    counts give each bucket's first slot, so that no task holds a whole shard.
    """
    bucketed = placed.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(SLOT_BUCKETS)))
    counts = bucketed.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(shard).orderBy("_bucket")) - F.col("_n")
    offsets = counts.select(shard, "_bucket", before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key))
    # One row per shard and bucket: the size of this side is fixed by the tree.
    return (
        bucketed.withColumn("_inside", inside)
        .join(F.broadcast(offsets), [shard, "_bucket"])
        .withColumn(slot, F.col("_before") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_before")
    )


def shard_documents(documents: DataFrame, shards: list[Shard], grown: list[Shard]) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` of every document.

    ``grown_shard`` is the place under the tree ``grown``. ``size`` is the text's
    UTF-8 bytes plus one; a null text counts as empty. Repeated ids share a shard
    and get slots of their own. Other columns are ignored.
    """
    raw = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    placed = documents.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        place(F.col("doc_id"), shards).alias("shard"),
        place(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return number_slots(placed, "doc_id", "shard", "slot")

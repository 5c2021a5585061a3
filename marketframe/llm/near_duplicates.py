"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join runs in four steps:

1. Every document becomes the set of its shingles' hashes and a few band keys, each
   made of the smallest hashes under some permutations. Documents with equal sets
   are one from here on.
2. Documents that share a band key may be similar. They are linked to the smallest
   one of the key, and the components of these links hold every similar pair.
3. In a component larger than a tile, every document first meets a few pivots of
   about its size. Their links join most of a large group of copies, and documents
   that are joined need no comparison with each other.
4. Inside a component, documents are ordered by set size and cut into tiles. A tile
   meets only tiles whose sizes can reach the similarity asked for. There, bitmaps
   of hashed shingles bound each overlap from above by counting bits, and only pairs
   within the bound have their sorted sets intersected.
5. The links found this way give the final components.

A pair at a similarity of 0.8 shares no band key with a probability below one in a
hundred million; more similar pairs are safer still. All else is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.tables import keep
from marketframe.llm.words import find_words, mix, slices, windows

SHINGLE = 5
# Similarity as a whole percentage, so that comparisons are exact.
PERCENT = 80
BANDS = 48
ROWS = 5
# Documents of a tile; two tiles and their sets are held at once.
TILE = 1000
# Documents of each size band of a large component that all of its like meet first.
PIVOTS = 16

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: each text's distinct shingles, sorted, end to end.

    Letters A to Z count as a to z. A text with fewer words than a shingle has its
    whole sequence as its only one, and a text without words has none.
    """
    found = find_words(texts, lower=True)
    words = found.hashes()
    hashes, places = windows(words, found.first, shingle)
    owners = found.owners()[places]
    for n in range(1, shingle):
        short = np.flatnonzero(found.counts == n)
        if len(short):
            rolled, starts = windows(words, found.first, n)
            kept = np.isin(starts, found.first[short])
            hashes = np.concatenate([hashes, rolled[kept] + np.uint64(n)])
            owners = np.concatenate([owners, found.owners()[starts[kept]]])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[fresh], owners[fresh]
    return hashes, np.searchsorted(owners, np.arange(found.texts + 1))


def band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each nonempty set: hashes of ``ROWS`` minima."""
    # The upper halves decide the minima; they are multiplied in 32 bits.
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(first) - 1, BANDS), np.uint64)
    for i, seed in enumerate(_SEEDS):
        permuted = short * np.uint32(seed & np.uint64(0xFFFFFFFF))
        permuted ^= permuted >> np.uint32(15)
        permuted *= np.uint32(0x9E3779B1)
        lows = np.minimum.reduceat(permuted, first[:-1])
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] + lows + np.uint64(i))
    return keys


def describe(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands`` of every document's whole text."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            hashes, first = shingle_sets(batch.column("text"), shingle)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            bands = np.zeros((len(counts), BANDS), np.uint64)
            sums = np.zeros((len(counts), 2), np.uint64)
            if len(full):
                starts = first[:-1][full]
                bands[full] = band_keys(hashes, np.append(starts, len(hashes)))
                sums[full, 0] = np.add.reduceat(hashes, starts)
                sums[full, 1] = np.add.reduceat(mix(hashes), starts)
            offsets = pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts.astype(np.int64)),
                    pa.array([row.tobytes() for row in sums], pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        described, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the bits that its hashes name; about twice as many as the largest
    set has members, so that the count of bits stays telling."""
    bits = 64 << max(0, int(2 * max(map(len, sets)) // 64).bit_length())
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, hashes in zip(maps, sets, strict=True):
        named = np.zeros(bits, np.uint8)
        named[(hashes & np.uint64(bits - 1)).astype(np.int64)] = 1
        row[:] = np.packbits(named).view(np.uint64)
    return maps


def similar_links(
    ids: np.ndarray, sets: list[np.ndarray], own: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that join all similar documents of a tile, or of two tiles.

    ``own`` tells the documents of the first tile. Pairs that earlier links already
    join are skipped, so that a thousand copies take a thousand comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    maps = _bitmaps(sets)
    bits = np.bitwise_count(maps).sum(axis=1)
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids)):
        later = np.arange(i + 1, len(ids))
        if own.any() and not own.all():
            later = later[own[later] != own[i]]
        # An intersection of t percent of the union is at least 100 + t parts of both sizes.
        needed = percent * (sizes[i] + sizes[later])
        within = (100 + percent) * np.minimum(sizes[i], sizes[later]) >= needed
        later, needed = later[within & (group[later] != group[i])], needed[within & (group[later] != group[i])]
        if not len(later):
            continue
        # Bits set in one map only stand for shingles that the other set lacks.
        common = np.bitwise_count(maps[later] & maps[i]).sum(axis=1)
        lacking = np.maximum(sizes[i] - (bits[i] - common), 0)
        bound = np.minimum(lacking, sizes[later] - (bits[later] - common))
        for j in later[(100 + percent) * bound >= needed]:
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _candidates(described: DataFrame) -> DataFrame:
    """``node, component``: documents that may have a similar one, by components."""
    banded = described.select("doc_id", F.posexplode("bands").alias("band", "key"))
    first = banded.groupBy("band", "key").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n"))
    met = banded.join(first.where("n > 1").drop("n"), ["band", "key"]).where("doc_id <> low")
    return connected_components(met.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))


def _parts(large: DataFrame, tile: int, *keys: str) -> DataFrame:
    """``keys, parts``: how many tiles the documents that share ``keys`` fill."""
    return large.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts"))


def _small_tiles(counted: DataFrame, tile: int) -> DataFrame:
    """Components of at most ``tile`` documents, gathered in tiles by hash."""
    total = F.greatest(F.lit(1), F.ceil(F.lit(counted.count() / tile)))
    return counted.where(F.col("members") <= tile).select(
        "node",
        "component",
        F.concat(F.lit("s"), F.pmod(F.xxhash64("component"), total).cast("string")).alias("tile"),
        F.lit(True).alias("first"),
    )


def _pivot_tiles(large: DataFrame, tile: int) -> DataFrame:
    """Tiles of one size band's documents with the pivots of that band and the next ones.

    ``large`` has ``node, component, band``. A band's pivots are the smallest ids of
    its hash buckets. They come first in every tile, so only they are compared.
    """
    parts = _parts(large, tile, "component", "band")
    name = F.concat_ws(".", F.lit("p"), "component", "band", "part").alias("tile")
    members = large.join(parts, ["component", "band"]).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    )
    bucket = F.pmod(F.xxhash64("node"), F.lit(PIVOTS)).alias("bucket")
    pivots = (
        large.groupBy("component", "band", bucket)
        .agg(F.min("node").alias("node"))
        .withColumn("band", F.explode(F.array(*[F.col("band") + step for step in (-1, 0, 1)])))
        .join(parts, ["component", "band"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    return members.select("node", "component", name, F.lit(False).alias("first")).union(
        pivots.select("node", "component", name, F.lit(True).alias("first"))
    )


def _mark_core(large: DataFrame, links: DataFrame) -> DataFrame:
    """``large`` with ``core``: whether ``links`` join the document to the largest group
    of its component."""
    groups = connected_components(links).withColumnRenamed("component", "group")
    grouped = large.join(groups, "node", "left")
    sizes = grouped.where("group is not null").groupBy("component", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("component").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    core = F.coalesce(F.col("group") == F.col("largest"), F.lit(False)).cast("int")
    return grouped.join(largest, "component", "left").select("node", "component", "band", core.alias("core"))


def _paired_tiles(large: DataFrame, tile: int) -> DataFrame:
    """Pairs of tiles of large components; ``first`` tells a pair's first tile.

    ``large`` has ``node, component, band, core``. Each band's documents are cut into
    tiles by hash, those of the core apart, and meet the tiles of their own band and
    the next ones. Two tiles of the core never meet, since links join them already.
    """
    parts = _parts(large, tile, "component", "band", "core")
    beside = parts.select(
        "component",
        F.explode(F.array(*[F.lit(step) for step in (-1, 0, 1)])).alias("step"),
        F.col("band").alias("other_band"),
        F.col("core").alias("other_core"),
        F.col("parts").alias("other_parts"),
    ).withColumn("band", F.col("other_band") - F.col("step"))
    met = (
        large.join(parts, ["component", "band", "core"])
        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .join(beside, ["component", "band"])
        .where(F.col("core") + F.col("other_core") < 2)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
    )
    here = F.struct(F.col("band").alias("b"), F.col("core").alias("c"), F.col("mine").alias("t"))
    there = F.struct(F.col("other_band").alias("b"), F.col("other_core").alias("c"), F.col("other").alias("t"))
    pair = [F.col("component"), *[end[k] for end in (F.least(here, there), F.greatest(here, there)) for k in "bct"]]
    return met.select(
        "node",
        "component",
        F.concat_ws(".", *[c.cast("string") for c in pair]).alias("tile"),
        (here <= there).alias("first"),
    )


def _compare(documents: DataFrame, tiles: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``a, b``: links that join the similar documents of every tile."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["component", "doc_id"])
        hashes, bounds = shingle_sets(pa.array(group["text"], pa.large_string()), shingle)
        sets = np.split(hashes, bounds[1:-1])
        ids, first = group["doc_id"].to_numpy(), group["first"].to_numpy()
        cuts = np.flatnonzero(np.diff(group["component"], prepend=-1, append=-1))
        links = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            links += similar_links(ids[a:b], sets[a:b], first[a:b], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    texts = documents.select("doc_id", "text").join(tiles, F.col("doc_id") == F.col("node")).drop("node")
    return texts.groupBy("tile").applyInPandas(compare, "a long, b long")


def similar_components(
    documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, tile: int = TILE
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked when their distinct shingles' intersection is at least
    ``percent`` of the union; ``component_id`` is the smallest id that links reach,
    the document's own included. A null text, or one without words, has no shingles
    and no links. ``doc_id`` is a long; repeated ids are treated as one document.
    """
    described = keep(describe(documents, shingle), "shingles")
    copies = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("same"))
    sole = described.join(copies, F.col("doc_id") == F.col("same"), "left_semi")
    candidates = keep(_candidates(sole), "candidates")

    members = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    counted = candidates.join(members, "component")
    # Size bands a quarter apart: similar documents stand in the same or in the next one.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(1.25))).cast("int")
    large = keep(
        counted.where(F.col("members") > tile)
        .join(described.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
        .select("node", "component", band.alias("band"))
        .distinct(),
        "large-components",
    )
    to_pivots = keep(_compare(documents, _pivot_tiles(large, tile), shingle, percent), "pivot-links")
    marked = keep(_mark_core(large, to_pivots), "marked-components")
    tiles = _small_tiles(counted, tile).union(_paired_tiles(marked, tile))
    joined = connected_components(_compare(documents, tiles, shingle, percent).union(to_pivots))
    final = copies.join(joined, F.col("same") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "same").alias("component_id")
    )
    return described.join(final, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )

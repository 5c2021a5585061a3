"""Exact top-k search by inner product with M-trees.

Vectors are rounded to integers, so that scores and ties are exact. Lifted by one
coordinate to a common length, a vector with a larger inner product with a query is
a nearer one, which makes the search metric.

Rows are dealt to blocks. A block's M-tree keeps pages of vectors below two levels of
nodes: a node knows its routing vector, its covering radius and the distance to its
parent's routing vector.
A search visits nodes best first and stops when no remaining node can hold a better
row than the k-th found; the stored distances rule out nodes and rows by the triangle
inequality before their own distance is computed. Every row is sent once, to its block, whose tree is
built once; all queries then stream past it, and the blocks' best rows are merged per
query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
ROWS_PER_BLOCK = 20_000
PAGE = 256
FANOUT = 16
# No score of vectors up to this squared length leaves 64 bits.
LONGEST = 2.0**62
# Slack for rounding in distances; scores themselves are whole numbers.
_SLACK = 1e-6


class MTree:
    """An M-tree of two levels of pages over integer vectors, for inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float, page: int = PAGE, fanout: int = FANOUT):
        """``length`` is at least the Euclidean length of every vector."""
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.length = length
        lifted = self._lift(self.vectors)
        leaves = _split(lifted, page)
        routes = np.array([lifted[leaf].mean(axis=0) for leaf in leaves])
        centres, reaches, self.nodes = [], [], []
        for members in _split(routes, fanout):
            centre = routes[members].mean(axis=0)
            children = []
            for leaf in members:
                to_route = _distances(lifted[leaves[leaf]], routes[leaf])
                near = np.argsort(to_route)
                children.append((routes[leaf], to_route.max(), leaves[leaf][near], to_route[near]))
            to_centre = _distances(routes[members], centre)
            radius = max(d + child[1] for d, child in zip(to_centre, children, strict=True))
            centres.append(centre)
            reaches.append(radius)
            radii = np.array([child[1] for child in children])
            self.nodes.append((routes[members], radii, to_centre, children))
        self.centres, self.reaches = np.array(centres), np.array(reaches)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        real = vectors.astype(np.float64)
        rest = np.sqrt(np.maximum(self.length**2 - (real**2).sum(axis=1), 0))
        return np.column_stack([real, rest])

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)`` but for the query's own row; ties to smaller ids."""
        at = np.append(query.astype(np.float64), 0.0)
        fixed = float(at @ at) + self.length**2
        best: list[tuple[int, int]] = []
        reach = np.inf

        distances = _distances(self.centres, at)
        bounds = np.maximum(distances - self.reaches, 0)
        queue = [(b, i, -1, d) for i, (b, d) in enumerate(zip(bounds.tolist(), distances.tolist(), strict=True))]
        heapq.heapify(queue)
        while queue:
            bound, node, leaf, distance = heapq.heappop(queue)
            if bound > reach:
                break
            routes, radii, to_centre, children = self.nodes[node]
            if leaf < 0:
                # The parent's distance bounds each child's without computing it.
                open_ = np.flatnonzero(np.abs(distance - to_centre) - radii <= reach)
                for child, d in zip(open_, _distances(routes[open_], at), strict=True):
                    nearest = max(0.0, d - radii[child])
                    if nearest <= reach:
                        heapq.heappush(queue, (nearest, node, int(child), float(d)))
                continue
            _, _, rows, to_route = children[leaf]
            low, high = np.searchsorted(to_route, (distance - reach, distance + reach + _SLACK))
            rows = rows[low:high]
            rows = rows[self.ids[rows] != query_id]
            scores = self.vectors[rows] @ query
            if len(rows) > k:
                top = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[top], scores[top]
            best += zip((-scores).tolist(), self.ids[rows].tolist(), strict=True)
            best = sorted(best)[:k]
            if len(best) == k:
                # Rows as far as the k-th may still win a tie.
                reach = np.sqrt(max(0.0, fixed + 2 * best[-1][0])) * (1 + _SLACK) + _SLACK
        return [(-score, row) for score, row in best]


def _distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - point) ** 2).sum(axis=1))


def _split(points: np.ndarray, page: int) -> list[np.ndarray]:
    """Pages of at most ``page`` near points: halves by the nearer of two far points."""
    pages, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= page:
            pages.append(rows)
            continue
        far = rows[_distances(points[rows], points[rows[0]]).argmax()]
        other = rows[_distances(points[rows], points[far]).argmax()]
        lean = _distances(points[rows], points[far]) - _distances(points[rows], points[other])
        half = np.argsort(lean, kind="stable")
        cut = min(max(int((lean < 0).sum()), len(rows) // 4), len(rows) - len(rows) // 4)
        open_ += [rows[half[:cut]], rows[half[cut:]]]
    return pages


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector array<long>``: components times ``scale``, rounded down.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    real = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound).select(
        "vec_id", F.transform(real, lambda x: F.floor(x * scale)).alias("vector")
    )


def _search_block(length: float, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows of one block for each query: first come its rows, then the queries."""
    held, tree = [], None
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
        rows = len(ids) - batch.column("asks").true_count
        if rows:
            held.append((ids[:rows], vectors[:rows]))
        if rows == len(ids) or not held:
            continue
        if tree is None:
            tree = MTree(*map(np.concatenate, zip(*held, strict=True)), length)
        found = [
            (query, row, score)
            for query, vector in zip(ids[rows:].tolist(), vectors[rows:], strict=True)
            for score, row in tree.search(query, vector, k)
        ]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def top_k(
    embeddings: DataFrame, is_query: Column, k: int = 10, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product
    with each query, the query's own row left out.

    ``is_query`` picks the queries by ``vec_id``. Ties go to the smaller ``vec_id``. A
    table with fewer rows gives them all; without queries or rows there is no result.
    A vector shorter than others counts as if it ended in zeros. Vectors so long that
    their scores could leave 64 bits take no part. Ids are unique.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = whole_vectors(embeddings).withColumn("squared", squared).where(F.col("squared") < LONGEST)
    count, longest, width = rows.agg(F.count(F.lit(1)), F.max("squared"), F.max(F.size("vector"))).first()
    blocks = -(-count // rows_per_block) or 1
    length = float(np.sqrt(longest or 0.0)) * (1 + 1e-12) + 1e-9

    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector"))
    even = rows.select("vec_id", F.concat("vector", missing).alias("vector"))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    data = even.select("*", F.lit(False).alias("asks"), block.alias("block"))
    asked = even.where(is_query).select("*", F.lit(True).alias("asks"), every.alias("block"))
    found = (
        data.union(asked)
        .repartitionById(blocks, "block")
        .sortWithinPartitions("asks")
        .mapInArrow(partial(_search_block, length, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

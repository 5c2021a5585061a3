"""Hard negatives: for an anchor and a row like it, the best rows of other labels that
score almost as high.

Scores are inner products of whole-number vectors. Most rows are ruled out by binary
codes: a rotated vector's signs, with the vector's component along them (its alignment),
give an estimate of any inner product by counting bits, and by Cauchy-Schwarz the part
that the signs do not explain can change it by no more than the product of two lengths.
What is left of a vector gets signs of its own, a few times over, so the interval narrows
step by step for the rows still in question. Those that stay are scored exactly.

Rows are dealt to blocks once per pass and anchors visit every block. A block holds at
least as many rows as there are anchors, up to a limit, so that the anchors' copies do
not outnumber the rows. The first pass finds each anchor's positives, the second one the
negatives within reach of their scores; each block sends on no more than the best few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.tables import keep

SCALE = 256
LEVELS = 4
ROWS_PER_BLOCK = (4_096, 100_000)
_PLANES = 8
# Relative slack for rounding in estimates; scores themselves are whole numbers.
_SLACK = 1e-9

Bands = list[tuple[float, float]]


def rotation(width: int) -> np.ndarray:
    """A fixed rotation, which spreads every vector over all of its components."""
    return np.linalg.qr(np.random.default_rng(0).standard_normal((width, width)))[0]


def _pack(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class CodedRows:
    """Rows of whole numbers with their binary codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, turn: np.ndarray):
        self.ids, self.labels, self.vectors, self.turn = ids, labels, vectors, turn
        self.root = np.sqrt(vectors.shape[1])
        rest = vectors @ turn
        self.lengths = np.sqrt((rest**2).sum(axis=1))
        self.codes, self.alignments, self.rests = [], [], []
        for _ in range(LEVELS):
            signs = rest > 0
            alignment = np.abs(rest).sum(axis=1) / self.root
            rest -= np.where(signs, 1, -1) * (alignment / self.root)[:, None]
            self.codes.append(_pack(signs))
            self.alignments.append(alignment)
            self.rests.append(np.sqrt((rest**2).sum(axis=1)))

    def best(self, query: np.ndarray, rows: np.ndarray, bands: Bands, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(ids, scores)`` of the ``k`` best of ``rows`` in each band of scores, both
        ends included; ties go to smaller ids."""
        at = query @ self.turn
        length = np.sqrt(at @ at)
        low = at.min()
        step = (at.max() - low) / (2**_PLANES - 1) or 1.0
        steps = np.rint((at - low) / step).astype(np.int64)
        lost = np.sqrt(((at - low - step * steps) ** 2).sum())
        planes = [_pack((steps >> b & 1).astype(bool)[None])[0] for b in range(_PLANES)]

        estimate, spread = np.zeros(len(rows)), np.zeros(len(rows))
        for codes, alignments, rests in zip(self.codes, self.alignments, self.rests, strict=True):
            code, alignment = codes[rows], alignments[rows]
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
            counted = sum(np.bitwise_count(code & p).sum(axis=1, dtype=np.int64) << b for b, p in enumerate(planes))
            along = (low * (2 * ones - len(at)) + step * (2 * counted - steps.sum())) / self.root
            estimate = estimate + alignment * along
            spread = spread + alignment * lost
            across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - lost, 0) ** 2, 0))
            margin = spread + rests[rows] * across + _SLACK * (1 + length * self.lengths[rows])
            lower, upper = estimate - margin, estimate + margin
            open_ = np.zeros(len(rows), bool)
            for least, most in bands:
                sure = lower[(lower >= least) & (upper <= most)]
                if len(sure) >= k:
                    least = np.partition(sure, len(sure) - k)[len(sure) - k]
                open_ |= (upper >= least) & (lower <= most)
            rows, estimate, spread = rows[open_], estimate[open_], spread[open_]

        ids, scores = self.ids[rows], self.vectors[rows] @ query
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        inside = [np.flatnonzero((scores >= least) & (scores <= most))[:k] for least, most in bands]
        return [(ids[i], scores[i]) for i in inside]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


Answer = Callable[[CodedRows, dict], Iterator[tuple]]


def _visit(batches: Iterator[pa.RecordBatch], width: int, answer: Answer, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Answers of the anchors of each block; a block's rows come before its anchors."""
    turn = rotation(width)
    block, held, rows = None, [], None
    for batch in batches:
        kinds = batch.column("block").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(kinds)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(kinds)], strict=True):
            part = batch.slice(i, j - i)
            if kinds[i] // 2 != block:
                block, held, rows = kinds[i] // 2, [], None
            columns = [part.column(c).to_numpy() for c in ("vec_id", "label")]
            if not kinds[i] % 2:
                # Rows are sorted by id; of those that share one, the first counts.
                last = held[-1][0][-1:] if held else columns[0][:0]
                before = np.append(last, columns[0])
                new = np.append(np.ones(1 - len(last), bool), before[1:] != before[:-1])
                if new.any():
                    held.append([c[new] for c in (*columns, _matrix(part.column("vector"), width))])
                continue
            if not held:
                continue
            if rows is None:
                rows = CodedRows(*(np.concatenate(c) for c in zip(*held, strict=True)), turn)
            anchors = part.select(["vec_id", "label", "scores"]).to_pylist()
            found = [
                row
                for anchor, vector in zip(anchors, _matrix(part.column("vector"), width), strict=True)
                for row in answer(rows, anchor | {"vector": vector})
            ]
            arrays = [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=False)]
            if arrays:
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = SCALE,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, label, embedding``; ``is_anchor`` picks anchors by
    ``vec_id``. Components are multiplied by ``scale`` and rounded down. An anchor's
    positives are the best other rows of its label. Each is returned with the best rows of
    other labels whose score is at most its own and at least ``least_percent`` percent of
    it; a positive without any is absent. Ties go to smaller ids.

    Rows without an id, a label or a vector, or whose vector is empty or holds a null or
    non-finite component, take no part. Of rows that share an id, the one with the smallest
    label and vector counts. Shorter vectors count as ending in zeros. Components so large
    that a score could leave 64 bits are an error.
    """
    real = F.transform("embedding", lambda x: x.cast("double") * scale)
    sound = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    sound = embeddings.where(named & (F.size("embedding") > 0) & sound)
    counts = sound.agg(
        F.count(F.lit(1)),
        F.count_if(is_anchor),
        F.max(F.size("embedding")),
        F.max(F.array_max(F.transform(real, lambda x: F.abs(x)))),
    ).first()
    width = counts[2] or 1
    if width * ((counts[3] or 0.0) + 1) ** 2 >= 2.0**62:
        raise ValueError("components are too large for whole-number scores")
    per_block = min(max(counts[1], ROWS_PER_BLOCK[0]), ROWS_PER_BLOCK[1])
    blocks = -(-counts[0] // per_block) or 1
    rows = sound.select("vec_id", F.col("label").cast("long").alias("label"), F.transform(real, lambda x: F.floor(x)).alias("vector"))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select("vec_id", "row.*")

    def search(asked: DataFrame, answer: Answer, names: list[str]) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        data = rows.withColumns({"scores": F.lit(None).cast("array<long>"), "is_anchor": F.lit(0), "block": own})
        asked = asked.withColumn("is_anchor", F.lit(1)).withColumn("block", every)
        dealt = data.unionByName(asked).repartition(blocks, "block")
        ordered = dealt.sortWithinPartitions("block", "is_anchor", "vec_id", "label", "vector")
        schema = pa.schema([(name, pa.int64()) for name in names])
        return ordered.mapInArrow(
            lambda batches: _visit(batches, width, answer, schema), ", ".join(f"{name} long" for name in names)
        )

    def alike(rows: CodedRows, anchor: dict) -> Iterator[tuple]:
        same = np.flatnonzero((rows.labels == anchor["label"]) & (rows.ids != anchor["vec_id"]))
        ids, scores = rows.best(anchor["vector"], same, [(-np.inf, np.inf)], positives)[0]
        yield from ((anchor["vec_id"], int(i), int(s)) for i, s in zip(ids, scores, strict=True))

    def unlike(rows: CodedRows, anchor: dict) -> Iterator[tuple]:
        others = np.flatnonzero((rows.labels != anchor["label"]) & (rows.ids != anchor["vec_id"]))
        # In whole numbers, a score of at least p percent of s is one of at least -(-p * s // 100).
        bands = [(-(-least_percent * s // 100), s) for s in anchor["scores"]]
        for score, (ids, scores) in zip(anchor["scores"], rows.best(anchor["vector"], others, bands, negatives), strict=True):
            yield from ((anchor["vec_id"], score, int(i), int(s)) for i, s in zip(ids, scores, strict=True))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = search(anchors.withColumn("scores", F.lit(None).cast("array<long>")), alike, ["anchor_id", "positive_id", "positive_score"])
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place")
    near = keep(near, "positives")

    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    far = search(anchors.join(wanted, "vec_id"), unlike, ["anchor_id", "positive_score", "negative_id", "negative_score"])
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    far = far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

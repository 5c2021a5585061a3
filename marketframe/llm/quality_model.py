"""A quality classifier on document statistics: regularised quadratic discriminant.

Each class of labelled documents is described by the mean and the covariance of
transformed statistics of its texts. Covariances are shrunk towards the variances
all classes share, so that a statistic that hardly varies in one class cannot
decide alone. A document's score is the probability that follows from the
difference of the two classes' log densities, whose Mahalanobis distances use the
Cholesky factors the model keeps.

All labelled rows count: Spark sums their first and second moments, and only these
sums, whose number is fixed by the statistics, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.tables import keep
from marketframe.llm.words import find_words, mix, slices, windows

STATISTICS = (
    "log of words",
    "characters in a word",
    "share of symbols",
    "share of punctuation",
    "share of digits",
    "share of capitals",
    "share of distinct words",
    "share of words in repeated passages",
    "log of words in a line",
)
SHRINKAGE = 0.05
_FLOOR = 1e-4
_PASSAGE = 8
_DISTANCE_LIMIT = 700.0


def _table(characters: str) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(characters.encode())] = True
    return marks


_KINDS = [
    _table("#*$%&|<>@^~=+_\\{}[]/"),
    _table(".,;:!?'\"()-"),
    _table("0123456789"),
    _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which hashes have an equal one elsewhere in their text, but for the last of them."""
    keys = mix(hashes ^ mix(owners.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    repeated = np.zeros(len(keys), bool)
    repeated[order[:-1]] = keys[order[1:]] == keys[order[:-1]]
    return repeated


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text; null counts as empty, which has
    zeros throughout. Shares are taken as square roots, which spreads small ones."""
    found = find_words(texts)
    hashes, owners = found.hashes(), found.owners()
    words, size = np.maximum(found.counts, 1), np.maximum(np.diff(found.bounds), 1)
    letters = _per_text((found.data & 0xC0) != 0x80, found.bounds)
    spaces = _per_text(found.data <= 32, found.bounds)
    rolled, places = windows(hashes, found.first, _PASSAGE)
    passages = np.bincount(owners[places[_repeats(rolled, owners[places])]], minlength=found.texts)
    copies = np.bincount(owners[_repeats(hashes, owners)], minlength=found.texts)
    return np.column_stack(
        [
            np.log1p(found.counts),
            (letters - spaces) / words,
            *(np.sqrt(_per_text(kind[found.data], found.bounds) / size) for kind in _KINDS),
            np.where(found.counts > 0, 1 - copies / words, 0),
            np.sqrt(passages / words),
            np.log1p(found.counts / (1 + _per_text(found.data == 10, found.bounds))),
        ]
    )


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian of log weight ``bias``; ``whiten`` is the inverse Cholesky factor."""

    mean: np.ndarray
    whiten: np.ndarray
    bias: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.bias - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    low: ClassDensity
    high: ClassDensity

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the high class for each row of statistics."""
        difference = self.low.log_density(rows) - self.high.log_density(rows)
        return 1 / (1 + np.exp(np.clip(difference, -_DISTANCE_LIMIT, _DISTANCE_LIMIT)))


def describe(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics array<double>`` of every document's whole text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = document_statistics(batch.column("text"))
            offsets = pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        measured, f"doc_id {kind}, statistics array<double>"
    )


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """The model from ``statistics`` and ``quality`` (1 or 0) of labelled documents.

    Rows with another or no label are left out. A class without rows takes the
    moments of the other, so that scores follow from the classes' sizes alone. Without
    any labelled row every score is one half.
    """
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(x[i]) for i in range(size)] + [F.sum(x[i] * x[j]) for i, j in pairs]
    rows = (
        labelled.where(F.col("quality").isin(0, 1))
        .groupBy("quality")
        .agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"))
        .collect()
    )
    moments = {}
    for row in rows:
        values = np.array(row["sums"]) / row["n"]
        mean, second = values[:size], np.zeros((size, size))
        for (i, j), value in zip(pairs, values[size:], strict=True):
            second[i, j] = second[j, i] = value
        moments[row["quality"]] = (row["n"], mean, second - np.outer(mean, mean))
    if not moments:
        unknown = ClassDensity(np.zeros(size), np.eye(size), 0.0)
        return QualityModel(unknown, unknown)
    total = sum(n for n, _, _ in moments.values())
    shared = sum(n * np.diag(covariance) for n, _, covariance in moments.values()) / total
    either = next(iter(moments.values()))

    def density(label: int) -> ClassDensity:
        n, mean, covariance = moments.get(label, (0, *either[1:]))
        shrunk = (1 - shrinkage) * covariance + np.diag(shrinkage * shared + _FLOOR)
        factor = np.linalg.cholesky(shrunk)
        prior = np.log((n + 1) / (total + 2))
        return ClassDensity(mean, np.linalg.inv(factor), prior - np.log(np.diag(factor)).sum())

    return QualityModel(density(0), density(1))


def fit_texts(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """The model from the texts of ``documents`` that ``labels`` (``doc_id, quality``) name."""
    # Texts are measured where they are read, so only the statistics move.
    return fit(describe(documents).join(labels.select("doc_id", "quality"), "doc_id"))


def text_score(text: Column, model: QualityModel) -> Column:
    """The score of a text itself, so that rows need no id; null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        scores = [model.score(document_statistics(part.column("text"))) for part in slices([batch], "text")]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return scored(text)


def score_documents(documents: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id`` and ``score`` of every document, learned from ``labels``.

    ``labels`` has ``doc_id, quality``; ``learn_from`` is a condition on ``doc_id`` that
    picks the labelled documents to learn from. Statistics are computed once. Null
    and empty texts are scored like any other; an empty table gives an empty one.
    """
    described = keep(describe(documents), "document-statistics")
    labelled = described.where(learn_from).join(labels.select("doc_id", "quality"), "doc_id")
    model = fit(labelled)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(rows))], ["doc_id", "score"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(scored, f"doc_id {kind}, score double")

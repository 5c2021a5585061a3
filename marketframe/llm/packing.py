"""Packing of tokenised documents into sequences of a fixed length.

Harmonic packing: pieces longer than ``capacity / (j + 1)`` and no longer than
``capacity / j`` form class ``j``, whose sequences hold exactly ``j`` pieces. A
sequence's pieces then follow from their numbers in the class alone, so classes and
sequences are filled by any number of workers without looking at each other.

A piece much shorter than its class allows would leave padding, so documents are cut
where they fill the next class: a cut costs a seam, and at most three are needed
before the rest is small.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketframe.llm.tables import keep
from marketframe.llm.words import slices

CAPACITY = 2048
END_ID = 1
# Largest share of its place in a sequence that a piece may leave empty.
MAX_GAP = 0.02
# The published split rule of the byte-level vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The token the vocabulary adds to its ranks, numbered after them.
ADDED_TOKEN = "<|endoftext|>"
_NUMBER_BUCKETS = 256


def default_ranks() -> str:
    """The rank file of the byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file and :data:`ADDED_TOKEN`, named by the file's path."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        ranks_path,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={ADDED_TOKEN: len(ranks)},
    )


@functools.cache
def _full_tokenizer(ranks_path: str) -> Tokenizer:
    """The same vocabulary from the JSON file beside its rank file."""
    return Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The ids of a text; where it spells out the added token, it has that token's id."""
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:
        # A million white-space characters in a row are too many for its split rule. The full
        # tokenizer gives the same ids several times slower.
        return _full_tokenizer(encoding.name).encode(text, add_special_tokens=False).ids


def encode_texts(batch: pa.RecordBatch, encoding: tiktoken.Encoding, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text of a batch, ``end_id`` last; null counts as empty."""
    for text in batch.column("text"):
        ids = encode(text.as_py() or "", encoding)
        ids.append(end_id)
        yield np.array(ids, np.uint32)


def cut_lengths(tokens: int, capacity: int = CAPACITY, max_gap: float = MAX_GAP) -> list[int]:
    """Lengths of the pieces a document of ``tokens`` ids is cut into, in order."""
    whole, rest = divmod(tokens, capacity)
    lengths = [capacity] * whole
    while rest:
        share = capacity // rest
        place = capacity // share
        if place - rest > max_gap * place:
            taken = capacity // (share + 1)
        else:
            taken = rest
        lengths.append(taken)
        rest -= taken
    return lengths


def tokenize_and_cut(
    documents: DataFrame,
    ranks_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    max_gap: float = MAX_GAP,
) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: the pieces of every document.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers. Every
    document ends with ``end_id``, so an empty or null text is one piece of one id.
    Texts are encoded whole. Other columns are ignored.
    """
    ranks_path = ranks_path or default_ranks()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in slices(batches, "text"):
            rows: list[int] = []
            starts: list[int] = []
            lengths: list[int] = []
            totals: list[int] = []
            blobs: list[bytes] = []
            for row, ids in enumerate(encode_texts(batch, encoding, end_id)):
                start = 0
                for length in cut_lengths(len(ids), capacity, max_gap):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(ids))
                    blobs.append(ids[start : start + length].astype("<u4").tobytes())
                    start += length
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array(blobs, pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary"
    )


def _first_fit(capacity: int):
    """Places the pieces that classes have left over, longest first."""

    def place(groups: pa.Table) -> pa.Table:
        lengths = groups.column("length").to_numpy()
        filled = np.zeros(len(lengths), np.int64)
        bins = np.empty(len(lengths), np.int64)
        used = 0
        for i in np.lexsort((groups.column("number").to_numpy(), groups.column("share").to_numpy())):
            fits = np.flatnonzero(filled[: used + 1] + lengths[i] <= capacity)
            bins[i] = fits[0]
            filled[fits[0]] += lengths[i]
            used = max(used, int(fits[0]) + 1)
        return pa.table(
            {"share": groups.column("share"), "number": groups.column("number"), "bin": pa.array(bins)}
        )

    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    ``pieces`` has a ``length`` from 1 to ``capacity``; other columns, token ids among
    them, are carried along and moved once. Pieces are numbered in their class through
    counts per bucket, so no task holds a class. What does not fill a class's last
    sequence is less than ``j`` pieces for class ``j``; these few thousand at most,
    whatever the input, share sequences by first fit. Repeated pieces each have a place.
    """
    kept = keep(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    classed = kept.select(
        "_piece",
        F.col("length").alias("_length"),
        F.floor(F.lit(capacity) / F.col("length")).cast("long").alias("share"),
        F.pmod(F.xxhash64("_piece"), F.lit(_NUMBER_BUCKETS)).alias("bucket"),
    )
    counts = classed.groupBy("share", "bucket").agg(F.count(F.lit(1)).alias("n"))
    in_class = Window.partitionBy("share")
    offsets = counts.select(
        "share",
        "bucket",
        (F.sum("n").over(in_class.orderBy("bucket")) - F.col("n")).alias("before"),
        F.sum("n").over(in_class).alias("total"),
    )
    inside = F.row_number().over(Window.partitionBy("share", "bucket").orderBy("_piece"))
    # At most one row per class and bucket, both fixed by the parameters.
    numbered = (
        classed.withColumn("inside", inside)
        .join(F.broadcast(offsets), ["share", "bucket"])
        .withColumn("number", F.col("before") + F.col("inside") - 1)
        .withColumn("full", F.floor(F.col("total") / F.col("share")) * F.col("share"))
        .select("_piece", "_length", "share", "number", "full")
    )
    # A sequence id holds its number in the class above the class itself; sequences of
    # left-over pieces stand under class 0.
    width = capacity + 1
    left = numbered.where("number >= full")
    fitted = (
        left.select(F.lit(0).alias("_all"), "share", "number", F.col("_length").alias("length"))
        .groupBy("_all")
        .applyInArrow(_first_fit(capacity), "share long, number long, bin long")
    )
    filled = numbered.where("number < full").withColumn(
        "sequence_id", F.floor(F.col("number") / F.col("share")) * width + F.col("share")
    )
    rest = left.join(F.broadcast(fitted), ["share", "number"]).withColumn("sequence_id", F.col("bin") * width)
    order = Window.partitionBy("sequence_id").orderBy("share", "number")
    upto = F.sum("_length").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = filled.unionByName(rest.drop("bin")).select(
        "_piece", "sequence_id", (upto - F.col("_length")).alias("offset")
    )
    return kept.join(placed, "_piece").drop("_piece")

"""Tokenising, cutting and packing on made-up texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketframe.llm import packing


def test_ids_equal_those_of_the_json_vocabulary():
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = packing.load_encoding(packing.default_ranks())
    texts = ["", " ", "it's  two\n\n lines \t", "Größe 東京 🙂  x", "<|endoftext|> !!??", "a" * 3000, "1234 5,6"]
    texts += ["one <|endoftext|>  two<|endoftext|><|endoftext|>\n", "<|endoftext |> <|ENDOFTEXT|>"]
    texts += ["a" + " " * 1_200_000 + "b", "\n" * 2_000_000]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    for text, ids in zip(texts, packing.encode_texts(batch, encoding, 1), strict=True):
        assert ids.tolist() == [*full.encode(text, add_special_tokens=False).ids, 1], text[:99]


def test_cuts_cover_a_document_and_leave_small_gaps():
    for tokens in range(1, 6000):
        lengths = packing.cut_lengths(tokens)
        assert sum(lengths) == tokens and min(lengths) > 0
        assert len(lengths) <= tokens // 2048 + 5
        for length in lengths:
            place = 2048 // (2048 // length)
            assert place - length <= packing.MAX_GAP * place


def test_packed_pieces_restore_every_document(spark):
    texts = [None, "", "one two", "word " * 5000, *(f"text {i} " * (i % 90) for i in range(300)), "one two"]
    rows = [(i, text, "unused") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = packing.pack(packing.tokenize_and_cut(documents)).collect()

    encoding = packing.load_encoding(packing.default_ranks())
    found: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for row in packed:
        found.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted(found[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*encoding.encode_ordinary(text or ""), 1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert sum(r.length for r in packed) > 0.9 * 2048 * (len(sequences) - 1)
    assert packing.pack(packing.tokenize_and_cut(documents.limit(0))).count() == 0

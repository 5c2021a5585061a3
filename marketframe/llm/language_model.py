"""Scores of texts under a smoothed n-gram model kept as a backoff automaton.

The model predicts each word from the ``order - 1`` words before it, with Dirichlet
smoothing towards the shorter history:

    P(w | h) = (count(h w) + strength * P(w | shorter h)) / (count(h) + strength)

As an automaton, a counted history is a state, a counted n-gram an arc, and a history
without the wanted arc has a failure arc of weight ``strength / (count + strength)``
to the next shorter history. A text is read once from left to right: the state goes
along, and the weights of the arcs taken add up to its log probability.

The corpus has too many n-grams for one machine, but a block of documents meets few
of them. Blocks send the counts of their n-grams, as sorted arrays, to the tasks that
own a range of hashes; these add them up and return to each block the counts that
differ from its own. A block then holds exactly the part of the automaton that its
documents can reach, however large the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.words import find_words, mix, slices

ORDER = 2
STRENGTH = 8.0
FLOOR = 0.1
BLOCK_BYTES = 8 << 20
# Tokens that a text is read for in one go.
SEGMENT = 1024
# Hashes keep 56 bits: enough to tell n-grams apart, and an eighth less to move.
_SPARE = np.uint64(8)
_KEY_BITS = 56
# The hash of the token that ends every text.
END = np.uint64(0x23456789ABCDEF)
_BASE = np.uint64(0xD6E8FEB86659FD93)

Counts = Callable[[np.ndarray], np.ndarray]
_COUNT_SCHEMA = "owner long, block long, keys binary, counts binary"
_ANSWER_SCHEMA = "block long, keys binary, counts binary"


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(tokens, first)``: the hashes of each text's words and its end, and where each
    text's tokens start."""
    found = find_words(texts, lower=True)
    first = found.first + np.arange(found.texts + 1)
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(found.starts)) + found.owners()] = found.hashes() >> _SPARE
    return tokens, first


def ngrams(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length from 1 to ``order``, the hash of the n-gram that ends at each
    token, or 0 where it would start before its text."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    out, rolled = [tokens], tokens
    for n in range(2, order + 1):
        earlier = np.zeros_like(rolled)
        earlier[1:] = rolled[:-1]
        rolled = mix(earlier * _BASE + tokens + np.uint64(n)) >> _SPARE
        rolled[place < n - 1] = 0
        out.append(rolled)
    return out


def pack_numbers(values: np.ndarray) -> bytes:
    """Byte plane by byte plane, since planes of small numbers compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as packed differences."""
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed), dtype=np.uint64)


def _text_slices(texts: pd.Series, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    upto = texts.str.len().fillna(0).cumsum().to_numpy()
    i = 0
    while i < len(texts):
        before = upto[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(upto, before + max_bytes, "right")))
        yield i, pa.array(texts.iloc[i:j], pa.large_string())
        i = j


def block_counts(documents: pd.DataFrame, order: int) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, counts)`` of all n-grams of a block: the sorted hashes, and how often
    each occurs in the documents to learn from (which can be never)."""
    keys, counts = [], []
    learn = documents["learn"].to_numpy(bool)
    for start, texts in _text_slices(documents["text"]):
        tokens, first = token_hashes(texts)
        learned = np.repeat(learn[start : start + len(texts)], np.diff(first))
        for hashes in ngrams(tokens, first, order):
            held = hashes != 0
            found, place = np.unique(hashes[held], return_inverse=True)
            keys.append(found)
            counts.append(np.bincount(place, learned[held], len(found)).astype(np.int64))
    return add_counts(keys, counts)


def add_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    merged, values = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(merged)
    merged, values = merged[order], values[order]
    starts = np.flatnonzero(np.diff(merged, prepend=merged[:1] + np.uint64(1)) != 0)
    return merged[starts], np.add.reduceat(values, starts) if len(starts) else values


class Automaton:
    """The backoff automaton of some texts' n-grams.

    States are the counted histories, numbered from 1; state 0 has no history. An arc leads
    from a state with a token to the state that remembers most of both, and carries the
    token's log10 probability. A state without an arc for a token has a failure arc, which
    reads nothing, to the next shorter history.
    """

    def __init__(self, grams: list[np.ndarray], count: Counts, total: float, strength: float):
        """``grams`` holds the hashes that :func:`ngrams` gives for the texts."""
        distinct, place, self.tokens = np.unique(grams[0], return_index=True, return_inverse=True)
        self.words = len(distinct)
        counts, ids = count(distinct), self.tokens
        chances = (counts + FLOOR) / total
        self.seen, self.first_chance = counts > 0, np.log10(chances)

        # The state that remembers each gram of the present length, or the most of it.
        states = np.cumsum(self.seen) * (self.seen & (len(grams) > 1))
        self.first_state = states
        self.failure, self.failure_chance = [np.zeros(1, np.int64)], [np.zeros(1)]
        arcs, targets, arc_chances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        size = 1
        shorter = np.zeros(self.words, np.int64)
        for n, hashes in enumerate(grams[1:], 2):
            held = counts > 0
            self.failure.append(shorter[held])
            self.failure_chance.append(np.log10(strength / (counts[held] + strength)))
            size += int(held.sum())
            # Each n-gram is described by one place where it stands.
            inside = np.flatnonzero(hashes)
            distinct, at, own = np.unique(hashes[inside], return_index=True, return_inverse=True)
            at = inside[at]
            history, suffix, token = ids[at - 1], ids[at], self.tokens[at]
            own_counts = count(distinct)
            own_chances = (own_counts + strength * chances[suffix]) / (counts[history] + strength)
            counted = own_counts > 0
            if n < len(grams):
                target = np.where(counted, size + np.cumsum(counted) - 1, states[suffix])
            else:
                target = states[suffix]
            arcs.append(states[history][counted] * self.words + token[counted])
            targets.append(target[counted])
            arc_chances.append(np.log10(own_chances[counted]))
            shorter, states, counts, chances = states[suffix], target, own_counts, own_chances
            ids = np.zeros(len(hashes), np.int64)
            ids[inside] = own
        self.failure, self.failure_chance = np.concatenate(self.failure), np.concatenate(self.failure_chance)
        order = np.argsort(np.concatenate(arcs))
        self.arcs = np.append(np.concatenate(arcs)[order], np.iinfo(np.int64).max)
        self.targets, self.chances = np.concatenate(targets)[order], np.concatenate(arc_chances)[order]

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after reading one token each, and the tokens' log10 probabilities."""
        score, after = np.zeros(len(state)), np.zeros_like(state)
        reading = np.arange(len(state))
        while len(reading):
            at, word = state[reading], token[reading]
            wanted = at * self.words + word
            arc = np.searchsorted(self.arcs, wanted)
            found = (at > 0) & (self.arcs[arc] == wanted)
            there, arc = reading[found], arc[found]
            score[there] += self.chances[arc]
            after[there] = self.targets[arc]
            bare = at == 0
            there, word = reading[bare], word[bare]
            score[there] += self.first_chance[word]
            after[there] = self.first_state[word]
            reading = reading[~found & ~bare]
            score[reading] += self.failure_chance[state[reading]]
            state[reading] = self.failure[state[reading]]
        return after, score

    def traverse(self, first: np.ndarray, order: int, segment: int = SEGMENT) -> np.ndarray:
        """The log10 probability of each text, read from left to right.

        All texts advance together, a token at a time. Long ones are read in segments, each
        from ``order - 1`` tokens earlier on, which is all that a state remembers.
        """
        sizes = np.diff(first)
        parts = -(-sizes // segment)
        text = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = first[text] + number * segment
        end = np.minimum(begin + segment, first[text + 1])
        at = np.maximum(begin - (order - 1), first[text])
        longest_first = np.argsort(at - end, kind="stable")
        text, begin, end, at = (a[longest_first] for a in (text, begin, end, at))
        length = end - at
        state, score = np.zeros(len(text), np.int64), np.zeros(len(text))
        for i in range(int(length.max(initial=0))):
            reading = int(np.searchsorted(-length, -i))
            state[:reading], read = self.step(state[:reading], self.tokens[at[:reading] + i])
            score[:reading] += np.where(at[:reading] + i >= begin[:reading], read, 0.0)
        return np.bincount(text, score, len(sizes))


def count_vocabulary(documents: DataFrame) -> tuple[int, int]:
    """The number of tokens in the texts of ``documents``, and of distinct ones."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            found, counts = np.unique(token_hashes(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = documents.select("text").mapInArrow(words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    tokens, distinct = counted.agg(F.sum("n"), F.count(F.lit(1))).first()
    return tokens or 0, distinct


def score_documents(
    documents: DataFrame,
    learn_from: Column,
    order: int = ORDER,
    strength: float = STRENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    The model learns from the documents for which ``learn_from`` holds. Letters A to Z
    count as a to z; every text ends with a token of its own, so a null or empty text
    has one. ``base_score`` uses single tokens only. Repeated rows count as often as
    they occur, and an empty table gives an empty one.
    """
    size = documents.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = math.ceil(size / block_bytes) or 1
    owners = max(blocks, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    firsts = np.array([(owner << _KEY_BITS) // owners for owner in range(owners)], np.uint64)
    learn_from = F.coalesce(learn_from, F.lit(False))
    tokens, distinct = count_vocabulary(documents.where(learn_from))

    dealt = documents.select(
        "doc_id",
        "text",
        learn_from.alias("learn"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
    ).repartition(blocks, "block")

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = block_counts(group, order)
        cuts = np.append(np.searchsorted(keys, firsts), len(keys))
        rows = [
            (owner, key[0], pack_keys(keys[a:b]), pack_numbers(counts[a:b]))
            for owner, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if a < b
        ]
        return pd.DataFrame(rows, columns=["owner", "block", "keys", "counts"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_keys(packed) for packed in group["keys"]]
        counts = [unpack_numbers(packed).astype(np.int64) for packed in group["counts"]]
        merged, totals = add_counts(keys, counts)
        rows = []
        for block, own, local in zip(group["block"], keys, counts, strict=True):
            everywhere = totals[np.searchsorted(merged, own)]
            news = everywhere != local
            if news.any():
                rows.append((block, pack_keys(own[news]), pack_numbers(everywhere[news])))
        return pd.DataFrame(rows, columns=["block", "keys", "counts"])

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        keys, counts = block_counts(group, order)
        for packed, values in zip(answers["keys"], answers["counts"], strict=True):
            counts[np.searchsorted(keys, unpack_keys(packed))] = unpack_numbers(values)

        def look_up(hashes: np.ndarray) -> np.ndarray:
            return counts[np.searchsorted(keys, hashes)]

        parts = []
        for start, texts in _text_slices(group["text"], 4 << 20):
            hashes, first = token_hashes(texts)
            automaton = Automaton(ngrams(hashes, first, order), look_up, tokens + FLOOR * (distinct + 1), strength)
            parts.append(
                pd.DataFrame(
                    {
                        "doc_id": group["doc_id"].iloc[start : start + len(texts)].to_numpy(),
                        "n_tokens": np.diff(first),
                        "n_known": np.add.reduceat(automaton.seen[automaton.tokens], first[:-1], dtype=np.int64),
                        "train_tokens": tokens,
                        "base_score": np.add.reduceat(automaton.first_chance[automaton.tokens], first[:-1]),
                        "score": automaton.traverse(first, order),
                    }
                )
            )
        return pd.concat(parts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = dealt.groupBy("block").applyInPandas(count, _COUNT_SCHEMA)
    answers = counted.groupBy("owner").applyInPandas(answer, _ANSWER_SCHEMA)
    return (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(
            score,
            f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )

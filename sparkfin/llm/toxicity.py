"""Toxic spans by a linear-chain conditional random field.

Every word is clean or toxic. A word's evidence is the sum of two learned weights, one for the
whole word and one for its first bytes (so unseen inflections of a stem count too); transition
weights tie neighbouring words together. Forward-backward gives each word's probability of being
toxic given its surroundings; a document's score is the largest of them, and runs of words above
one half are the offending spans.

Training needs labelled words, but labels are given per document: in toxic documents, the words
(or stems) that clean documents hardly ever contain are taken as the toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfin.llm import text as tx

#: Weights are kept in a table of this many slots; words and stems are hashed to slots.
SLOTS = 1 << 20
STEM_BYTES = 5
#: A chain holds at most so many words; longer documents are tagged chain by chain.
CHAIN = 128
#: So many chains are worked on at a time, which bounds the memory of training and scoring.
CHAINS_AT_ONCE = 512


@dataclass
class Tagger:
    weights: np.ndarray
    bias: float
    moves: np.ndarray


def word_slots(data: np.ndarray, offsets: np.ndarray):
    """Start, stop and row of each word, with its two weight slots."""
    start, stop, row = tx.words(data, offsets)
    sums = tx.byte_hashes(tx.lowered(data))
    whole = tx.span_hash(sums, start, stop)
    stem = tx.span_hash(sums, start, np.minimum(stop, start + STEM_BYTES)) ^ np.uint64(0x5A5A5A5A)
    return start, stop, row, (whole % SLOTS).astype(np.int32), (tx.mix(stem) % SLOTS).astype(np.int32)


def chains(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' places in a (chain, position) grid, by flat index, and the chains' lengths."""
    new = np.empty(len(row), bool)
    new[:1] = True
    new[1:] = row[1:] != row[:-1]
    first = np.flatnonzero(new)
    within = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    chain = np.cumsum(within % CHAIN == 0) - 1
    return chain * CHAIN + within % CHAIN, np.bincount(chain) if len(row) else np.zeros(0, int)


def forward_backward(evidence: np.ndarray, moves: np.ndarray, place: np.ndarray, lengths: np.ndarray):
    """Each word's probability of being toxic, and the expected number of moves between states.

    ``evidence`` is the log-odds of toxic against clean from the word alone.
    """
    marginal, expected = np.empty(len(place)), np.zeros((2, 2))
    for first in range(0, len(lengths), CHAINS_AT_ONCE):
        here = slice(*np.searchsorted(place, [first * CHAIN, (first + CHAINS_AT_ONCE) * CHAIN]))
        marginal[here], moved = _some_chains(evidence[here], moves, place[here] - first * CHAIN, lengths[first:first + CHAINS_AT_ONCE])
        expected += moved
    return marginal, expected


def _some_chains(evidence: np.ndarray, moves: np.ndarray, place: np.ndarray, lengths: np.ndarray):
    """``forward_backward`` of a few chains, which advance together, one position at a time."""
    grid = np.zeros(len(lengths) * CHAIN)
    grid[place] = evidence
    odds = np.exp(np.clip(grid.reshape(-1, CHAIN).T, -30, 30))
    m = np.exp(moves)
    ahead = np.empty((CHAIN, len(lengths)))
    after = np.ones((CHAIN, len(lengths)))
    # Both messages are kept as ratios toxic : clean.
    ahead[0] = odds[0]
    for t in range(1, CHAIN):
        last = ahead[t - 1]
        ahead[t] = odds[t] * (m[0, 1] + last * m[1, 1]) / (m[0, 0] + last * m[1, 0])
    live = np.arange(CHAIN)[:, None] < lengths[None, :]
    for t in range(CHAIN - 2, -1, -1):
        nxt = odds[t + 1] * after[t + 1]
        after[t] = np.where(live[t + 1], (m[1, 0] + nxt * m[1, 1]) / (m[0, 0] + nxt * m[0, 1]), 1.0)
    both = ahead * after
    marginal = both / (1 + both)
    a, b = ahead[:-1], odds[1:] * after[1:]
    pair = np.stack([np.full_like(a, m[0, 0]), b * m[0, 1], a * m[1, 0], a * b * m[1, 1]])
    pair = np.where(live[1:][None], pair / pair.sum(0), 0)
    return marginal.T.reshape(-1)[place], pair.sum((1, 2)).reshape(2, 2)


def _sample(documents: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int):
    """Label and word slots of a bounded number of labelled documents of each class, in hash order."""
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = None
    for value, most in ((0, max_clean), (1, max_toxic)):
        part = labels.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(most)
        picked = part if picked is None else picked.unionByName(part)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tx.pieces(batches):
            _, _, row, whole, stem = word_slots(data, offsets)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic"),
                "whole": pa.array([whole[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                "stem": pa.array([stem[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(slots, "toxic int, whole binary, stem binary").toPandas())
    toxic = rows["toxic"].to_numpy()
    whole = [np.frombuffer(x, np.int32) for x in rows["whole"]]
    stem = [np.frombuffer(x, np.int32) for x in rows["stem"]]
    return toxic, whole, stem


def _one_per_copy(whole: list[np.ndarray]) -> np.ndarray:
    """Indexes of the documents without near copies of one another, by their smallest three-word hash."""
    keys = []
    for i, x in enumerate(whole):
        h = x.astype(np.uint64)
        h = h if len(h) < 3 else tx.mix(h[2:] + (h[1:-1] << np.uint64(21)) + (h[:-2] << np.uint64(42)))
        keys.append(h.min() if len(h) else np.uint64(i))
    return np.unique(np.array(keys, np.uint64), return_index=True)[1]


def token_labels(toxic: np.ndarray, row: np.ndarray, slots: list[np.ndarray], kept: np.ndarray,
                 min_share: float = 0.015, min_ratio: float = 20.0, reasons: int = 3) -> np.ndarray:
    """Which words explain the label of their toxic document.

    Candidates are words and stems at least ``min_ratio`` times as common in toxic documents as in
    clean ones, and in at least ``min_share`` of the toxic documents (three at least). The one that explains most toxic documents is taken first; a document that has
    ``reasons`` of them needs no more, so words that stand in toxic documents by chance are left
    out. Only the documents in ``kept`` are counted.
    """
    counted = np.zeros(len(toxic), bool)
    counted[kept] = True
    n = np.maximum(np.bincount(toxic[kept], minlength=2), 1)
    min_documents = max(3, round(min_share * n[1]))
    seen = np.concatenate([np.unique((row.astype(np.int64) * len(slots) + k) * SLOTS + slot) for k, slot in enumerate(slots)])
    at, key = seen // (len(slots) * SLOTS), seen % (len(slots) * SLOTS)
    at, key = at[counted[at]], key[counted[at]]
    bad = toxic[at] == 1
    in_good = np.bincount(key[~bad], minlength=len(slots) * SLOTS)
    in_bad = np.bincount(key[bad], minlength=len(slots) * SLOTS)
    fit = (in_bad >= min_documents) & (in_bad / n[1] >= min_ratio * (in_good + 0.5) / n[0])
    open_ = bad & fit[key]
    at, key = at[open_], key[open_]
    marked, found = np.zeros(len(slots) * SLOTS, bool), np.zeros(len(toxic), int)
    while len(key):
        count = np.bincount(key)
        best = int(count.argmax())
        if count[best] < min_documents:
            break
        marked[best] = True
        found[at[key == best]] += 1
        left = (key != best) & (found[at] < reasons)
        at, key = at[left], key[left]
    label = np.zeros(len(row), bool)
    for k, slot in enumerate(slots):
        label |= marked[k * SLOTS + slot]
    return label & (toxic[row] == 1)


def fit_tagger(documents: DataFrame, labels: DataFrame, max_toxic: int = 1000, max_clean: int = 3000,
               steps: int = 25, penalty: float = 1e-3) -> Tagger:
    """Learn the tagger from at most ``max_toxic`` toxic and ``max_clean`` clean documents.

    All of them tell which words are toxic; the chain itself is fitted on as many clean as toxic ones.
    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1). Without a toxic
    document, every word comes out as clean.
    """
    toxic, whole, stem = _sample(documents, labels, max_toxic, max_clean)
    row = np.repeat(np.arange(len(toxic)), [len(x) for x in whole])
    tagger = Tagger(np.zeros(SLOTS, np.float32), -6.0, np.zeros((2, 2)))
    if not len(row) or not toxic.any():
        return tagger
    kept = _one_per_copy(whole)
    whole, stem = np.concatenate(whole), np.concatenate(stem)
    y = token_labels(toxic, row, [whole, stem], kept)
    balanced = np.isin(row, np.concatenate([np.flatnonzero(toxic == 1), np.flatnonzero(toxic == 0)[:toxic.sum()]]))
    whole, stem, y, row = whole[balanced], stem[balanced], y[balanced], row[balanced]
    slots, used = np.unique(np.concatenate([whole, stem]), return_inverse=True)  # other slots keep weight 0
    whole, stem = used[:len(whole)], used[len(whole):]
    place, lengths = chains(row)
    follows = np.flatnonzero(place % CHAIN > 0)
    seen = np.bincount(y[follows - 1] * 2 + y[follows], minlength=4).reshape(2, 2)
    weights, scale, bias, moves = np.zeros(len(slots)), np.full(len(slots), 1e-8), -6.0, np.zeros((2, 2))
    bias_scale, move_scale = 1e-8, np.full((2, 2), 1e-8)
    for _ in range(steps):  # gradient ascent on the conditional likelihood, with per-weight step sizes
        p, expected = forward_backward(weights[whole] + weights[stem] + bias, moves, place, lengths)
        miss = y - p
        grad = np.bincount(whole, miss, len(slots)) + np.bincount(stem, miss, len(slots)) - penalty * weights
        scale += grad**2
        weights += grad / np.sqrt(scale)
        bias_scale += miss.sum() ** 2
        bias += 0.3 * miss.sum() / np.sqrt(bias_scale)
        step = (seen - expected) - penalty * moves
        move_scale += step**2
        moves += 0.1 * step / np.sqrt(move_scale)
    tagger.weights[slots] = weights
    return Tagger(tagger.weights, float(bias), moves)


def tag_toxicity(documents: DataFrame, tagger: Tagger, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, score, and the toxic spans as (start, stop) byte offsets of its UTF-8 text.

    A null or empty text, or one without words, has no toxic word: its score is that of a lone
    unknown word. Repeated rows are scored each by itself; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        floor = 1 / (1 + np.exp(-model.bias))
        for batch, data, offsets in tx.pieces(batches):
            start, stop, row, whole, stem = word_slots(data, offsets)
            place, lengths = chains(row)
            p, _ = forward_backward(model.weights[whole] + model.weights[stem] + model.bias, model.moves,
                                    place, lengths)
            best = np.full(batch.num_rows, min(floor, threshold / 2))
            np.maximum.at(best, row, p)
            hit = np.flatnonzero(p >= threshold)
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) > 1) | (row[hit[1:]] != row[hit[:-1]])
            first, last = hit[new], hit[np.append(new[1:], True)] if len(hit) else hit
            spans = pa.StructArray.from_arrays(
                [pa.array(start[first] - offsets[row[first]]), pa.array(stop[last] - offsets[row[first]])],
                names=["start", "stop"])
            ends = np.searchsorted(row[first], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(np.minimum(best, 1.0)),
                                              "spans": pa.ListArray.from_arrays(pa.array(ends), spans)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, spans array<struct<start: long, stop: long>>")

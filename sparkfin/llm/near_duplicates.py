"""Near-duplicate documents by order MinHash, verified by banded alignment.

A document's five-word shingles are labelled with their occurrence number, so repeats count. For
each of several hash orders the few smallest shingles are taken and joined *in text order*: two
documents agree on such a key with a probability that falls as their edit distance grows. Documents
that share a key are compared by aligning their words; those whose edit similarity reaches the
threshold are linked, and linked documents form a group.

Texts with the same words are one text here: each stands for all of its copies. Within a key every
document is compared with the smallest one only, the key's centre, so a group of thousands of copies
costs one comparison per copy. Documents that turn out to differ from their centre may still be alike
among themselves. They get new keys from what the centre lacks, which leaves out a passage that they
all merely quote; documents that lie almost wholly inside the centre get keys from the part they
share. Then the next round begins, until no two documents have a key in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfin.llm import text as tx
from sparkfin.llm.components import connected_groups
from sparkfin.llm.store import stored

SHINGLE_WORDS = 5
#: Keys per document, and shingles in each.
KEYS, TAKEN = 24, 3
_SEEDS = np.random.default_rng(77).integers(1, 2**63, KEYS, dtype=np.uint64)
_LAST = np.iinfo(np.uint64).max


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lowered word and the row bounds; a text without words is one word."""
    start, stop, row = tx.words(data, offsets)
    bare = np.flatnonzero((np.bincount(row, minlength=len(offsets) - 1) == 0) & (np.diff(offsets) > 0))
    if len(bare):
        order = np.argsort(np.concatenate([row, bare]), kind="stable")
        start = np.concatenate([start, offsets[bare]])[order]
        stop = np.concatenate([stop, offsets[bare + 1]])[order]
        row = np.concatenate([row, bare])[order]
    hashes = tx.span_hash(tx.byte_hashes(tx.lowered(data)), start, stop)
    return hashes, np.searchsorted(row, np.arange(len(offsets)))


def shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of labelled shingles and the row each is in. Fewer than five words make one shingle."""
    count = np.where(np.diff(bounds) > 0, np.maximum(np.diff(bounds) - SHINGLE_WORDS + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + bounds[row]
    found = tx.span_hash(tx.prefix_hashes(hashes), start, np.minimum(start + SHINGLE_WORDS, bounds[row + 1]))
    order = np.lexsort((found, row))
    same = np.zeros(len(row), bool)
    same[1:] = (found[order[1:]] == found[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    nth = np.arange(len(row)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(row))))
    found[order] += nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return found, row


def order_keys(found: np.ndarray, row: np.ndarray, rows: int, taken: int = TAKEN) -> np.ndarray:
    """``KEYS`` keys per row, each of ``taken`` shingles; rows without shingles have zeros."""
    keys = np.zeros((rows, KEYS), np.uint64)
    first = np.searchsorted(row, np.arange(rows))
    full = np.flatnonzero(np.diff(np.append(first, len(row))))
    if not len(full):
        return keys
    for k, seed in enumerate(_SEEDS):
        value = (found ^ seed) * np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(32)
        value[value == _LAST] -= np.uint64(1)
        place, hashes = np.full((rows, taken), -1), np.zeros((rows, taken), np.uint64)
        for j in range(taken):
            least = np.full(rows, _LAST)
            least[full] = np.minimum.reduceat(value, first[full])
            at = np.flatnonzero(value == least[row])
            at = at[value[at] != _LAST]
            place[row[at], j], hashes[row[at], j] = at, value[at]
            value[at] = _LAST
        ordered = np.take_along_axis(hashes, place.argsort(1, kind="stable"), 1)
        key = np.full(rows, k + 1, np.uint64)
        for j in range(taken):
            key = tx.mix(key * np.uint64(31) + ordered[:, j])
        keys[:, k] = key
    return keys


def signatures(documents: DataFrame) -> DataFrame:
    """Per document: two hashes that name its sequence of words, its word count and keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tx.pieces(batches):
            hashes, bounds = word_hashes(data, offsets)
            keys = order_keys(*shingles(hashes, bounds), batch.num_rows)
            name = [tx.span_hash(tx.prefix_hashes(v), bounds[:-1], bounds[1:]).astype(np.int64)
                    for v in (hashes, tx.mix(hashes + np.uint64(1)))]
            ends = np.arange(0, keys.size + 1, KEYS, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "words": pa.array(np.diff(bounds)), "name": pa.array(name[0]),
                "name2": pa.array(name[1]),
                "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().astype(np.int64)))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, words long, name long, name2 long, keys array<long>")


def edit_distances(a: list[np.ndarray], b: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distance of each pair of word sequences, exact up to ``band`` and larger than it otherwise."""
    width = 2 * band + 1
    la, lb = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    left = np.zeros((len(a), la.max() + 1), np.uint32)
    right = np.zeros((len(a), max(lb.max(), la.max()) + width + 1), np.uint32)
    for k, (x, y) in enumerate(zip(a, b)):
        left[k, :len(x)], right[k, band:band + len(y)] = x, y
    shift = np.arange(width, dtype=np.int32)
    cost = np.where(shift >= band, shift - band, 1 << 20).astype(np.int32)[None].repeat(len(a), 0)
    result = np.full(len(a), band + 1)
    for i in range(la.max() + 1):
        done = np.flatnonzero((la == i) & (abs(lb - la) <= band))
        result[done] = np.minimum(cost[done, (lb - la)[done] + band], band + 1)
        # Costs never fall again, so pairs that are all too far apart need no further steps.
        if i == la.max() or i % 32 == 31 and cost.min() > band:
            break
        step = cost + (left[:, i:i + 1] != right[:, i:i + width])
        np.minimum(step[:, :-1], cost[:, 1:] + 1, out=step[:, :-1])
        if i < band:
            step[:, band - i - 1] = np.minimum(step[:, band - i - 1], i + 1)
            step[:, :band - i - 1] = 1 << 20
        step -= shift
        cost = np.minimum.accumulate(step, 1) + shift
    return result


def similar(a: list[np.ndarray], b: list[np.ndarray], threshold: float, lengths: np.ndarray | None = None) -> np.ndarray:
    """Whether the edit similarity (1 - distance / longer length) of each pair reaches ``threshold``.

    Pairs without their common start and end need ``lengths``, the longer length of each whole pair.
    """
    longest = np.array([max(len(x), len(y), 1) for x, y in zip(a, b)])
    allowed = np.floor((1 - threshold) * (longest if lengths is None else lengths) + 1e-9).astype(int)
    result = np.zeros(len(a), bool)
    open_ = []
    for k, (x, y) in enumerate(zip(a, b)):
        if abs(len(x) - len(y)) > allowed[k]:
            continue
        both = np.sort(np.concatenate([np.unique(x), np.unique(y)]))
        if len(np.unique(x)) - (both[1:] == both[:-1]).sum() <= allowed[k]:
            open_.append(k)
    for part in (0.15, 1.0):  # most pairs need a narrow band only
        bands = np.maximum(np.ceil(allowed * part).astype(int), 1)
        left, todo = [], sorted(open_, key=lambda k: longest[k])
        while todo:
            n = 1
            while n < len(todo) and (n + 1) * (longest[todo[n]] + 2 * bands[todo[n]]) < 400_000 and longest[todo[n]] < 1.3 * longest[todo[0]] + 16:
                n += 1
            group, todo = todo[:n], todo[n:]
            band = int(bands[group].max())
            far = edit_distances([a[k] for k in group], [b[k] for k in group], band)
            for k, d in zip(group, far):
                if d <= min(band, allowed[k]):
                    result[k] = True
                elif band < allowed[k]:
                    left.append(k)
        open_ = left
    return result


def further_keys(centre: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], threshold: float) -> np.ndarray:
    """Keys of each ``other`` text that differs from its ``centre``: ``2 * KEYS`` per row, 0 where there is none.

    The first half comes from shingles that the centre lacks, if any words lie outside the shared
    ones; the second from the shared shingles, if nearly all words lie inside them.
    """
    rows = len(other[1]) - 1
    (theirs, their_row), (found, row) = shingles(*centre), shingles(*other)
    tag = lambda hashes, rows: tx.mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    shared = np.isin(tag(found, row), tag(theirs, their_row))
    first = np.searchsorted(row, np.arange(rows))
    start = (np.arange(len(row)) - first[row] + other[1][row])[shared]
    change = np.zeros(len(other[0]) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, np.minimum(start + SHINGLE_WORDS, other[1][row[shared] + 1]), -1)
    outside = tx.row_sums(np.cumsum(change[:-1]) == 0, other[1]) / np.maximum(np.diff(other[1]), 1)
    own = order_keys(found[~shared], row[~shared], rows, 2)
    inside = order_keys(found[shared], row[shared], rows, 1)
    inside[outside > 1 - threshold] = 0
    return np.concatenate([own, np.where(inside > 0, tx.mix(inside + np.uint64(1)), inside)], 1)


def compared(pairs: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of document ids with ``alike``, and further keys of b where the texts are not."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def compare(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            for part, _, _ in tx.pieces(iter([batch]), "text_b"):
                a, b = (word_hashes(*tx.text_bytes(part.column(side))) for side in ("text_a", "text_b"))
                short = [[(hashes[x:y] >> np.uint64(32)).astype(np.uint32) for x, y in zip(bounds[:-1], bounds[1:])] for hashes, bounds in (a, b)]
                alike = similar(*short, threshold)
                keys = further_keys(a, b, threshold).view(np.int64)
                keys[alike] = 0
                ends = np.append(0, np.cumsum((keys != 0).sum(1))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(alike),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[keys != 0]))], ["a", "b", "alike", "keys"])

    return (pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, alike boolean, keys array<long>"))


def linked_pairs(members: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of similar documents that connect all those found through the keys of ``members`` (first, key)."""
    done: list[DataFrame] = []
    while True:
        centres = members.groupBy("key").agg(F.min("first").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
        pairs = members.join(centres, "key").where("first <> a").select("a", F.col("first").alias("b")).distinct()
        if done:
            pairs = pairs.join(reduce(DataFrame.unionByName, done).select("a", "b"), ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, done).where("alike").select("a", "b") if done else pairs
        done.append(stored(compared(pairs, documents, threshold), "compared"))
        # New keys hold within one centre: all its documents lack or share the same text.
        members = (done[-1].where("not alike").select("a", F.col("b").alias("first"), F.explode("keys").alias("key"))
                   .select("first", F.xxhash64("a", "key").alias("key")))


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and group_id (the smallest doc_id of its group) of every document.

    ``documents`` needs doc_id and text; other columns are ignored. A null or empty text is alone in
    its group, a text without words is in a group with equal ones only, and rows that repeat a
    doc_id count as one document, the one with the smallest words.
    """
    signed = stored(signatures(documents), "signatures")
    # Of equal texts, the smallest id stands for all.
    copies = signed.where("words > 0").groupBy("name", "name2").agg(F.min("doc_id").alias("first"), F.min("keys").alias("keys"))
    groups = connected_groups(linked_pairs(copies.select("first", F.explode("keys").alias("key")), documents, threshold))
    stands_for = signed.where("words > 0").join(copies.select("name", "name2", "first"), ["name", "name2"]).select("doc_id", "first")
    return (signed.select("doc_id").distinct().join(stands_for.groupBy("doc_id").agg(F.min("first").alias("first")), "doc_id", "left")
            .join(groups.select(F.col("id").alias("first"), "group"), "first", "left")
            .select("doc_id", F.coalesce("group", "first", "doc_id").alias("group_id")))

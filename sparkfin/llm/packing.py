"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest. Which rests share a
sequence is a cutting-stock problem over the histogram of their lengths: a pattern says how many
pieces of each length fill one sequence, a linear program chooses how often each pattern is used,
and a knapsack over the program's prices proposes the next pattern worth having. The rounded-down
uses are handed out to the pieces in the order of their rank within a length; the few pieces left
over are packed best-fit. Only the histogram, whose size is fixed, is gathered in one place.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from sparkfin.llm import text as tx
from sparkfin.llm.store import stored

#: Lengths are rounded up to multiples of this many tokens in the histogram.
STEP = 8
#: A worker remembers the ids of so many different words before it starts afresh.
KNOWN_WORDS = 1_500_000
_SLOT_BITS = 22

# Kinds of bytes: blanks, letters, digits, punctuation, and what may join with its neighbours
# (apostrophes, the signs of special tokens, characters beyond Latin-1).
_BLANK, _LETTER, _DIGIT, _POINT, _OPEN = range(5)
_KIND = np.full(256, _OPEN, np.uint8)
_KIND[0:128] = _POINT
_KIND[[9, 10, 11, 12, 13, 32]] = _BLANK
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[[ord(c) for c in "'<|>"]] = _OPEN
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of runs of one kind, which the tokenizer treats each by itself."""
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (kind[1:] != kind[:-1]) & ((kind[1:] != _OPEN) & (kind[:-1] != _OPEN) | (kind[1:] == _BLANK) | (kind[:-1] == _BLANK))
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    solid = kind[bounds[:-1]] != _BLANK
    return bounds[:-1][solid], bounds[1:][solid]


class WordIds:
    """Token ids of many texts at once, for word-level BPE that lowers case and drops white space.

    Each different word is encoded once and remembered under a 64-bit hash of its bytes.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelled = {c: split(chr(c))[0][0] for c in (*range(97, 123), *range(0xDF, 0x100)) if c != 0xF7}
        self.clear()

    def clear(self) -> None:
        self.known, self.entry = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS, np.int32)
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; plain letters go straight to the merges, anything else through all steps."""
        plain = [bool(_PLAIN.fullmatch(w)) for w in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        merge, spelled = self.model.tokenize, self.spelled
        return [[t.id for t in merge(w.translate(spelled))] if p else next(others).ids for w, p in zip(words, plain)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's number of ids."""
        if len(self.starts) > KNOWN_WORDS:
            self.clear()
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are matched before case is lowered
            data = tx.lowered(data)
            raw = data.tobytes()
        start, stop = chunks(data, offsets)
        hashes = tx.span_hash(tx.byte_hashes(data), start, stop)
        slot = hashes >> np.uint64(64 - _SLOT_BITS)
        entry = self.entry[slot]
        miss = np.flatnonzero(self.known[slot] != hashes)
        if len(miss):
            new, first, at = np.unique(hashes[miss], return_index=True, return_inverse=True)
            first = miss[first]
            got = self.encode_words([raw[a:b].decode() for a, b in zip(start[first].tolist(), stop[first].tolist())])
            counts = np.fromiter(map(len, got), np.int32, len(got))
            entry[miss] = len(self.starts) + at
            slots = new >> np.uint64(64 - _SLOT_BITS)
            free = self.known[slots] == 0  # a taken slot keeps its word
            self.entry[slots[free]] = len(self.starts) + np.flatnonzero(free)
            self.known[slots[free]] = new[free]
            lost = free & (self.known[slots] != new)
            self.known[slots[lost]] = 0
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts, dtype=np.int64) - counts])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(got), np.uint32, int(counts.sum()))])
            self.counts = np.concatenate([self.counts, counts])
        counts = self.counts[entry].astype(np.int64)
        ends = np.cumsum(counts)
        step = np.repeat(self.starts[entry] - (ends - counts), counts)
        bounds = np.append(0, ends)[np.searchsorted(start, offsets)]
        return self.ids[step + np.arange(len(step))], np.diff(bounds)


_encoders: dict[str, WordIds] = {}


def encoder(definition: str) -> WordIds:
    """This worker's encoder; it keeps what it knows from one task to the next."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordIds(definition)
    return _encoders[definition]


def token_pieces(documents: DataFrame, definition: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut every ``length`` ids.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers) and
    doc_tokens. A null or empty text is the single id ``end_id``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        words = encoder(shared.value)
        for batch, data, offsets in tx.pieces(batches):
            ids, counts = words.encode(data, offsets)
            closed = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            n = -(-counts // length)
            row = np.repeat(np.arange(len(n)), n)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * length
            size = np.minimum(length, counts[row] - start)
            at = (np.cumsum(counts) - counts)[row] + start
            raw = memoryview(closed.tobytes())
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + size).tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": pa.array(start), "length": pa.array(size),
                "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": pa.array(counts[row])})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity`` with pieces of the given sizes, each used freely."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, "right"))
        best[room] = best[room - 1]
        if fits:
            value = best[room - sizes[:fits]] + prices[:fits]
            k = int(value.argmax())
            if value[k] > best[room]:
                best[room], taken[room] = value[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(best[capacity]), pattern


def choose_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-4,
                    max_steps: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, from the linear program's solution.

    Stops once the value found is within ``gap`` of the least number of sequences possible.
    """
    least = (sizes * demand).sum() / capacity
    fill = capacity // sizes
    patterns, inverse, uses = np.diag(fill.astype(float)), np.diag(1.0 / fill), demand / fill
    for _ in range(max_steps):
        if uses.sum() <= (1 + gap) * least:
            break
        prices = inverse.sum(0)
        value, column = best_pattern(sizes, prices, capacity)
        if value <= 1 + gap:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        patterns[:, out] = column
    return patterns, uses


def plan_sequences(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, {size: pieces in each}) that together hold exactly the demand."""
    patterns, uses = choose_patterns(sizes, demand.astype(float), capacity)
    left, plan = demand.astype(int).copy(), []
    for pattern, use in zip(patterns.T.astype(int), np.floor(uses + 1e-6).astype(int)):
        held = np.flatnonzero(pattern)
        use = min([use, *(left[held] // pattern[held])])
        if use > 0:
            left -= use * pattern
            plan.append((int(use), {int(sizes[k]): int(pattern[k]) for k in held}))
    rest: list[tuple[int, dict[int, int]]] = []
    for k in range(len(sizes) - 1, -1, -1):
        size = int(sizes[k])
        for _ in range(left[k]):
            fitting = [i for i, (room, _) in enumerate(rest) if room >= size]
            if fitting:
                i = min(fitting, key=lambda i: rest[i][0])
                room, held = rest[i]
            else:
                i, room, held = len(rest), capacity, {}
                rest.append((room, held))
            held[size] = held.get(size, 0) + 1
            rest[i] = (room - size, held)
    return plan + [(1, held) for _, held in rest]


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``length`` tokens.

    ``pieces`` needs doc_id, start and length, with (doc_id, start) different in every row; other
    columns are kept. No sequence holds more than ``length`` tokens, and its pieces lie end to end.
    """
    # Stored first: dealing out by range reads its input twice.
    sized = stored(pieces.withColumn("size", F.ceil(F.col("length") / STEP).cast("long")), "pieces")
    ordered = sized.repartitionByRange("size", "doc_id", "start").sortWithinPartitions("size", "doc_id", "start")
    # The high bits of the generated id are the partition, the low ones the row's place in it.
    ranked = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "ranked-pieces")
    parts = {r[0]: r[1] for r in ranked.groupBy(F.shiftright("at", 33)).count().collect()}
    histogram = dict(sorted((r[0], r[1]) for r in ranked.groupBy("size").count().collect()))
    before = dict(zip(sorted(parts), np.cumsum([0, *(parts[p] for p in sorted(parts))]).tolist()))
    first = dict(zip(histogram, np.cumsum([0, *histogram.values()]).tolist()))
    plan = plan_sequences(np.array(list(histogram)), np.array(list(histogram.values())), length // STEP) if histogram else []
    # One line per pattern and size: from which overall rank on, which sequence, how many pieces in each.
    lines, sequence = [], 0
    for uses, held in plan:
        for size, each in held.items():
            lines.append((first[size], sequence, each))
            first[size] += uses * each
        sequence += uses
    lines = np.array(sorted(lines), np.int64).reshape(-1, 3)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy()
            part, inverse = np.unique(at >> 33, return_inverse=True)
            rank = (at & ((1 << 33) - 1)) + np.array([before[p] for p in part.tolist()], np.int64)[inverse]
            line = lines[np.searchsorted(lines[:, 0], rank, "right") - 1]
            yield batch.append_column("sequence_id", pa.array(line[:, 1] + (rank - line[:, 0]) // line[:, 2]))

    schema = T.StructType([*ranked.schema.fields, T.StructField("sequence_id", T.LongType())])
    within = Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.mapInArrow(place, schema)
            .withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0))).drop("size", "at"))

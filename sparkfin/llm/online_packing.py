"""Packing documents into training sequences as they arrive, with a bounded number of open sequences.

Each task puts every piece into the open sequence whose free space it fits best. Which amounts of
free space are on offer is kept in a bitset, so the best fit is the lowest bit from the piece's
length up. If a new sequence is needed while the most allowed are open, the fullest one closes. Pieces that
arrive in one batch are placed longest first, which leaves the short ones to fill the gaps.

Sequences still open at the end of a task are not written half empty: their pieces go to a next
pass with at least sixteen times fewer tasks, until one task is left. A task thus only ever holds
the pieces of its open sequences.

Defined results: a null or empty text is the single id ``end_id``; rows that repeat an id are packed
each by itself; an empty table gives an empty result; other columns of the documents are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfin.llm.byte_tokens import byte_tokenizer
from sparkfin.llm.store import stored

#: Sequences a task keeps open.
OPEN_SEQUENCES = 4096
#: A later pass gives one task as many tokens as this many sets of open sequences can hold.
_NARROWING = 16

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences and their pieces, found by free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.count = 0, 0  # bit k of ``free``: a sequence with k free tokens is open
        self.by_space: dict[int, list[list[dict]]] = {}

    def take(self, fitting: int) -> tuple[int, list[dict]]:
        """Remove the open sequence with the least free space of those in ``fitting``, a part of ``free``."""
        space = (fitting & -fitting).bit_length() - 1
        held = self.by_space[space].pop()
        if not self.by_space[space]:
            self.free ^= 1 << space
        self.count -= 1
        return space, held

    def add(self, piece: dict) -> list[dict] | None:
        """Place a piece; returns the pieces of the sequence that this closes, if any."""
        size = piece["length"]
        fitting = self.free >> size << size
        space, held = self.take(fitting) if fitting else (self.capacity, [])
        held.append(piece)
        space -= size
        if not space:
            return held
        closed = self.take(self.free)[1] if self.count == self.limit else None
        self.by_space.setdefault(space, []).append(held)
        self.free |= 1 << space
        self.count += 1
        return closed

    def rest(self) -> Iterator[list[dict]]:
        while self.free:
            yield self.take(self.free)[1]


def byte_pieces(documents: DataFrame, definition: bytes, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's byte-level token ids, closed by ``end_id``, as pieces of at most ``length`` ids.

    Only longer documents are cut, from the end on: their first piece may be shorter than the others.
    Returns doc_id, piece (from 0), start, length and ids_crc32 (of the ids as little-endian 32-bit numbers).
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(shared.value, specials=True)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*tokenizer.encode(text.as_py() or ""), end_id], "<u4").tobytes()
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % length + 1, n + 1, length)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, _PIECES)


def fill_sequences(pieces: DataFrame, capacity: int, limit: int, step: int, last: bool) -> DataFrame:
    """One pass: sequence_id and offset of every piece; both are null where a sequence stays open."""
    names = pieces.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, number, schema, done = OpenSequences(capacity, limit), step << 56 | TaskContext.get().partitionId() << 32, None, []

        def close(held: list[dict], keep_open: bool = False) -> None:
            nonlocal number
            at = 0
            for piece in held:
                done.append(piece | {"sequence_id": None if keep_open else number, "offset": None if keep_open else at})
                at += piece["length"]
            number += 1

        for batch in batches:
            schema = schema or pa.schema([*batch.schema, ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for piece in sorted(batch.to_pylist(), key=lambda p: -p["length"]):
                closed = opened.add(piece)
                if closed:
                    close(closed)
            yield pa.RecordBatch.from_pylist(done, schema)
            done.clear()
        for held in opened.rest():
            close(held, keep_open=not last)
            if len(done) > 10_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done.clear()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.select(names).mapInArrow(fill, schema)


def pack_online(pieces: DataFrame, capacity: int = 2048, limit: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of at most ``capacity`` tokens (column ``length``) with the sequence and offset each is put at.

    Other columns are kept; a sequence_id or offset that is already there is replaced.
    """
    rest, packed, last = pieces.drop("sequence_id", "offset"), [], False
    while not last:
        filled = stored(fill_sequences(rest, capacity, limit, len(packed), last=False), "sequences")
        packed.append(filled.where(F.col("sequence_id").isNotNull()))
        rest = filled.where(F.col("sequence_id").isNull()).drop("sequence_id", "offset")
        tokens = rest.agg(F.sum("length")).first()[0] or 0
        tasks = -(-tokens // (_NARROWING * limit * capacity))
        last = tasks <= 1
        rest = rest.repartition(max(tasks, 1))
    packed.append(stored(fill_sequences(rest, capacity, limit, len(packed), last=True), "sequences"))
    result = packed[0]
    for part in packed[1:]:
        result = result.unionByName(part)
    return result

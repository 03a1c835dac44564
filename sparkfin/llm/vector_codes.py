"""Vectors compressed to a few bytes: product codes learnt on whole numbers, the same on every run.

A vector's components become integers and are cut into parts; each part is replaced by the number of
its nearest codebook entry. The integers of one dimension take few different values, so every block of
vectors stores, for each dimension, a dictionary of its values and a small code per vector. A round
tabulates the squared differences of each dictionary value to all entries; the distance of a part is
then a gather and an add per dimension, and no vector is multiplied out again.

Defined results: vectors that are null, empty, of another length than the first kept one, or that hold
null or non-finite components are left out. Components beyond +-16,384 count as that bound, which keeps
every sum exact. With fewer vectors than entries, the codebooks are as short. Rows that repeat an id are
coded each by itself. An empty table gives an empty result and empty codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfin.llm.store import stored

#: Vectors per stored block.
BLOCK_ROWS = 8192
_BOUND = 1 << 26


class Codebooks(NamedTuple):
    """Integer entries of all parts side by side, one row per entry, and where each part starts and ends."""

    entries: np.ndarray
    bounds: np.ndarray

    def listed(self) -> list[int]:
        """All components by part, entry and position within the part."""
        return [x for a, b in zip(self.bounds[:-1], self.bounds[1:]) for x in self.entries[:, a:b].ravel().tolist()]


def is_whole(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * scale), -_BOUND, _BOUND).astype(np.int64)


def encode_blocks(vectors: DataFrame, width: int, scale: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of vectors: their ids and labels, each dimension's dictionary and each vector's codes.

    ``vectors`` needs id, label and vector, all vectors of ``width`` components. Codes are stored by dimension.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                values = scaled(part.column("vector").flatten().to_numpy(zero_copy_only=False), scale).reshape(-1, width)
                found = [np.unique(values[:, d], return_inverse=True) for d in range(width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([part.column("label").to_pylist()], pa.list_(pa.int64())),
                     pa.array([[len(v) for v, _ in found]], pa.list_(pa.int32())),
                     pa.array([np.concatenate([v for v, _ in found]).astype("<i4").tobytes()], pa.binary()),
                     pa.array([np.stack([c for _, c in found]).astype("<u2").tobytes()], pa.binary())],
                    ["ids", "labels", "sizes", "dictionaries", "codes"])

    return vectors.mapInArrow(encode, "ids array<long>, labels array<long>, sizes array<int>, dictionaries binary, codes binary")


def assigned(block: dict, books: Codebooks) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """Per part: its number, each vector's nearest entry and squared distance, the dictionaries and codes of its dimensions."""
    dictionaries = np.split(np.frombuffer(block["dictionaries"], "<i4").astype(np.int64), np.cumsum(block["sizes"])[:-1])
    codes = np.frombuffer(block["codes"], "<u2").reshape(len(dictionaries), -1)
    for part, (a, b) in enumerate(zip(books.bounds[:-1], books.bounds[1:])):
        distance = np.zeros((codes.shape[1], len(books.entries)), np.int64)
        for d in range(a, b):
            distance += ((dictionaries[d][:, None] - books.entries[:, d]) ** 2)[codes[d]]
        nearest = distance.argmin(1)  # the first of equal ones
        yield part, nearest, distance[np.arange(len(nearest)), nearest], dictionaries[a:b], list(codes[a:b])


def moved(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    n, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n, width), np.int64), np.zeros((n, len(books.bounds) - 1), np.int64)
        for batch in batches:
            for block in batch.select(["sizes", "dictionaries", "codes"]).to_pylist():
                for part, nearest, _, dictionaries, codes in assigned(block, books):
                    counts[:, part] += np.bincount(nearest, minlength=n)
                    for d, (values, code) in enumerate(zip(dictionaries, codes), books.bounds[part]):
                        # How often each entry got each dictionary value.
                        met = np.bincount(nearest * len(values) + code, minlength=n * len(values)).reshape(n, -1)
                        sums[:, d] += met @ values
        totals = np.concatenate([sums, counts], 1).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["at", "total"])

    found = blocks.mapInArrow(add_up, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(n * (width + len(books.bounds) - 1), np.int64)
    totals[[r.at for r in found]] = [r.total for r in found]
    totals = totals.reshape(n, -1)
    counts = np.repeat(totals[:, width:], np.diff(books.bounds), axis=1)
    return books._replace(entries=np.where(counts > 0, totals[:, :width] // np.maximum(counts, 1), books.entries))


def coded(blocks: DataFrame, books: Codebooks) -> DataFrame:
    """id, label, code (two hex digits a part) and error (summed squared distances) of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                parts = [(nearest, distance) for _, nearest, distance, _, _ in assigned(block, books)]
                digits = np.stack([nearest for nearest, _ in parts], 1).astype(np.uint8).tobytes().hex()
                step = 2 * len(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["ids"], pa.int64()), pa.array(block["labels"], pa.int64()),
                     pa.array([digits[k:k + step] for k in range(0, len(digits), step)], pa.string()),
                     pa.array(sum(distance for _, distance in parts), pa.int64())], ["id", "label", "code", "error"])

    return blocks.mapInArrow(assign, "id long, label long, code string, error long")


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors (id, label, code, error) and the codebooks they refer to.

    A component x counts as floor(scale * x). The codebooks start as the ``entries`` vectors with the
    smallest ids and move ``rounds`` times; at most 256 entries fit a code.
    """
    whole = vectors.where(is_whole(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"))
    first = whole.orderBy("id", "vector").first()
    width = len(first.vector) if first else 0
    whole = whole.where(F.size("vector") == width)
    start = [r.vector for r in whole.orderBy("id", "vector").limit(entries).collect()]
    books = Codebooks(scaled(np.array(start, np.float64).reshape(len(start), width), scale),
                      np.linspace(0, width, parts + 1).astype(int))
    if not first:
        return whole.selectExpr("id", "label", "'' AS code", "0L AS error"), books
    blocks = stored(encode_blocks(whole, width, scale), "vector-blocks")
    for _ in range(rounds):
        books = moved(blocks, books)
    return stored(coded(blocks, books), "vector-codes"), books

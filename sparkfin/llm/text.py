"""Numpy views of a text column inside a task: its bytes, its words and hashes of byte spans.

Everything works on the UTF-8 bytes of many documents at once, so a task spends its time in numpy
rather than in per-document Python. ``pieces`` keeps what is held at a time near ``PIECE_BYTES``
whatever the size of the Arrow batches; a document is never divided between pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 3_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters, digits and every byte of a multi-byte character.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[48:58] = WORD_BYTE[65:91] = WORD_BYTE[97:123] = WORD_BYTE[128:] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Record batches cut so that each holds about ``limit`` bytes of text, or one longer document."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                   offsets[start:stop + 1] - offsets[start])
            start = stop


def lowered(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 capitals in lower case; the byte positions stay as they are."""
    low = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    low[capital] += 32
    return low


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def _power(name: str, base: int, size: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < size:
        steps = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps)
    return have[:size]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` gives the hash of any span of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", _MULTIPLIER, len(values)), out=sums[1:])
    return sums


def byte_hashes(data: np.ndarray) -> np.ndarray:
    return prefix_hashes(_BYTE_VALUES[data])


def span_hash(sums: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the spans [start, stop), equal wherever the spans' contents are equal."""
    down = _power("down", pow(_MULTIPLIER, -1, 2**64), len(sums))
    return mix((sums[stop] - sums[start]) * down[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every word, and the row each lies in. Words never cross rows."""
    inside = WORD_BYTE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = (inside[0], inside[-1]) if len(data) else (False, False)
    edge[1:-1] = inside[1:] != inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
    bounds = np.flatnonzero(edge)
    if len(joined):
        bounds = np.sort(np.concatenate([bounds, joined, joined]))
    start, stop = bounds[::2], bounds[1::2]
    return start, stop, np.searchsorted(offsets, start, "right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in every row; empty rows give 0."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]

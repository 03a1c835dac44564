"""Text quality by a generalised additive model with pairwise interactions.

Each document becomes a dozen measures of its text. The model is a sum of lookup tables: one per
measure, and one per pair of measures for the pairs that explain most of what the single tables
leave over. Tables are learned by boosting: the measures take turns, and at each turn a shallow
tree over one measure's bins (or a coarse grid over a pair's) adds a small correction. Scoring a
document is one bin search per measure and one addition per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfin.llm import text as tx

MEASURES = ("log_bytes", "word_bytes", "log_line_words", "capital_share", "digit_share", "symbol_share",
            "stop_share", "exclamation_share", "repeated_word_share", "short_word_share", "distinct_word_share",
            "repeated_line_share")
PAIR_BINS = 8

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_STOP = np.isin(np.arange(256), np.frombuffer(b".?!", np.uint8))
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8))


def _distinct(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Number of different hashes in every row."""
    order = np.sort((hashes >> np.uint64(24)) | (row.astype(np.uint64) << np.uint64(40)))
    new = np.ones(len(order), bool)
    new[1:] = order[1:] != order[:-1]
    return np.bincount((order[new] >> np.uint64(40)).astype(np.int64), minlength=rows)


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` per document; an empty text has 0 in all of them."""
    n = len(offsets) - 1
    start, stop, row = tx.words(data, offsets)
    sums = tx.byte_hashes(tx.lowered(data))
    hashes = tx.span_hash(sums, start, stop)
    same = np.zeros(len(row), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    count = np.bincount(row, minlength=n)
    per_word, per_byte = np.maximum(count, 1), np.maximum(np.diff(offsets), 1)
    share = lambda flags, of: tx.row_sums(flags, offsets) / of
    capital = (data >= 65) & (data <= 90)
    line_end = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], line_end[line_end + 1 < len(data)] + 1]))
    line_row = np.searchsorted(offsets, line_start, "right") - 1
    line_stop = np.append(line_start[1:], len(data))
    lines = np.bincount(line_row, minlength=n)
    distinct_lines = _distinct(line_row, tx.span_hash(sums, line_start, line_stop), n)
    return np.column_stack([
        np.log1p(np.diff(offsets)),
        np.bincount(row, stop - start, n) / per_word,
        np.log1p(count / np.maximum(lines, 1)),
        share(capital, np.maximum(tx.row_sums(_LETTER[data], offsets), 1)),
        share((data >= 48) & (data <= 57), per_byte),
        share(_SYMBOL[data], per_byte),
        share(_STOP[data], per_word),
        share(data == 33, per_word),
        np.bincount(row, same, n) / per_word,
        np.bincount(row, stop - start <= 2, n) / per_word,
        _distinct(row, hashes, n) / per_word,
        1 - distinct_lines / np.maximum(lines, 1)])


def measured(documents: DataFrame) -> DataFrame:
    """doc_id and the array ``measures`` of every document; a null text counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tx.pieces(batches):
            x = measures(data, offsets)
            ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "measures": pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        measure, "doc_id long, measures array<double>")


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of high quality for each row of measures."""
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], "right")]
        coarse = {k: np.searchsorted(self.pair_edges[k], x[:, k], "right") for pair in self.pairs for k in pair[:2]}
        for a, b, table in self.pairs:
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _tree(grad: np.ndarray, weight: np.ndarray, depth: int, smoothing: float) -> np.ndarray:
    """Values per bin of a tree that splits the ordered bins at most ``depth`` times in a row."""
    g, w = np.append(0, np.cumsum(grad)), np.append(0, np.cumsum(weight))
    values = np.empty(len(grad))

    def split(lo: int, hi: int, left: int) -> None:
        gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + smoothing)
        cuts = np.arange(lo + 1, hi)
        if left and len(cuts):
            gains = gain(lo, cuts) + gain(cuts, hi) - gain(lo, hi)
            best = int(gains.argmax())
            if gains[best] > 1e-9:
                split(lo, cuts[best], left - 1)
                split(cuts[best], hi, left - 1)
                return
        values[lo:hi] = (g[hi] - g[lo]) / (w[hi] - w[lo] + smoothing)

    split(0, len(grad), depth)
    return values


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 64, rounds: int = 150, pair_rounds: int = 60,
                 n_pairs: int = 6, depth: int = 2, rate: float = 0.15, smoothing: float = 5.0) -> AdditiveModel:
    """Boost the single tables in turn, then those of the ``n_pairs`` pairs with most left to explain."""
    cut = lambda k, n: np.unique(np.quantile(x[:, k], np.linspace(0, 1, n + 1)[1:-1]))
    columns = range(x.shape[1])
    edges, pair_edges = [cut(k, bins) for k in columns], [cut(k, PAIR_BINS) for k in columns]
    at = [np.searchsorted(edges[k], x[:, k], "right") for k in columns]
    coarse = [np.searchsorted(pair_edges[k], x[:, k], "right") for k in columns]
    prior = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(prior / (1 - prior)))
    total = np.full(len(y), base)
    tables = [np.zeros(len(e) + 1) for e in edges]
    slopes = lambda: (y - (p := 1 / (1 + np.exp(-total))), p * (1 - p))
    for _ in range(rounds):
        for k in columns:
            miss, weight = slopes()
            step = rate * _tree(np.bincount(at[k], miss, len(tables[k])), np.bincount(at[k], weight, len(tables[k])), depth, smoothing)
            tables[k] += step
            total += step[at[k]]
    cells = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a in columns for b in range(a)}
    grid = lambda cell, v: np.bincount(cell, v, PAIR_BINS**2)
    miss, weight = slopes()
    gain = {p: (grid(c, miss) ** 2 / (grid(c, weight) + smoothing)).sum() for p, c in cells.items()}
    chosen = sorted(gain, key=gain.get, reverse=True)[:n_pairs]
    pairs = {p: np.zeros(PAIR_BINS**2) for p in chosen}
    for _ in range(pair_rounds):
        for p in chosen:
            miss, weight = slopes()
            step = rate * grid(cells[p], miss) / (grid(cells[p], weight) + smoothing)
            pairs[p] += step
            total += step[cells[p]]
    return AdditiveModel(edges, tables, pair_edges, [(*p, t.reshape(PAIR_BINS, -1)) for p, t in pairs.items()], base)


def fit_quality(measured_documents: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> AdditiveModel:
    """Learn the model from at most ``max_documents`` labelled documents, in hash order of their ids.

    ``labels`` needs doc_id and quality (0 or 1). Without labels every document scores one half.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = (measured_documents.join(labels, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
            .select("quality", "measures").toPandas())
    x = np.stack(rows["measures"].to_list()) if len(rows) else np.zeros((0, len(MEASURES)))
    if not len(x):
        zero = [np.zeros(0) for _ in MEASURES]
        return AdditiveModel(zero, [np.zeros(1) for _ in MEASURES], zero, [], 0.0)
    return fit_additive(x, rows["quality"].to_numpy().astype(float))


def score_quality(measured_documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every measured document."""
    shared = measured_documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("measures").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(shared.value.scores(x))})

    return measured_documents.select("doc_id", "measures").mapInArrow(score, "doc_id long, score double")

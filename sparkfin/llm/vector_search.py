"""Nearest vectors by inner product, through a pruned proximity graph per shard.

Vectors are spread over shards of bounded size. Within a shard every vector gets a few out-edges:
a greedy search from a common entry point proposes neighbours, and of these a closer one removes
those that lie much nearer to it than to the vector itself, which leaves edges in many directions.
A query walks each shard's graph, always expanding the best candidates of a beam of fixed width.

Equal vectors are indexed once, with the smallest ids that have them. Vectors of different norms
get one more component that makes their norms equal, so that the nearest is the one with the largest
inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkfin.llm.store import stored

SHARD_ROWS, QUERY_ROWS = 8192, 4096
DEGREE, BUILD_BEAM, SEARCH_BEAM = 32, 64, 192
#: How much nearer to a kept neighbour a candidate must be than to the vector itself to be pruned.
RELAXED = 1.2


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int,
                expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best vectors found for each query and their products, best first; -1 where none."""
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    ids = np.full((n, beam), -1)
    score = np.full((n, beam), -np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    ids[:, 0], score[:, 0], opened[:, 0], seen[:, entry] = entry, queries @ vectors[entry], False, True
    while True:
        waiting = np.where(opened, beam, np.arange(beam))
        pick = np.partition(waiting, expand - 1, 1)[:, :expand]
        live = np.flatnonzero(pick.min(1) < beam)
        if not len(live):
            return ids, score
        pick = pick[live]
        source = np.where(pick < beam, ids[live[:, None], np.minimum(pick, beam - 1)], -1)
        of, column = np.nonzero(pick < beam)
        opened[live[of], pick[of, column]] = True
        near = np.where(source[:, :, None] >= 0, graph[source], -1).reshape(len(live), -1)
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[live[:, None], near]] = -1
        seen[live[:, None], near] = True
        seen[:, -1] = False
        value = np.where(near >= 0, np.einsum("nkd,nd->nk", vectors[near], queries[live]), -np.inf).astype(np.float32)
        all_ids, all_score = np.hstack([ids[live], near]), np.hstack([score[live], value])
        all_open = np.hstack([opened[live], near < 0])
        best = np.argsort(-all_score, 1, kind="stable")[:, :beam]
        at = np.arange(len(live))[:, None]
        ids[live], score[live], opened[live] = all_ids[at, best], all_score[at, best], all_open[at, best]


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours of each vector in ``own`` from its candidates (-1: none)."""
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == own[:, None]] = -1
    x = vectors[candidates]
    norm = (vectors[0] ** 2).sum()
    far = np.where(candidates >= 0, 2 * (norm - np.einsum("nkd,nd->nk", x, vectors[own])), np.inf)
    between = 2 * (norm - x @ x.transpose(0, 2, 1))
    kept, rows = np.full((len(own), DEGREE), -1), np.arange(len(own))
    for k in range(DEGREE):
        best = far.argmin(1)
        there = np.isfinite(far[rows, best])
        if not there.any():
            break
        kept[:, k] = np.where(there, candidates[rows, best], -1)
        far[there, best[there]] = np.inf
        far[there[:, None] & (RELAXED**2 * between[rows, best] <= far)] = np.inf
    return kept


def build_graph(vectors: np.ndarray, block: int = 256) -> tuple[np.ndarray, int]:
    """Out-edges of every vector (-1: none) and the entry point; all vectors have the same norm."""
    n, random = len(vectors), np.random.default_rng(5)
    entry = int((vectors @ vectors.mean(0)).argmax())
    graph = np.full((n + 1, DEGREE), -1)  # the last row stands for no vector
    order = random.permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    done = 1
    while done < n:  # blocks grow with the graph, so that early ones find each other
        own = order[done:done + min(block, done)]
        done += len(own)
        found, _ = beam_search(vectors, graph, entry, vectors[own], BUILD_BEAM)
        graph[own] = prune(vectors, own, found)
        back = np.stack([graph[own].ravel(), np.repeat(own, DEGREE)])
        back = back[:, back[0] >= 0]
        back = back[:, np.argsort(back[0], kind="stable")]
        target, first, count = np.unique(back[0], return_index=True, return_counts=True)
        for wide in np.unique(-(-count // DEGREE)):  # targets with similar numbers of new edges together
            some = np.flatnonzero(-(-count // DEGREE) == wide)
            slot = np.arange(wide * DEGREE)
            new = np.where(slot < count[some, None], back[1][np.minimum(first[some, None] + slot, back.shape[1] - 1)], -1)
            for at in range(0, len(some), 1024):
                t = target[some[at:at + 1024]]
                graph[t] = prune(vectors, t, np.hstack([graph[t], new[at:at + 1024]]))
    return graph, entry


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null or zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(frame: pd.DataFrame) -> tuple[np.ndarray, bytes]:
    matrix = np.stack(frame["vector"].to_numpy()).astype(np.float64)
    return matrix, matrix.tobytes()


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank (from 1), vec_id and score.

    Both inputs need vec_id and embedding. A query's own row is not among its results; ties go to
    the smaller vec_id. Vectors that are null, zero or hold null or non-finite components, or whose
    length is not the most frequent one, take no part.
    """
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(usable("vector"))
    kept = clean(vectors)
    facts = kept.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("norm")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if facts is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, top, shards = facts["size"], facts["norm"], -(-facts["n"] // SHARD_ROWS)
    # The k + 1 smallest ids of equal vectors are all that any query can need of them.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (kept.where(F.size("vector") == size).withColumn("nth", nth).where(F.col("nth") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                .withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int")))

    def index(frame: pd.DataFrame) -> pd.DataFrame:
        matrix, raw = _packed(frame)
        extra = np.sqrt(np.maximum(top - (matrix**2).sum(1), 0))
        graph, entry = build_graph(np.column_stack([matrix, extra]).astype(np.float32))
        ids = frame["ids"].to_numpy()
        return pd.DataFrame({"shard": [int(frame["shard"].iloc[0])], "entry": [entry], "vectors": [raw], "graph": [graph.astype(np.int32).tobytes()],
                             "counts": [np.array([len(x) for x in ids], np.int32).tobytes()], "ids": [np.concatenate(ids).astype(np.int64).tobytes()]})

    indexes = stored(distinct.groupBy("shard").applyInPandas(index, "shard int, entry int, vectors binary, graph binary, counts binary, ids binary"), "vector-index")
    asked = clean(queries).where(F.size("vector") == size)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy("block").applyInPandas(
        lambda frame: pd.DataFrame({"block": [int(frame["block"].iloc[0])], "query_ids": [frame["vec_id"].to_numpy(np.int64).tobytes()], "queries": [_packed(frame)[1]]}),
        "block int, query_ids binary, queries binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                matrix = np.frombuffer(row["vectors"]).reshape(-1, size)
                extra = np.sqrt(np.maximum(top - (matrix**2).sum(1), 0))
                walked = np.column_stack([matrix, extra]).astype(np.float32)
                graph = np.frombuffer(row["graph"], np.int32).reshape(-1, DEGREE)
                ids, counts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int32)
                first = np.cumsum(counts) - counts
                query_ids, asked_for = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"]).reshape(-1, size)
                for at in range(0, len(query_ids), 512):
                    q = asked_for[at:at + 512]
                    found, _ = beam_search(walked, graph, row["entry"], np.column_stack([q, np.zeros(len(q))]).astype(np.float32), max(SEARCH_BEAM, 2 * k))
                    found = found[:, :k + 1 + 4]  # a few more, as the walk ranks in single precision
                    of, place = np.nonzero(found >= 0)
                    hit = found[of, place]
                    score = np.einsum("nd,nd->n", matrix[hit], q[of])
                    again = np.repeat(np.arange(len(hit)), counts[hit])
                    within = np.arange(len(again)) - np.repeat(np.cumsum(counts[hit]) - counts[hit], counts[hit])
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[at:at + 512][of[again]]), pa.array(ids[first[hit[again]] + within]), pa.array(score[again])],
                                                     ["query_id", "vec_id", "score"])

    pairs = (indexes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block")
             .repartition(int(shards * blocks), "shard", "block"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.mapInArrow(search, schema).where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))

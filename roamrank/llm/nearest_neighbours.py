"""Approximate nearest neighbours by inner product, with a small-world graph per shard.

Each shard's hierarchical graph is one row of flat neighbour arrays.  Graphs and blocks of queries are
stored once; a task reads a group of graphs and a group of blocks, walks every graph for every query and
passes on each query's nearest only, and Spark merges the groups' results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.llm.shared import saved
from roamrank.llm.vectors import for_each_length, packed_blocks, unpacked, usable_vectors

SHARD = 8192
QUERIES = 256
#: Into how many groups the graphs are put; each passes on its k nearest of every query, however many graphs it has.
GROUPS = 8
#: Blocks of queries that a task holds at a time.
BLOCKS = 8
LINKS = 24
CANDIDATES = 48
RANDOM_LINKS = 4
LEVEL_SHARE = 16


def _neighbours(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Links between the rows of one level.

    Of a row's nearest candidates those come first that are nearer to it than to any chosen before, so
    that links point in different directions; then the nearest of the others, and a few at random.
    """
    n, width = len(x), min(CANDIDATES, len(x) - 1)
    if width < 1:
        return np.zeros((n, 1), dtype=np.int32)
    out = []
    norms = (x * x).sum(axis=1)
    for start in range(0, n, 256):
        rows = np.arange(start, min(start + 256, n))
        away = norms[rows, None] + norms - 2 * x[rows] @ x.T
        away[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(away, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(away, near, 1), axis=1), 1)
        to_row = np.take_along_axis(away, near, 1)
        points = x[near]
        between = norms[near][:, :, None] + norms[near][:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, dtype=bool)
        for k in range(width):
            chosen[:, k] = ~(chosen & (between[:, k] < to_row[:, k, None])).any(axis=1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        out.append(np.concatenate([np.take_along_axis(near, order, 1), rng.integers(0, n, (len(rows), RANDOM_LINKS))], axis=1))
    return np.concatenate(out).astype(np.int32)


def _points(vectors: np.ndarray, longest: float) -> np.ndarray:
    x = vectors / longest
    return np.column_stack([x, np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0))]).astype(np.float32)


def build_graph(ids: np.ndarray, vectors: np.ndarray, longest: float) -> dict:
    """A shard's graph: for each level its members and their neighbours among them, the smallest level first.

    One more dimension brings all vectors to the length `longest`; the nearest of such vectors to a query
    are those of the largest inner product.
    """
    x = _points(vectors, longest)
    rng = np.random.default_rng(len(ids))
    order, levels, size = rng.permutation(len(ids)), [], len(ids)
    while True:
        members = np.sort(order[:size])
        levels.insert(0, (members.astype(np.int32), _neighbours(x[members], rng)))
        if size <= 2 * LEVEL_SHARE:
            short = vectors.astype(np.float32)
            return {"ids": ids, "vectors": short if (short == vectors).all() else vectors, "longest": longest, "levels": levels}
        size //= LEVEL_SHARE


def _walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int, at_once: int = 4) -> np.ndarray:
    """From `entries`, visit the neighbours of each query's best `width` rows until all of these have been visited."""
    rows = np.arange(len(queries))[:, None]
    best = entries
    score = np.einsum("qd,qkd->qk", queries, x[best])
    seen = np.zeros((len(queries), len(x)), dtype=bool)
    seen[rows, best] = True
    visited = np.zeros(best.shape, dtype=bool)
    while True:
        rank = np.where(visited, -np.inf, score)
        pick = np.argsort(-rank, axis=1)[:, :at_once]
        live = np.take_along_axis(rank, pick, 1) > -np.inf
        if not live.any():
            return np.take_along_axis(best, np.argsort(-score, axis=1), 1)
        visited[rows, pick] = True
        new = links[np.take_along_axis(best, pick, 1)].reshape(len(queries), -1)
        order = np.argsort(new, axis=1)
        new = np.take_along_axis(new, order, 1)
        fresh = ~seen[rows, new] & np.repeat(live.any(axis=1, keepdims=True), new.shape[1], axis=1)
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        more = np.full(new.shape, -np.inf, dtype=np.float32)
        at = np.nonzero(fresh)
        more[at] = np.einsum("nd,nd->n", queries[at[0]], x[new[at]])
        best, score, visited = np.concatenate([best, new], 1), np.concatenate([score, more], 1), np.concatenate([visited, ~fresh], 1)
        keep = np.argpartition(-score, min(width, score.shape[1]) - 1, axis=1)[:, :width]
        best, score, visited = (np.take_along_axis(v, keep, 1) for v in (best, score, visited))


def search_graph(graph: dict, queries: np.ndarray, width: int) -> np.ndarray:
    """For each query the places of up to `width` near vectors of the shard, repeats possible in tiny shards."""
    q = np.column_stack([queries / np.maximum(np.sqrt((queries * queries).sum(axis=1, keepdims=True)), 1e-300), np.zeros(len(queries))]).astype(np.float32)
    found, points = None, _points(graph["vectors"].astype(np.float64), graph["longest"])
    for members, links in graph["levels"]:
        if found is None:
            entries = np.broadcast_to(np.arange(len(members)), (len(q), len(members)))
        else:
            entries = np.searchsorted(members, found[:, :8])
        found = members[_walk(points[members], links, q, entries, width)]
    return found


def _search(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """The `k` nearest of each query over all graphs that it comes with."""
    best: dict[int, tuple] = {}
    for graph, block, queries in unpacked(batches, "graph", "asked", "data"):
        places = np.sort(search_graph(graph, queries["vectors"], width), axis=1)
        ids = graph["ids"][places]
        scores = np.einsum("qd,qkd->qk", queries["vectors"], graph["vectors"][places].astype(np.float64))
        bad = ids == queries["ids"][:, None]
        bad[:, 1:] |= places[:, 1:] == places[:, :-1]
        scores[bad] = -np.inf
        if block in best:
            ids, scores = np.concatenate([best[block][1], ids], axis=1), np.concatenate([best[block][2], scores], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        best[block] = queries["ids"], np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    for asked, ids, scores in best.values():
        kept = scores > -np.inf
        owner = np.repeat(asked, ids.shape[1]).reshape(ids.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v[kept]) for v in (owner, ids, scores)], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, width: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` rows found with the largest inner product for every row that `is_query` (over `id`) selects.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in double precision; ties
    go to the smaller id.  A query is not its own neighbour.  With k candidates or fewer, all are returned.
    Rows that `usable_vectors` leaves out are neither queries nor found, and a query finds only vectors of its own
    length.  `width` is how many near rows a walk keeps; a larger one finds more of the true neighbours.
    """
    rows = saved(usable_vectors(vectors, id_col, vector_col))
    return for_each_length(rows, partial(_nearest, is_query=is_query, k=k, width=width))


def _nearest(rows: DataFrame, is_query: Column, k: int, width: int) -> DataFrame:
    """The neighbours found among vectors of one length."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest, asked = rows.agg(F.count("*"), F.max(length), F.count_if(is_query)).first()
    shards, blocks = max(1, -(-count // SHARD)), max(1, -(-asked // QUERIES))

    def dealt(part: DataFrame, n: int, salt: str) -> DataFrame:
        return part.withColumn("part", F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int"))

    def grouped(packed: DataFrame, n: int) -> DataFrame:
        return saved(packed.repartitionByRange(n, "block"))

    graphs = grouped(packed_blocks(dealt(rows, shards, "shard"), "part", partial(build_graph, longest=longest)), min(shards, GROUPS))
    queries = packed_blocks(dealt(rows.where(is_query), blocks, "query"), "part", lambda ids, x: {"ids": ids, "vectors": x})
    queries = grouped(queries, -(-blocks // BLOCKS))
    # Every pair of stored groups is read by a task of its own, so neither side is shuffled or copied for the other.
    walks = graphs.select(F.col("data").alias("graph")).hint("shuffle_replicate_nl").crossJoin(queries.select(F.col("block").alias("asked"), "data"))
    found = walks.mapInArrow(partial(_search, k=k, width=max(width, k + 1)), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

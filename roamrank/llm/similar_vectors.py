"""All pairs of vectors above a cosine similarity, by dual traversal of cover trees.

Vectors are dealt to their nearest of a few pivots, and each pivot's vectors into blocks.  A block has a
cover tree: nested levels of nodes, each level with half the radius of the one above.  Two blocks are
compared from the top of their trees down; a pair of nodes whose centres are further apart than their
covering radii and the threshold together holds no similar pair and is dropped with all below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm.components import components
from roamrank.llm.shared import saved
from roamrank.llm.vectors import for_each_length, matrix, packed_blocks, unpacked, usable_vectors

PIVOTS = 8
BLOCK = 4096
RADII = (1.0, 0.5, 0.25)
ROWS = 512


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _distance(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * dots, 0))


def cover_tree(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Levels of (centres, covering radii, node of each point) over unit vectors; each node lies in one of the level above."""
    x = _unit(vectors)
    nodes, levels = [np.arange(len(x))], []
    for radius in RADII:
        finer = []
        for rest in nodes:
            while len(rest) > 1:
                near = x[rest] @ x[rest[0]] >= 1 - radius * radius / 2
                near[0] = True
                finer.append(rest[near])
                rest = rest[~near]
            if len(rest):
                finer.append(rest)
        nodes = finer
        node_of = np.empty(len(x), dtype=np.int64)
        node_of[np.concatenate(nodes)] = np.repeat(np.arange(len(nodes)), [len(n) for n in nodes])
        centres = np.array([n[0] for n in nodes])
        reach = np.zeros(len(nodes))
        np.maximum.at(reach, node_of, _distance(np.einsum("ij,ij->i", x, x[centres[node_of]])))
        levels.append((centres, reach, node_of))
    return {"ids": ids, "vectors": vectors, "levels": levels}


def similar(a: dict, b: dict, cosine: float) -> np.ndarray:
    """Which vectors of two blocks have that cosine or more, as a matrix."""
    x, y = _unit(a["vectors"]), _unit(b["vectors"])
    far = float(_distance(np.array(cosine)))
    points = [(np.arange(len(v)), np.zeros(len(v)), np.arange(len(v))) for v in (x, y)]
    above = [np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)]
    open_pairs = np.ones((1, 1), dtype=bool)
    for (centres_a, reach_a, node_a), (centres_b, reach_b, node_b) in zip([*a["levels"], points[0]], [*b["levels"], points[1]]):
        up_a, up_b = above[0][centres_a], above[1][centres_b]
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)[up_a]), np.flatnonzero(open_pairs.any(axis=0)[up_b])
        found = np.zeros((len(centres_a), len(centres_b)), dtype=bool)
        left, right, least = x[centres_a], y[centres_b], np.full(len(centres_a), cosine)
        if node_a is not points[0][2]:
            # Distance <= p + q, p being a's radius and the threshold and q b's radius, is dot + pq + q^2/2 >= 1 - p^2/2.
            p, q = reach_a + far, reach_b
            left = np.column_stack([left, p, np.ones(len(p))]).astype(np.float32)
            right = np.column_stack([right, q, q * q / 2]).astype(np.float32)
            least = (1 - p * p / 2 - 1e-5).astype(np.float32)
        right = right[columns].T
        for k in range(0, len(rows), ROWS):
            some = rows[k : k + ROWS]
            i, j = np.nonzero(left[some] @ right >= least[some, None])
            i, j = some[i], columns[j]
            kept = open_pairs[up_a[i], up_b[j]]
            found[i[kept], j[kept]] = True
        open_pairs, above = found, [node_a, node_b]
    return open_pairs


def _roots(ids_a: np.ndarray, ids_b: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix reaches through it."""
    a, b, none = ids_a.copy(), ids_b.copy(), np.iinfo(np.int64).max
    while True:
        before = a.sum(), b.sum()
        for k in range(0, len(a), ROWS):
            a[k : k + ROWS] = np.minimum(a[k : k + ROWS], np.where(links[k : k + ROWS], b, none).min(axis=1, initial=none))
        for k in range(0, len(b), ROWS):
            b[k : k + ROWS] = np.minimum(b[k : k + ROWS], np.where(links[:, k : k + ROWS], a[:, None], none).min(axis=0, initial=none))
        if before == (a.sum(), b.sum()):
            return a, b


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the two blocks of each pair, whose rows stand together; a block paired with itself has one row."""

    def links(a: dict, b: dict | None) -> pa.RecordBatch:
        found = similar(a, b or a, cosine)
        if b is None:
            np.fill_diagonal(found, False)
        counts = [found.sum(axis=1)] if b is None else [found.sum(axis=1), found.sum(axis=0)]
        sides = [(a["ids"], counts[0])] if b is None else [(a["ids"], counts[0]), (b["ids"], counts[1])]
        rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
        root_a, root_b = _roots(a["ids"][rows], (b or a)["ids"][columns], found[np.ix_(rows, columns)])
        ids = np.concatenate([own[n > 0] for own, n in sides])
        roots = root_a if b is None else np.concatenate([root_a, root_b])
        if b is None:
            roots = np.minimum(root_a, root_b)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([n[n > 0] for _, n in sides]).astype(np.int64)), pa.array(roots)], ["id", "links", "root"])

    waiting: dict[tuple, dict] = {}
    for low, high, data in unpacked(batches, "low", "high", "data"):
        if low == high:
            yield links(data, None)
        elif (low, high) in waiting:
            yield links(waiting.pop((low, high)), data)
        else:
            waiting = {(low, high): data}


def _links(rows: DataFrame, cosine: float) -> DataFrame:
    """(id, links, root) for the linked vectors of one length; an id has a row for each block that it was compared with."""
    pivots = _unit(matrix(first["vector"])) if (first := rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow()).num_rows else np.zeros((1, 1))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dots = _unit(matrix(batch["vector"])) @ pivots.T if batch.num_rows else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(dots.argmax(axis=1).astype(np.int32)), pa.array(_distance(dots.max(axis=1, initial=-1)))], ["id", "vector", "pivot", "away"])

    placed = saved(rows.mapInArrow(nearest, "id long, vector array<double>, pivot int, away double"))
    parts = {r["pivot"]: -(-r["count"] // BLOCK) for r in placed.groupBy("pivot").count().toLocalIterator()}
    starts = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    first, count = (F.element_at(F.create_map(*(F.lit(v) for item in d.items() for v in item)), F.col("pivot")) for d in ({p: starts[p] for p in parts} or {0: 0}, parts or {0: 1}))
    blocked = placed.withColumn("part", (first + F.pmod(F.xxhash64("id"), count)).cast("int"))
    summary = blocked.groupBy("part").agg(F.first("pivot").alias("pivot"), F.max("away").alias("reach")).toArrow().to_pandas()
    centres, reach, block = pivots[summary["pivot"].to_numpy()], summary["reach"].to_numpy(), summary["part"].to_numpy()
    limit = float(_distance(np.array(cosine))) + 1e-9

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                own = batch["block"][k].as_py()
                me = int(np.flatnonzero(block == own)[0])
                for other in block[_distance(centres @ centres[me]) <= reach + reach[me] + limit].tolist():
                    yield pa.RecordBatch.from_arrays([pa.array([min(own, other)], pa.int32()), pa.array([max(own, other)], pa.int32()), batch["data"].slice(k, 1)], ["low", "high", "data"])

    pairs = saved(packed_blocks(blocked, "part", cover_tree)).mapInArrow(partners, "low int, high int, data binary")
    return saved(pairs.repartition("low", "high").sortWithinPartitions("low", "high").mapInArrow(partial(_compare, cosine=cosine), "id long, links long, root long"))


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine in double precision is `cosine` or more.

    Returns one row per row of `vectors`: the id, n_links (other vectors linked directly), component_id
    (the smallest id reachable, itself included) and kept (whether it is that id).  Rows that
    `usable_vectors` leaves out link with nothing, and vectors of different lengths do not link.
    """
    rows = saved(usable_vectors(vectors, id_col, vector_col))
    found = for_each_length(rows, partial(_links, cosine=cosine))
    linked = found.groupBy("id").agg(F.sum("links").alias("n_links")).join(components(found.select("id", "root")).withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("parent", id_col)
    return (
        vectors.select(F.col(id_col).cast("long").alias(id_col)).join(linked, F.col(id_col) == F.col("id"), "left")
        .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col(id_col), F.lit(True)).alias("kept"))
    )

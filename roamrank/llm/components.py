"""Connected components of graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm.shared import saved


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in the links (a[i], b[i]), and for each the smallest id that it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(u):
        low = np.minimum(root[u], root[v])
        np.minimum.at(root, root[u], low)
        np.minimum.at(root, root[v], low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        open_links = root[u] != root[v]
        u, v = u[open_links], v[open_links]
    return nodes, nodes[root]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by one link from each id to the smallest that the partition connects it with."""
    links = [(batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches if batch.num_rows]
    if links:
        nodes, roots = smallest_reachable(*(np.concatenate(side) for side in zip(*links)))
        child = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(roots[child])], ["node", "parent"])


def components(links: DataFrame) -> DataFrame:
    """Find for every linked id the smallest id of its component.

    `links` has two bigint columns, in any order, repeats and self-links allowed.  Returns (node, parent)
    for every id but the smallest of its component; ids without links are absent.  Links are replaced by
    stars within partitions dealt by the larger id, until each id has one parent; then parents are
    replaced by their own parents until nothing changes.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where("node > parent")
    while True:
        links = saved(links.repartition("node").mapInArrow(_stars, "node long, parent long"))
        nodes, rows = links.agg(F.countDistinct("node"), F.count("*")).first()
        if nodes == rows:
            break
    while True:
        above = links.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = saved(links.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")))
        links = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return links

"""Embeddings as matrices: which rows take part, and blocks of them as packed rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of the rows that can be compared, one per id.

    Left out are null ids and vectors that are null, empty, all zero or hold null or non-finite components.  Of
    rows that repeat an id, the smallest vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def for_each_length(rows: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `step` makes of the vectors of each length, all together: vectors of two models cannot be compared."""
    lengths = sorted(r["n"] for r in rows.select(F.size("vector").alias("n")).distinct().collect())
    return reduce(DataFrame.unionByName, [step(rows.where(F.size("vector") == n)) for n in lengths] or [step(rows)])


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def packed_blocks(rows: DataFrame, by: str, pack: Callable[[np.ndarray, np.ndarray], dict]) -> DataFrame:
    """One row (block, data) for each value of the int column `by`, data being what `pack` makes of ids and vectors."""

    def step(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        data = pack(table["id"].to_numpy(), matrix(table["vector"]))
        return pa.table({"block": pa.array([table[by][0].as_py()], pa.int32()), "data": pa.array([pickle.dumps(data)], pa.binary())})

    return rows.select(by, "id", "vector").groupBy(by).applyInArrow(step, "block int, data binary")


def unpacked(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The rows of all batches, with binary columns unpacked."""
    for batch in batches:
        for k in range(batch.num_rows):
            values = (batch[c][k].as_py() for c in columns)
            yield tuple(pickle.loads(v) if isinstance(v, bytes) else v for v in values)

"""Helpers that several training-data operators use."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share: the session's spark.checkpoint.dir.

    Only a local session, whose executors are the driver itself, gets a new temporary folder where
    that setting is missing.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the shared folder, so that lost executors cost nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame, group: list[str], order: list[str], name: str, along: Column | None = None, facts: DataFrame | None = None, cells: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the order of `along` where it is given.

    Rows are dealt into cells by a hash of their `order` columns, so no task holds a whole group, nor all
    of a group's rows that agree in `along`; the cells' sizes give each cell its first number.  Rows that
    agree in all `order` columns are interchangeable.  `facts` has one row per group; its other columns
    are added to the group's rows.
    """
    df = df.withColumn("_along", F.lit(0) if along is None else along).withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    level, key = [*group, "_along"], [*group, "_along", "_cell"]
    counts = df.groupBy(*key).agg(F.count("*").alias("_n"))

    def before(count: str, inside: list[str], by: str) -> Column:
        return F.coalesce(F.sum(count).over(Window.partitionBy(*inside).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def to(table: DataFrame, columns: list[str], prefix: str) -> tuple[DataFrame, list[Column]]:
        return table.withColumnsRenamed({c: prefix + c for c in columns}), [F.col(c).eqNullSafe(F.col(prefix + c)) for c in columns]

    starts = counts.withColumn("_start", before("_n", level, "_cell"))
    if along is not None:
        levels = counts.groupBy(*level).agg(F.sum("_n").alias("_all")).withColumn("_first", before("_all", group, "_along")).drop("_all")
        levels, same = to(levels, level, "_l")
        starts = starts.join(levels, same).withColumn("_start", F.col("_start") + F.col("_first")).select(*key, "_start")
    if facts is not None:
        facts, same = to(facts, group, "_f")
        starts = starts.join(facts, same).drop(*(f"_f{c}" for c in group))
    starts, same = to(starts.drop("_n"), key, "_s")
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order)) - 1
    return (
        df.withColumn("_place", place).join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_along", "_cell", "_place", "_start", *(f"_s{c}" for c in key))
    )

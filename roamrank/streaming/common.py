"""Shared pieces of the streaming jobs: file-stream sources and stored results.

Whatever a micro-batch writes goes under its batch id; a replayed batch
rewrites the same folder, so results are exactly-once with the checkpointed
stream progress.  Jobs that keep rows by key store only the keys that a batch
touches (``add_history``, ``write_changes``); small tables are written whole,
version by version (``write_version``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import schemas
from roamrank.session import file_system

#: Histories are stored in this many folders, by a hash of the key.
BUCKETS = 64


def stream_table(
    spark: SparkSession, folder: str, name: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the parquet files of table ``name`` in ``folder`` as a stream, with the declared schema.

    ``file_glob`` picks the table's files when the folder holds other tables too.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of a versioned table (folders v=<n> with a _SUCCESS marker)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            try:
                out.append(int(name[2:]))
            except ValueError:
                pass
    return sorted(out)


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    vs = versions(spark, path)
    if not vs:
        return None
    return spark.read.parquet(f"{path}/v={vs[-1]}")


def previous_version(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    vs = [v for v in versions(spark, path) if v < before]
    if not vs:
        return None
    return spark.read.parquet(f"{path}/v={vs[-1]}")


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/v={version}")


def add_history(rows: DataFrame, key: str, path: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store a batch's rows; return the distinct keys in it and all rows ever stored for them.

    Rows lie in folders by a hash of their key, and only the folders of the batch's keys are read.
    """
    spark = rows.sparkSession
    stored = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))
    stored.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/batch={batch_id}")
    batch = spark.read.schema(stored.schema).parquet(f"{path}/batch={batch_id}")
    buckets = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    history = spark.read.schema(stored.schema).parquet(path).where(F.col("bucket").isin(buckets))
    return keys, history.join(keys, key, "left_semi").select(*rows.columns)


def write_changes(rows: DataFrame, keys: DataFrame, path: str, batch_id: int) -> None:
    """Store what a batch makes of its keys; a key that has no rows now gets one with ``present`` null."""
    (key,) = keys.columns
    keys.join(rows.withColumn("present", F.lit(True)), key, "left").write.mode("overwrite").parquet(f"{path}/v={batch_id}")


def current_rows(spark: SparkSession, path: str, key: str) -> tuple[DataFrame, DataFrame] | None:
    """All keys ever touched, and the rows that each has since its newest batch; None before the first batch."""
    if not versions(spark, path):
        return None
    rows = spark.read.parquet(path)
    newest = rows.groupBy(key).agg(F.max("v").alias("v"))
    return newest.select(key), rows.join(newest, [key, "v"]).where("present").drop("v", "present")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

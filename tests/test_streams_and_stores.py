"""Streams over split, out-of-order input equal the batch jobs; stored snapshots are idempotent."""

import os
import tempfile

from pyspark.sql import functions as F

from roamrank import queries as q
from roamrank.jobs import refresh, snapshot_store
from roamrank.schemas import TABLES
from roamrank.streaming import common, counters
from tests.compare import rows_of_spark


def _split_files(df, key, parts, folder):
    """Write ``df`` as several files, newest keys first, so a stream sees them out of order."""
    for i in reversed(range(parts)):
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _stream_from(spark, folder, name):
    # one sub-folder per arrival batch; the stream reads them one file per trigger
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_search_counts_stream_equals_batch(spark, sf001):
    t = q._t(spark, sf001)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = _split_files(t.searches, "search_id", 4, os.path.join(scratch, "in"))
    got = counters.search_counts_stream(spark, _stream_from(spark, folder, "searches"), os.path.join(scratch, "state"))
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(counters.search_counts(t.searches)))


def test_snapshot_write_is_idempotent(spark, sf001):
    scored = q.combined_scored(spark, sf001).where(F.col("run_id") % 5 == 0)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "snap")
    first = sorted(rows_of_spark(snapshot_store.snapshot_write(spark, scored, path)))
    second = sorted(rows_of_spark(snapshot_store.snapshot_write(spark, scored, path)))
    assert first == second and len(first) == scored.count()


def test_daily_refresh_twice_same_rows(spark, sf001):
    t = q._t(spark, sf001)
    day = str(q.latest_run_date(t.fetch_log))
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "daily")
    args = (spark, t.fetch_log, t.metric_rules, t.places, t.countries, folder, day)
    first = sorted(rows_of_spark(refresh.daily_refresh(*args)))
    second = sorted(rows_of_spark(refresh.daily_refresh(*args)))
    assert first == second and first
    cached = sorted(rows_of_spark(refresh.daily_refresh(*args, cache_only=True)))
    assert {r[0] for r in cached} >= {r[0] for r in first}


def test_versions_ignore_uncommitted_folders(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    common.write_version(spark.range(3), folder, 1)
    os.makedirs(os.path.join(folder, "v=2"))
    assert common.versions(spark, folder) == [1]

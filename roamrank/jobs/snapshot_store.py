"""The snapshot store: scored datasets written per (snapshot_key, snapshot_date) partition.

Writes replace only the partitions being written, so writing the same input twice leaves the same store and a
restarted job neither duplicates nor loses a day.

A store that the daily refresh keeps has a log beside it.  A day is written
first and then logged as stored; only after that are older days logged as
expired and their files removed.  Readers go by each day's last entry, so a stop
at any point leaves either the old days or the new one, never neither.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators import enrich, ranking
from roamrank.operators.common import latest_by, materialize
from roamrank.schemas import SNAPSHOT_COLUMN_NAMES, SNAPSHOT_COLUMNS
from roamrank.session import file_system
from roamrank.sources import snapshots as S

STORE_COLUMNS = ["snapshot_key", "snapshot_date", "src_order", *SNAPSHOT_COLUMN_NAMES]
LOG = "snapshot_key string, snapshot_date date, rows bigint, event string, by date, at timestamp_ntz"
#: How many folders the runs or snapshot keys of a day, or of a table without days, are spread over.
RUN_FOLDERS = 4


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path``; one without rows leaves no partition folder."""
    files, folder = file_system(spark, path)
    return files.exists(folder) and any(status.isDirectory() for status in files.listStatus(folder))


def in_folders(df: DataFrame, partition_cols: list[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with the folder columns under which its partitions are stored, and their names.

    A day has a folder of its own.  Runs and snapshot keys share RUN_FOLDERS folders by a hash: a long history has
    far more of them than a file system lists quickly, and each has only a few rows.
    """
    days = [c for c in partition_cols if c == "snapshot_date"]
    runs = [c for c in partition_cols if c != "snapshot_date"]
    return df.withColumn("run_folder", F.pmod(F.xxhash64(*runs), F.lit(RUN_FOLDERS)).cast("int")), [*days, "run_folder"]


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds, one per combination of ``partition_cols``.

    Other partitions that lie in the same folders are written again with the new ones.  A large folder is spread over
    several tasks and files.
    """
    spark = df.sparkSession
    rows, folders = in_folders(df, partition_cols)
    if is_stored(spark, path):
        rows = materialize(rows)
        stored = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        touched = stored.join(rows.select(*folders).distinct(), folders, "left_semi").select(*rows.columns)
        replaced = rows.select(*[F.col(c).alias(f"_new_{c}") for c in partition_cols]).distinct()
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in partition_cols])
        rows = rows.unionByName(touched.join(replaced, same, "left_anti"))
    (
        rows.hint("rebalance", *folders).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(path)
    )


def snapshot_write(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Store each run's dataset as the day's snapshot (key = run_id as text) and return the stored rows."""
    rows = materialize(scored.withColumn("snapshot_key", F.col("run_id").cast("string")).select(*STORE_COLUMNS))
    if rows.isEmpty():
        return spark.createDataFrame([], rows.schema)
    written = rows.select("snapshot_key", "snapshot_date").distinct()
    write_partitions(rows, path, ["snapshot_key", "snapshot_date"])
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.join(written, ["snapshot_key", "snapshot_date"], "left_semi").select(*STORE_COLUMNS)


def _day_folder(path: str, day) -> str:
    return f"{path}/snapshot_date={day}"


#: Day folders that this process has created, the only ones that it removes.
_own_folders: set[str] = set()


def log_days(days: DataFrame, path: str, event: str, by) -> None:
    """Add an entry per (snapshot_key, snapshot_date, rows) of ``days``: 'stored', or 'expired' by the refresh of day ``by``."""
    now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    entries = days.select("snapshot_key", "snapshot_date", "rows", F.lit(event).alias("event"), by.cast("date").alias("by"), now.alias("at"))
    entries.coalesce(1).write.mode("append").parquet(path + "_log")


def last_entries(spark: SparkSession, path: str) -> DataFrame:
    """The last entry of each stored day: (snapshot_key, snapshot_date, rows, event, by)."""
    if not _exists(spark, path + "_log"):
        return spark.createDataFrame([], LOG).drop("at")
    log = spark.read.schema(LOG).parquet(path + "_log")
    return latest_by(log, ["snapshot_key", "snapshot_date"], ["at"], ["rows", "event", "by"])


def store_days(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Write the datasets of runs as snapshots of their days, then log them as stored; returns the logged days."""
    rows = materialize(scored.withColumn("snapshot_key", F.col("run_id").cast("string")).select(*STORE_COLUMNS))
    days = materialize(rows.groupBy("snapshot_key", "snapshot_date").agg(F.count("*").alias("rows")))
    folders = {_day_folder(path, r["snapshot_date"]) for r in days.select("snapshot_date").distinct().collect()}
    _own_folders.update(folder for folder in folders if not _exists(spark, folder))
    if folders:
        write_partitions(rows, path, ["snapshot_date", "snapshot_key"])
        log_days(days, path, "stored", F.col("snapshot_date"))
    return days


def expire_days(spark: SparkSession, path: str, expired: DataFrame) -> None:
    """Log days (snapshot_key, snapshot_date, rows, by) as expired, then remove the files of those that this process wrote.

    The files of days stored by an earlier process stay where they are, unread, for the storage's own clean-up.
    """
    expired = materialize(expired)
    gone = [r["snapshot_date"] for r in expired.select("snapshot_date").distinct().collect()]
    if gone:
        log_days(expired, path, "expired", F.col("by"))
    for folder in _own_folders.intersection(_day_folder(path, day) for day in gone):
        files, stored = file_system(spark, folder)
        files.delete(stored, True)
        _own_folders.discard(folder)


def live_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored snapshot rows of days whose last log entry says that they are stored; None before the first one."""
    live = last_entries(spark, path).where("event = 'stored'").select("snapshot_key", "snapshot_date")
    if live.isEmpty():
        return None
    kinds = {"snapshot_key": "string", "snapshot_date": "date", "src_order": "bigint"} | dict(SNAPSHOT_COLUMNS)
    stored = spark.read.schema(", ".join(f"{c} {kinds[c]}" for c in STORE_COLUMNS)).parquet(path)
    return stored.join(live, ["snapshot_key", "snapshot_date"], "left_semi")


def load_snapshot_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Store the rows of a folder's valid snapshot files by key and day; returns what the folder's files left there.

    Beside the store lie the data lines whose field count differs from their header's (quarantined_lines) and the
    files that were left out, with the reason (skipped_files).  Loading a folder again replaces the same days.
    """
    lines = materialize(S.read_snapshot_files(spark, folder))
    files = S.snapshot_catalog(lines)
    checked = materialize(S.checked_lines(lines, files))
    validity = materialize(S.snapshot_validate(lines, files, checked))
    other = lines.select("file_name").distinct().join(files, "file_name", "left_anti").select("file_name", F.lit("other_name").alias("reason"))
    skipped = other.unionByName(validity.where("not valid").select("file_name", "reason"))
    skipped.write.mode("overwrite").parquet(f"{store}/skipped_files")
    S.bad_lines(checked).write.mode("overwrite").parquet(f"{store}/quarantined_lines")
    valid = validity.where("valid").select("file_name", "snapshot_key", "snapshot_date")
    rows = S.good_rows(checked).join(valid.select("file_name"), "file_name", "left_semi").select(*STORE_COLUMNS)
    write_partitions(rows, f"{store}/snapshots", ["snapshot_date", "snapshot_key"])
    if not is_stored(spark, f"{store}/snapshots"):
        return rows
    stored = spark.read.schema(rows.schema).parquet(f"{store}/snapshots").select(*STORE_COLUMNS)
    return stored.join(valid.select("snapshot_key", "snapshot_date").distinct(), ["snapshot_key", "snapshot_date"], "left_semi").select(*STORE_COLUMNS)


def snapshot_latest(lines: DataFrame, countries: DataFrame, home_country: str = enrich.HOME_COUNTRY) -> DataFrame:
    """Per key, the newest snapshot file's rows when that file is valid (no fallback to older days).

    Region and home-visa rules are applied again; scores stay as stored.
    """
    catalog = S.snapshot_catalog(lines)
    validity = S.snapshot_validate(lines, catalog)
    newest = S.newest_files(catalog).join(validity.where("valid").select("file_name"), "file_name", "left_semi")
    rows = S.snapshot_read_csv(lines, catalog).join(newest.select("file_name"), "file_name", "left_semi")
    rows = enrich.region_fill(rows, countries)
    rows = enrich.home_visa_override(rows, home_country)
    return rows.select("snapshot_key", "snapshot_date", "src_order", *SNAPSHOT_COLUMN_NAMES)


def snapshot_recommend(latest: DataFrame, **params) -> DataFrame:
    """The flagship recommendation on each key's latest valid snapshot, ranked per key."""
    return ranking.recommend(latest, keys=["snapshot_key"], **params)


def cached_latest(spark: SparkSession, path: str) -> DataFrame:
    """Cache-only read: per key the newest stored day's rows when that day is valid."""
    stored = live_store(spark, path)
    if stored is None:
        raise LookupError(f"no stored snapshot under {path}")
    per_day = stored.groupBy("snapshot_key", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count("city").alias("cities"), F.count("country").alias("countries")
    )
    newest = per_day.groupBy("snapshot_key").agg(F.max(F.struct("snapshot_date", "rows", "cities", "countries")).alias("d"))
    good = newest.where((F.col("d.rows") > 0) & (F.col("d.cities") > 0) & (F.col("d.countries") > 0)).select(
        "snapshot_key", F.col("d.snapshot_date").alias("snapshot_date")
    )
    out = stored.join(good, ["snapshot_key", "snapshot_date"], "left_semi")
    if out.limit(1).count() == 0:
        raise LookupError("no stored snapshot key has a valid newest day")
    return out




def _snapshot_latest_sql() -> str:
    from roamrank.functions.labels import REGION_RULES
    from roamrank.functions.sql_text import strip_sql
    from roamrank.sources.snapshots import SNAPSHOT_CATALOG_SQL, SNAPSHOT_READ_CSV_SQL, SNAPSHOT_VALIDATE_SQL

    filled = (f"coalesce(CASE WHEN {strip_sql('r.region')} <> '' THEN r.region END, "
              f"nullif({strip_sql('cr.region_raw')}, ''), 'Other')")
    s = strip_sql(filled)
    t = f"lower({s})"
    whens = " ".join(f"WHEN contains({t}, '{needle}') THEN '{name}'" for needle, name in REGION_RULES)
    canon = f"CASE {whens} WHEN {s} = '' THEN 'Other' ELSE {s} END"
    return f"""
WITH cat AS ({SNAPSHOT_CATALOG_SQL}),
v AS ({SNAPSHOT_VALIDATE_SQL}),
newest AS (SELECT snapshot_key, arg_max(file_name, snapshot_date) AS file_name FROM cat GROUP BY snapshot_key),
good AS (SELECT n.snapshot_key, c.snapshot_date FROM newest n JOIN v USING (file_name) JOIN cat c USING (file_name) WHERE v.valid),
r AS (SELECT * FROM ({SNAPSHOT_READ_CSV_SQL}) JOIN good USING (snapshot_key, snapshot_date)),
cr AS (SELECT country, arg_min(region, country_id) AS region_raw FROM countries GROUP BY country)
SELECT r.snapshot_key, r.snapshot_date, r.src_order, r.city, r.rent_1br_city_center_usd, r.internet_60mbps_usd,
  r.transport_monthly_pass_usd, r.monthly_cost, r.country,
  CASE WHEN {strip_sql('r.country')} IN ('United States', 'United States of America', 'USA', 'US') THEN true
       ELSE r.visa_free END AS visa_free,
  r.avg_internet_mbps, {canon} AS region, r.visa_score, r.nomad_score
FROM r LEFT JOIN cr ON cr.country = r.country
"""


_LATEST_WITH_PRICES_SQL = _snapshot_latest_sql()

SNAPSHOT_LATEST_SQL = (
    "SELECT snapshot_key, snapshot_date, src_order, city, monthly_cost, country, visa_free, avg_internet_mbps, "
    f"region, visa_score, nomad_score FROM ({_LATEST_WITH_PRICES_SQL})"
)

SNAPSHOT_RECOMMEND_SQL = f"""
WITH l AS ({_LATEST_WITH_PRICES_SQL}),
k AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_key ORDER BY nomad_score DESC NULLS LAST, src_order ASC) AS rn
  FROM l WHERE monthly_cost <= CAST(2000 AS DOUBLE) AND avg_internet_mbps >= CAST(25 AS DOUBLE) AND visa_free)
SELECT snapshot_key, CAST(rn AS INTEGER) AS rank, city, country,
  {', '.join(f"round_even({c} * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS {c}" if c != 'visa_free' and c not in ('city', 'country') else c
             for c in ['nomad_score', 'monthly_cost', 'avg_internet_mbps', 'visa_free', 'rent_1br_city_center_usd',
                       'internet_60mbps_usd', 'transport_monthly_pass_usd'])}
FROM k WHERE rn <= 100
"""

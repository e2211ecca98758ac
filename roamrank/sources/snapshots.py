"""Stored daily snapshot files, held as (file_name, line_no, text) lines.

File names look like ``combined_<key>_<yyyyMMdd>.csv``.  Lines are parsed
with a quote-aware field split in the JVM, columns are matched by header
name, and the files are then validated, ranked by date and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamrank.functions.numbers import strict_double
from roamrank.functions.sql_text import strip_sql
from roamrank.functions.text import strip
from roamrank.operators.common import materialize
from roamrank.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_REQUIRED

PREFIX = "combined_"
SUFFIX = ".csv"

# One CSV field after a separating comma: a double-quoted part with "" escapes and what follows it, or plain
# text, which may hold quotes.  The possessive loops take one step per escape, however long the field.
_QUOTED = '"([^"]*+(?:""[^"]*+)*+)"([^,]*+)'
_FIELD_PATTERN = f",({_QUOTED}|[^,]*+)"


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines (file_name, line_no, text) of the CSV files in a folder, as the functions below take them.

    A line ends at LF or CR LF and nowhere else, also within quotes.  Large files are read in blocks by several
    tasks: a line's number is its place in its block after the lines of all blocks before.  Empty lines count but
    are left out, as is a byte order mark.  Names are as the file system has them.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
    # Paths come encoded, but with plus signs as they are.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    rows = materialize(files.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value"))
    blocks = rows.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    # One row per block, so this window holds only a file's list of blocks.
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.join(blocks.withColumn("before", F.coalesce(before, F.lit(0))), ["file_name", "block"])
    number = (F.col("before") + F.col("place") - F.col("first") + 1).cast("int")
    text = F.regexp_replace("value", "\r$", "")
    text = F.when(number == 1, F.regexp_replace(text, r"^\x{FEFF}", "")).otherwise(text)
    return placed.select("file_name", number.alias("line_no"), text.alias("text")).where("text != ''")


def snapshot_catalog(lines: DataFrame) -> DataFrame:
    """Snapshot files with their key and date from the name; other names are ignored."""
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    name = F.col("file_name")
    core = F.expr(f"substring(file_name, {len(PREFIX) + 1}, length(file_name) - {len(PREFIX) + len(SUFFIX)})")
    files = files.where(name.startswith(PREFIX) & name.endswith(SUFFIX) & (F.length(name) > len(PREFIX) + len(SUFFIX)))
    files = files.withColumn("_core", core)
    tag = F.substring_index(F.col("_core"), "_", -1)
    key = F.expr("substring(_core, 1, length(_core) - length(substring_index(_core, '_', -1)) - 1)")
    files = files.withColumn("_tag", tag).withColumn("snapshot_key", F.when(F.col("_core").contains("_"), key))
    date = F.try_to_date(F.col("_tag"), "yyyyMMdd")
    real = F.col("_tag").rlike("^[0-9]{8}$") & (F.date_format(date, "yyyyMMdd") == F.col("_tag"))
    files = files.withColumn("snapshot_date", date).where(
        F.coalesce(real, F.lit(False)) & F.col("snapshot_key").isNotNull() & (F.col("snapshot_key") != "")
    )
    return files.select("file_name", "snapshot_key", "snapshot_date", "lines", (F.col("lines") - 1).alias("data_lines"))


def parsed_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog lines with their fields and their file's header fields; each line number occurs once per file.

    Only the short lists of files and headers are joined to the lines, so the text itself need not be shuffled.
    """
    dl = lines.join(catalog.select("file_name", "snapshot_key", "snapshot_date"), "file_name")
    dl = dl.withColumn("fields", fields_of("text"))
    header = dl.where(F.col("line_no") == 1).select("file_name", F.col("fields").alias("header"))
    return dl.where(F.col("line_no") > 1).join(header, "file_name", "left")


def _part(field, group: int):
    return F.call_function("regexp_extract", field, F.lit(f"^{_QUOTED}$"), F.lit(group))


def fields_of(text):
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col(text) if isinstance(text, str) else text), F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(f"^{_QUOTED}$"),
            F.concat(F.replace(_part(f, 1), F.lit('""'), F.lit('"')), _part(f, 2)),
        ).otherwise(f),
    )


def _field(name: str):
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))


def _typed(v, kind: str):
    v = F.nullif(v, F.lit(""))
    if kind == "double":
        return strict_double(v)
    if kind == "int":
        d = strict_double(v)
        return F.when(d == F.floor(d), d.try_cast("int"))
    if kind == "boolean":
        return F.coalesce(F.lower(v) == "true", F.lit(False))
    return v


def checked_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every data line of catalog files, typed, with ``ok`` telling whether it has as many fields as its header.

    ``good_rows`` and ``bad_lines`` take their rows from it, so lines are split once for both.
    """
    fields, header = F.size("fields"), F.size("header")
    ok = F.coalesce(fields == header, F.lit(False))
    # The columns are looked up as one array: as single columns, each use of one below would look it up again, in code
    # too long to be compiled.
    found = F.transform(
        F.array(*[F.lit(c) for c, _ in SNAPSHOT_COLUMNS]),
        lambda name: F.try_element_at("fields", F.nullif(F.array_position("header", name), F.lit(0)).cast("int")),
    )
    return parsed_lines(lines, catalog).withColumn("found", found).select(
        "snapshot_key",
        "snapshot_date",
        F.col("line_no").alias("src_order"),
        *[_typed(F.col("found")[i], k).alias(c) for i, (c, k) in enumerate(SNAPSHOT_COLUMNS)],
        "file_name",
        ok.alias("ok"),
        F.when(~ok, F.struct("text", fields.alias("fields"), header.alias("header_fields"))).alias("bad"),
    )


def good_rows(checked: DataFrame) -> DataFrame:
    """The typed rows of lines that fit their header."""
    return checked.where("ok").drop("ok", "bad")


def bad_lines(checked: DataFrame) -> DataFrame:
    """The lines whose field count differs from their header's."""
    return checked.where("not ok").select("file_name", F.col("src_order").alias("line_no"), "bad.*")


def snapshot_read_csv(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed snapshot rows of catalog files, columns matched by header name; lines that don't fit it are left out."""
    return good_rows(checked_lines(lines, catalog))


def snapshot_validate(lines: DataFrame, catalog: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Per catalog file: row count, required columns, and whether the file is usable (with reason).

    A caller that has the lines' ``checked_lines`` passes them, so that lines are not split again.
    """
    read = snapshot_read_csv(lines, catalog) if checked is None else good_rows(checked)
    counts = read.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("city").alias("_cities"), F.count("country").alias("_countries")
    )
    headers = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", fields_of("text").alias("header"))
    )
    required = F.array(*[F.lit(c) for c in SNAPSHOT_REQUIRED])
    has_cols = F.coalesce(F.size(F.array_except(required, F.col("header"))) == 0, F.lit(False))
    out = catalog.join(counts, "file_name", "left").join(headers, "file_name", "left")
    out = out.select(
        "file_name",
        "snapshot_key",
        "snapshot_date",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        has_cols.alias("has_columns"),
        F.coalesce("_cities", F.lit(0)).alias("_cities"),
        F.coalesce("_countries", F.lit(0)).alias("_countries"),
    )
    reason = (
        F.when(F.col("rows") == 0, "empty")
        .when(~F.col("has_columns"), "missing_columns")
        .when(F.col("_cities") == 0, "no_city")
        .when(F.col("_countries") == 0, "no_country")
        .otherwise("ok")
    )
    return out.select(
        "file_name", "snapshot_key", "snapshot_date", "rows", "has_columns", (reason == "ok").alias("valid"), reason.alias("reason")
    )


def newest_files(catalog: DataFrame) -> DataFrame:
    """Per snapshot key, the catalog file with the greatest date."""
    best = catalog.groupBy("snapshot_key").agg(F.max(F.struct("snapshot_date", "file_name")).alias("b"))
    return best.select("snapshot_key", F.col("b.snapshot_date").alias("snapshot_date"), F.col("b.file_name").alias("file_name"))


def snapshot_retention(validity: DataFrame, cache_only: bool = False) -> DataFrame:
    """keep/expire per catalog file: each key keeps only its newest valid day (all files when none is valid)."""
    preserved = validity.where("valid").groupBy("snapshot_key").agg(F.max("snapshot_date").alias("_keep_date"))
    out = validity.join(preserved, "snapshot_key", "left")
    keep = F.col("_keep_date").isNull() | (F.col("snapshot_date") == F.col("_keep_date"))
    action = F.lit("keep") if cache_only else F.when(keep, "keep").otherwise("expire")
    return out.select("file_name", "snapshot_key", "snapshot_date", action.alias("action"))


def snapshot_changes(read_rows: DataFrame, validity: DataFrame) -> DataFrame:
    """Per key and consecutive pair of valid days: cities added, removed or kept, with cost and score moves."""
    valid_files = validity.where("valid").select("file_name", "snapshot_key", "snapshot_date")
    rows = read_rows.join(valid_files.select("file_name"), "file_name", "left_semi").where(F.col("city").isNotNull())
    first = rows.groupBy("snapshot_key", "snapshot_date", "city").agg(
        F.min(F.struct("src_order", "monthly_cost", "nomad_score")).alias("r")
    )
    days = valid_files.select("snapshot_key", "snapshot_date").distinct()
    # One row per valid day of a key, so this window holds only a key's day list.
    w = Window.partitionBy("snapshot_key").orderBy("snapshot_date")
    pairs = days.withColumn("prev_date", F.lag("snapshot_date").over(w)).where(F.col("prev_date").isNotNull())
    new = pairs.join(first, ["snapshot_key", "snapshot_date"]).select(
        "snapshot_key", "snapshot_date", "city", F.col("r").alias("new")
    )
    old = pairs.join(
        first.withColumnRenamed("snapshot_date", "prev_date"), ["snapshot_key", "prev_date"]
    ).select("snapshot_key", "snapshot_date", "city", F.col("r").alias("old"))
    both = new.join(old, ["snapshot_key", "snapshot_date", "city"], "full")
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("kept")
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    return both.select(
        "snapshot_key",
        "snapshot_date",
        "city",
        status.alias("status"),
        F.when(kept, F.col("new.monthly_cost") - F.col("old.monthly_cost")).alias("cost_change"),
        F.when(kept, F.col("new.nomad_score") - F.col("old.nomad_score")).alias("score_change"),
    )


def snapshot_visa_blank(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Data lines whose visa_free field is empty or white space (older readers took them as visa-free)."""
    rows = parsed_lines(lines, catalog).where(F.coalesce(F.size("fields") == F.size("header"), F.lit(False)))
    v = _field("visa_free")
    blank = v.isNotNull() & (strip(v) == "")
    city = F.when(_field("city") != "", _field("city"))
    return rows.where(blank).select("file_name", "line_no", city.alias("city"))


# DuckDB statements of the same results over snapshot_lines, used as independent checks.

SNAPSHOT_CATALOG_SQL = """
WITH f AS (SELECT file_name, count(DISTINCT line_no) AS lines FROM snapshot_lines GROUP BY file_name),
c AS (
  SELECT *, substr(file_name, 10, length(file_name) - 13) AS core FROM f
  WHERE starts_with(file_name, 'combined_') AND ends_with(file_name, '.csv') AND length(file_name) > 13),
t AS (
  SELECT *, regexp_extract(core, '_([^_]*)$', 1) AS tag, regexp_extract(core, '^(.*)_[^_]*$', 1) AS snapshot_key
  FROM c WHERE contains(core, '_'))
SELECT file_name, snapshot_key, CAST(try_strptime(tag, '%Y%m%d') AS DATE) AS snapshot_date, lines, lines - 1 AS data_lines
FROM t
WHERE regexp_full_match(tag, '[0-9]{8}') AND snapshot_key <> ''
  AND strftime(try_strptime(tag, '%Y%m%d'), '%Y%m%d') = tag
"""

_FIELDS_SQL = (
    "list_transform(regexp_extract_all(',' || text, ',(\"(?:[^\"]|\"\")*\"|[^,\"]*)', 1), "
    "lambda f: CASE WHEN starts_with(f, '\"') AND ends_with(f, '\"') AND length(f) >= 2 "
    "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
)

_PARSED_SQL = f"""
cat AS ({SNAPSHOT_CATALOG_SQL}),
l AS (SELECT DISTINCT ON (file_name, line_no) * FROM snapshot_lines WHERE file_name IN (SELECT file_name FROM cat)),
p AS (SELECT file_name, line_no, {_FIELDS_SQL} AS fields FROM l),
h AS (SELECT file_name, fields AS header FROM p WHERE line_no = 1),
d AS (SELECT p.*, h.header FROM p LEFT JOIN h USING (file_name) WHERE p.line_no > 1)
"""


def _sql_field(name: str) -> str:
    return f"CASE WHEN list_position(header, '{name}') > 0 THEN fields[list_position(header, '{name}')] END"


def _sql_typed(name: str, kind: str) -> str:
    v = f"nullif({_sql_field(name)}, '')"
    num = (f"CASE WHEN regexp_full_match({strip_sql(v)}, '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?') "
           f"THEN CAST({strip_sql(v)} AS DOUBLE) END")
    if kind == "double":
        return num
    if kind == "int":
        return f"CASE WHEN {num} = floor({num}) THEN CAST({num} AS INTEGER) END"
    if kind == "boolean":
        return f"coalesce(lower({v}) = 'true', false)"
    return v


SNAPSHOT_READ_CSV_SQL = f"""
WITH {_PARSED_SQL}
SELECT cat.snapshot_key, cat.snapshot_date, d.line_no AS src_order,
  {", ".join(f"{_sql_typed(c, k)} AS {c}" for c, k in SNAPSHOT_COLUMNS)}
FROM d JOIN cat USING (file_name)
WHERE len(d.fields) = len(d.header)
"""

SNAPSHOT_VALIDATE_SQL = f"""
WITH {_PARSED_SQL},
r AS (
  SELECT file_name, count(*) AS rows, count(nullif({_sql_field('city')}, '')) AS cities,
         count(nullif({_sql_field('country')}, '')) AS countries
  FROM d WHERE len(fields) = len(header) GROUP BY file_name),
v AS (
  SELECT cat.file_name, cat.snapshot_key, cat.snapshot_date, coalesce(r.rows, 0) AS rows,
    coalesce(list_has_all(h.header, {[c for c in SNAPSHOT_REQUIRED]}), false) AS has_columns,
    coalesce(r.cities, 0) AS cities, coalesce(r.countries, 0) AS countries
  FROM cat LEFT JOIN r USING (file_name) LEFT JOIN h USING (file_name)),
w AS (
  SELECT *, CASE WHEN rows = 0 THEN 'empty' WHEN NOT has_columns THEN 'missing_columns'
    WHEN cities = 0 THEN 'no_city' WHEN countries = 0 THEN 'no_country' ELSE 'ok' END AS reason FROM v)
SELECT file_name, snapshot_key, snapshot_date, rows, has_columns, reason = 'ok' AS valid, reason FROM w
"""

SNAPSHOT_RETENTION_SQL = f"""
WITH v AS ({SNAPSHOT_VALIDATE_SQL}),
k AS (SELECT snapshot_key, max(snapshot_date) FILTER (WHERE valid) AS keep_date FROM v GROUP BY snapshot_key)
SELECT v.file_name, v.snapshot_key, v.snapshot_date,
  CASE WHEN k.keep_date IS NULL OR v.snapshot_date = k.keep_date THEN 'keep' ELSE 'expire' END AS action
FROM v JOIN k USING (snapshot_key)
"""

SNAPSHOT_VISA_BLANK_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, line_no, nullif({_sql_field('city')}, '') AS city
FROM d
WHERE len(fields) = len(header) AND {_sql_field('visa_free')} IS NOT NULL
  AND {strip_sql(_sql_field('visa_free'))} = ''
"""

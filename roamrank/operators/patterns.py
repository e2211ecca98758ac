"""Logged searches read as regular expressions, replayed over all rows of their tab.

Patterns are compiled one by one, so an invalid one spoils nothing.  The distinct patterns and the distinct texts
meet in blocks; in each block an index of letter triples leaves only the texts that hold what a pattern requires.
"""

from __future__ import annotations

import re
import sys
import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.text import norm_query
from roamrank.operators.common import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Distinct texts, and distinct patterns, that meet in one task.
BLOCK = 20_000


def compiled(pattern: str) -> re.Pattern | None:
    """The pattern, or None when it is not well-formed."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            return re.compile(pattern)
        except (re.error, OverflowError, RecursionError):
            return None


def required_runs(pattern: str) -> list[str]:
    """Runs of characters that any match holds; none are told for patterns with groups, sets, escapes or alternatives."""
    if set(pattern) & set("|()[]{}\\"):
        return []
    return re.split(r"[.^$+*?]", re.sub(r".[*?]", ".", pattern))


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        valid = [compiled(pattern) is not None for pattern in batch.column("needle").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(valid, pa.bool_())], ["tab", "needle", "valid"])


def _matches(patterns: pa.Table, texts: pa.Table) -> pa.Table:
    """How many rows of a block of texts each pattern of a block finds."""
    names, counts = texts["text"].to_pylist(), texts["n"].to_pylist()
    index: dict[str, set[int]] = {}
    for k, name in enumerate(names):
        for start in range(len(name) - 2):
            index.setdefault(name[start : start + 3], set()).add(k)
    matched = []
    for needle in patterns["needle"].to_pylist():
        postings = [index.get(run[start : start + 3], set()) for run in required_runs(needle) for start in range(len(run) - 2)]
        places = set.intersection(*postings) if postings else range(len(names))
        search = compiled(needle).search
        matched.append(sum(counts[k] for k in places if search(names[k])))
    return pa.table({"tab": patterns["tab"], "needle": patterns["needle"], "matched": pa.array(matched, pa.int64())})


def _blocks(rows: DataFrame, column: str, name: str) -> tuple[DataFrame, int]:
    """Deal distinct rows into blocks of about BLOCK."""
    blocks = max(1, -(-rows.count() // BLOCK))
    return rows.withColumn(name, F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")), blocks


def explore_regex_searches(searches: DataFrame, scored: DataFrame, speeds_by_country: DataFrame) -> DataFrame:
    """(search_id, tab, valid, matched) for each logged search of the cost and speed tabs, its text read as a pattern.

    Patterns and texts are compared in lower case, anywhere in the text, without a cap.  A blank or null search
    matches every row; one that is no regular expression is not valid and has matched null.
    """
    logged = searches.where("tab in ('cost', 'speed')").select("search_id", "tab", norm_query("query").alias("needle"))
    asked = materialize(logged.select("tab", "needle").distinct().mapInArrow(_checked, "tab string, needle string, valid boolean"))
    texts = scored.select(F.lit("cost").alias("tab"), F.lower("city").alias("text"))
    texts = texts.unionByName(speeds_by_country.select(F.lit("speed").alias("tab"), F.lower("country").alias("text")))
    texts = materialize(texts.groupBy("tab", F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("n")))
    text_blocks, n_text = _blocks(texts, "text", "text_block")
    pattern_blocks, n_pattern = _blocks(asked.where("valid"), "needle", "pattern_block")
    key = ["tab", "text_block", "pattern_block"]
    left = pattern_blocks.withColumn("text_block", F.explode(F.sequence(F.lit(0), F.lit(n_text - 1)))).select(*key, "needle")
    right = text_blocks.withColumn("pattern_block", F.explode(F.sequence(F.lit(0), F.lit(n_pattern - 1)))).select(*key, "text", "n")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_matches, "tab string, needle string, matched long")
    total = found.groupBy("tab", "needle").agg(F.sum("matched").alias("matched"))
    counted = asked.join(total, ["tab", "needle"], "left").withColumn("matched", F.when(F.col("valid"), F.coalesce("matched", F.lit(0))))
    return logged.join(counted, ["tab", "needle"]).select("search_id", "tab", "valid", "matched")

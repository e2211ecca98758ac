"""Saved plans in JSON files: plain lists of plans, and saved states of the app that hold such a list."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators.common import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ = "file_name string, pos int, id string, name string, created_at string, filters map<string,string>, problem string"


class Number(str):
    """A number as the file writes it."""


def _no_number(text: str):
    raise ValueError(f"{text} is no JSON value")


def value_text(value) -> str | None:
    """A JSON value as text: strings and numbers as written, the rest as compact JSON, null as None."""
    if value is None or isinstance(value, str):
        return None if value is None else str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_inner_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_inner_text, value)) + "]"
    return json.dumps(value)


def _inner_text(value) -> str:
    if value is None:
        return "null"
    return json.dumps(value, ensure_ascii=False) if isinstance(value, str) and not isinstance(value, Number) else value_text(value)


def plans_of(content: bytes) -> list:
    """The plans of a file's content; raises ValueError when it is no JSON or holds no list of plans."""
    state = json.loads(content.decode("utf-8-sig"), parse_int=Number, parse_float=Number, parse_constant=_no_number)
    plans = state.get("saved_plans") if isinstance(state, dict) else state
    if not isinstance(plans, list):
        raise ValueError("neither a list of plans nor a state with saved_plans")
    return plans


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.string()]
    names = ["file_name", "pos", "id", "name", "created_at", "filters", "problem"]
    for batch in batches:
        for file_name, content in zip(batch.column("file_name").to_pylist(), batch.column("content").to_pylist()):
            rows = []
            try:
                for pos, plan in enumerate(plans_of(content), 1):
                    if isinstance(plan, dict):
                        filters = plan.get("filters")
                        kept = [(k, value_text(v)) for k, v in filters.items()] if isinstance(filters, dict) else None
                        rows.append((file_name, pos, *(value_text(plan.get(k)) for k in ("id", "name", "created_at")), kept, None))
            except (ValueError, RecursionError) as problem:
                rows = [(file_name, None, None, None, None, None, str(problem))]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def read_plan_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The plans in a folder's JSON files, and the files that cannot be read.

    A file is one user's plans and is read by one task.  Plans: file_name, pos (from 1), id, name, created_at (to the
    second) and filters, whose values are text as written.  List entries that are no objects give no row but keep
    their pos.  Unreadable files: file_name and problem; they add no plans.  Files of zero bytes are passed over.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    named = files.select(F.substring_index("path", "/", -1).alias("file_name"), "content")
    rows = materialize(named.mapInArrow(_read, READ))
    created = F.date_trunc("second", F.expr("try_cast(created_at as timestamp_ntz)")).cast("timestamp_ntz")
    plans = rows.where("problem is null").select("file_name", "pos", "id", "name", created.alias("created_at"), "filters")
    return plans, rows.where("problem is not null").select("file_name", "problem")


def load_plan_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Store the plans of a folder's files, with a table of the unreadable ones beside them; returns the stored plans."""
    plans, unreadable = read_plan_files(spark, folder)
    unreadable.write.mode("overwrite").parquet(f"{store}/unreadable_files")
    plans.write.mode("overwrite").parquet(f"{store}/plans")
    return spark.read.parquet(f"{store}/plans")

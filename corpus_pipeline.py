"""Prepare a corpus for training, stage by stage.

Each stage is a function (spark, docs, sf_dir) -> DataFrame over all that the stage before it kept.  All but
the last return the columns of the documents.  `run` writes each stage's result as Parquet into the shared
folder and reads it back for the next, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm.mixing import mixed_documents
from roamrank.llm.near_duplicates import near_duplicates
from roamrank.llm.packing import pack_sequences, token_pieces
from roamrank.llm.queries import vocabulary
from roamrank.llm.secrets import find_secrets, without_secrets
from roamrank.llm.shared import saved, shared_folder
from roamrank.llm.toxicity import train_toxicity


def with_other_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Give the columns that no stage reads neutral names while `stage` runs, so that none of its own names clash."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        neutral = [c if c in ("doc_id", "text", "source") else f"other_column_{k}" for k, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*neutral), sf_dir).toDF(*docs.columns)

    return run_stage


@with_other_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, trained from the folder's labels, do not reject.

    Null and empty texts favour neither class and stay, unless most labelled texts are toxic.
    """
    scored = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).score(docs)
    return scored.where("predicted = 0").select(*docs.columns)


@with_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose runs of five words agree by 80 % or more.

    Every row is a document of its own, whatever its id.  Null, empty and blank texts resemble nothing and stay.
    """
    rows = saved(docs.withColumn("row_number", F.monotonically_increasing_id()))
    kept = near_duplicates(rows, "row_number", width=5, percent=80).where("kept").select("row_number")
    return rows.join(kept, "row_number", "left_semi").select(*docs.columns)


@with_other_columns
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts replaced; null and empty texts stay as they are."""
    return without_secrets(docs, find_secrets(docs))


@with_other_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of their sources by weight takes them; null and empty texts count no words."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024; a null or empty text has its end token alone."""
    return pack_sequences(token_pieces(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

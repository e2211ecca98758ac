"""The training-data operators with production settings, each over a whole table of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm import mixing, packing, sharding, tokens, warc
from roamrank.llm.near_duplicates import near_duplicates
from roamrank.llm.nearest_neighbours import nearest_neighbours
from roamrank.llm.secrets import find_secrets
from roamrank.llm.shared import saved, shared_folder
from roamrank.llm.similar_vectors import similar_vectors
from roamrank.llm.toxicity import train_toxicity
from roamrank.llm.vector_packing import Limits, pack_examples


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and report what they hold, read record by record."""
    folder = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    for part in ("streams", "members"):
        system, path = warc.file_system(f"{folder}/{part}")
        system.create_dir(path, recursive=True)
    archives = warc.write_archives(_table(spark, data_dir, "pages"), f"{folder}/streams")
    records = warc.read_records(warc.normalise(archives, f"{folder}/members"), f"{folder}/members")
    report = saved(records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    system, path = warc.file_system(folder)
    system.delete_dir(path)
    return report


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs agree by 80 % or more."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=2, percent=80)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 40 shards, and where they would be with one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = sharding.place_in_shards(docs, sharding.shard_tree(40), order=["doc_id", "text_crc32"])
    return placed.withColumn("grown_shard", sharding.shard_of("doc_id", sharding.shard_tree(41)))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024."""
    return packing.pack_sequences(packing.token_pieces(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json")))


def pack_documents_within_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4,096 with at most 128 segments each."""
    return pack_examples(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), Limits(tokens=4096, segments=128, loss_tokens=4096))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 2,048."""
    return tokens.count_tokens(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of its sources takes."""
    sized = saved(_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size")))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids is held out of training, so that accuracy can be measured."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return train_toxicity(docs, labels).score(docs).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth id."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents: where they stand and how sure the forest is; values are masked."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "start", F.length("value").alias("length"), F.concat(F.col("value").substr(F.lit(1), F.least(F.lit(4), F.floor(F.length("value") / 4).cast("int"))), F.lit("...")).alias("masked"), "probability")

"""Each operator over a folder of tables (``<folder>/<table>.parquet``), with standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import encode_documents
from .hard_negatives import hard_negatives
from .labelled import hash_fold
from .license_texts import LICENSES
from .licenses import license_notices
from .mixing import rising_weights, with_draws, word_count
from .near_text import near_duplicate_texts
from .near_vectors import near_duplicate_vectors
from .phrases import collocations
from .quality import quality_scores
from .repeats import without_repeats
from .shards import byte_shards
from .top_k import top_k
from .toxicity import toxicity_scores


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    size = word_count("text")
    return (with_draws(docs, size, rising_weights).withColumn("size", size)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
                    "source", "draws"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal size in bytes; equal texts stand side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (byte_shards(rows, "size", ["text_crc32", "doc_id"], 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(table(spark, folder, "documents"), LICENSES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    fold = hash_fold("doc_id", 3)
    scores = toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), fold != 1)
    return scores.select("doc_id", (fold == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_texts(table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from learning."""
    fold = hash_fold("doc_id", 5)
    scores = quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), fold != 0)
    return scores.select("doc_id", (fold == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(table(spark, folder, "documents").select("doc_id", "text"), path, decoded="decoded")
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh row counts as mislabelled by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(table(spark, folder, "documents"))

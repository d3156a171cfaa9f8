"""From raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes (spark, docs, folder) and works on all documents that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellscope.llm.byte_bpe import encode_documents
from dwellscope.llm.labelled import hash_fold
from dwellscope.llm.mixing import mixed, rising_weights, word_count
from dwellscope.llm.near_text import near_duplicate_texts
from dwellscope.llm.quality import quality_model
from dwellscope.llm.toxicity import toxicity_model
from dwellscope.session import new_work_dir


#: Tells rows apart whose doc_id is null or repeated.
ROW = "_row"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, stored so that it stays the same."""
    path = new_work_dir(spark, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of low quality.  Every row is judged by its own text; a null text counts as empty."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = quality_model(docs, labels, hash_fold("doc_id", 5) != 0)
    return docs.where(score("text") >= 0.3)


def harmless_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents.  Every row is judged by its own text; null and empty texts are harmless."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = toxicity_model(docs, labels, hash_fold("doc_id", 3) != 1)
    return docs.where(score("text") < 0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest doc_id."""
    rows = numbered(spark, docs)
    groups = near_duplicate_texts(rows, key=ROW).join(rows.select(ROW, "doc_id"), ROW)
    first = groups.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW)).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mixes the sources by weight; a document drawn several times is there several times."""
    return mixed(docs, word_count("text"), rising_weights).select(docs.columns)


def token_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes every document; the digest of what its ids decode to is that of its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(docs, path, digest="decoded_sha256").select(
        "doc_id", "source", "lang", "n_tokens", "token_ids", "decoded_sha256")


STAGES = [("quality classifier", good_documents), ("toxicity", harmless_documents),
          ("n-gram Jaccard join", distinct_documents), ("mixing sources to target weights", mixed_documents),
          ("byte-level BPE encoding and decoding", token_documents)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each stage's result is stored before the next."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

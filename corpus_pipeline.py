"""From raw documents to token ids: each stage reads what the one before it kept.

``STAGES`` names the steps in order; ``run`` applies them to the ``documents`` of a
data folder and writes each result before the next step reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stridelake.llm.contamination import clean_documents
from stridelake.llm.near_copies import one_of_each
from stridelake.llm.pseudonyms import pseudonymize
from stridelake.llm.quality import good_documents, train
from stridelake.llm.queries import PSEUDONYM_KEY
from stridelake.llm.segmentation import encode_pieces
from stridelake.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the fixed rules or that the classifier rates as poor."""
    return good_documents(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-copies."""
    return one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    return clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts linked pseudonyms in place of personal numbers, dates and addresses."""
    return pseudonymize(docs, PSEUDONYM_KEY).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document that is left."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("personal values", replace_personal_values),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents of ``data_dir`` and returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus")
    return docs

"""The operators applied to the tables of one data folder: (spark, data folder) -> result."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from stridelake.llm.contamination import benchmark_overlap, items_digest
from stridelake.llm.filter_audit import failure_counts, filter_orders
from stridelake.llm.language import held_out, languages, train as train_languages
from stridelake.llm.near_copies import near_copies
from stridelake.llm.pseudonyms import pseudonymize
from stridelake.llm.quality import quality, train
from stridelake.llm.repeats import repeated_text
from stridelake.llm.segmentation import encode_pieces
from stridelake.llm.shards import balanced_shards
from stridelake.llm.token_counts import token_counts
from stridelake.llm.token_files import token_index, write_tokens
from stridelake.llm.toxicity import TOXIC_FROM, toxicity, train as train_toxicity
from stridelake.llm.vector_codes import encode_vectors, fit_codebooks, whole_vectors, with_label_error
from stridelake.session import scratch_path

#: Links pseudonyms. Set PSEUDONYM_KEY in the environment to link them across runs; each process draws its own key otherwise.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_text_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat earlier text of the corpus."""
    found = repeated_text(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the tokenised corpus and reads back where each document's ids lie."""
    path = scratch_path(spark, "tokens")
    write_tokens(_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_index(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024."""
    return token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    return near_copies(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document, by a model trained on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return quality(docs, train(docs, _table(spark, data_dir, "labels")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shards of nearly equal size."""
    placed = balanced_shards(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of how many items."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return (found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), items_digest(F.col("items")).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; the rest measures accuracy."""
    docs = _table(spark, data_dir, "documents")
    return (languages(docs, train_languages(docs.where(~held_out())))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced by linked pseudonyms, and how many there were."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, PSEUDONYM_KEY, changed="n_replaced")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, their lead over the next best, and whether they decode to the text."""
    return encode_pieces(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from every source, for every order they could run in."""
    return filter_orders(failure_counts(spark, f"{data_dir}/documents.parquet", _table(spark, data_dir, "labels")))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight bytes, with its squared error and that of all embeddings of its label."""
    steps = whole_vectors(_table(spark, data_dir, "embeddings"))
    books = fit_codebooks(steps)
    return (with_label_error(encode_vectors(steps, books))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from three quarters of them; the rest measures accuracy."""
    docs = _table(spark, data_dir, "documents")
    found = toxicity(docs, train_toxicity(docs.where(~held_out()), _table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))

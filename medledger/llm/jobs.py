"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and reads whole tables. Tokenizer files
come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..runtime import workspace
from .byte_pairs import decode_bytes, encode_bytes
from .exact_duplicates import exact_duplicates
from .language import language, learn_languages
from .language_model import score_texts
from .mixing import BUDGET, mix_sources
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .repetition import repetition
from .token_counts import token_count
from .token_files import read_token_files, write_token_files
from .whitening import whiten

END_ID = 1
CONTEXT_TOKENS = 1024


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """A stable fold number of each row, by the checksum of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document, and whether the quality rules keep it."""
    return _documents(spark, data_dir).select("doc_id", repetition("text").alias("found")).select("doc_id", "found.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model that learns from four fifths of them."""
    return score_texts(_documents(spark, data_dir), _fold("doc_id", 5) != 1)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of a small model."""
    docs = _documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row per piece."""
    return pack_documents(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), END_ID)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from a sample of the labelled ones in three of four folds."""
    docs = _documents(spark, data_dir)
    held_out = _fold("doc_id", 4) == 2
    parser = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", parser).alias("found")).select(
        "doc_id", "held_out", "found.*")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files, read them back, and list where each document lies."""
    path = workspace(spark, "token-files")
    write_token_files(_documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path, with_ids=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(_documents(spark, data_dir), width=3, percent=85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rates that bring sources, languages and topics closer to even shares."""
    return mix_sources(_documents(spark, data_dir), budget=BUDGET)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text, and the one of each that stays."""
    return exact_duplicates(_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first four principal components, scaled to variance 1."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document in the vocabulary for many languages, and the checksum of what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = _documents(spark, data_dir).select("doc_id", encode_bytes("text", ranks).alias("ids"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(decode_bytes("ids", ranks), 256).alias("decoded_sha256"))

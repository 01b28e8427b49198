"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from medledger.llm.exact_duplicates import exact_duplicates
from medledger.llm.jobs import END_ID, tokenizer_file
from medledger.llm.mixing import BUDGET, free_name, sampled, sampling_rates
from medledger.llm.near_duplicates import near_duplicates
from medledger.llm.packing import pack_documents
from medledger.llm.repetition import repetition
from medledger.runtime import materialize


def _decide(docs: DataFrame, decide: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose number is among those that ``decide(numbered, number)`` returns.

    Keys may be null or occur twice, so rows are numbered, and stored with their numbers.
    """
    number = free_name(docs, "row")
    numbered = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    return numbered.join(decide(numbered, number).select(number), number, "left_semi").select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return docs.where(repetition("text")["kept"])


def exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return _decide(docs, lambda rows, number: exact_duplicates(rows, key=number).where("kept"))


def near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _decide(docs, lambda rows, number: near_duplicates(rows, key=number, numbered=True).where("kept"))


#: How far from its target share a source, language or topic may be: the wider, the more documents stay.
SHARES_WITHIN = 0.02


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come closer to even shares."""
    into = free_name(docs, "mixture")
    return sampled(docs, sampling_rates(docs, budget=BUDGET, near=SHARES_WITHIN), into=into).where(f"{into}.sampled").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [("quality", quality), ("exact duplicates", exact), ("near duplicates", near), ("mixture", mixture),
          ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

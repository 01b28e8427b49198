"""Exact duplicates by content-defined chunk recipes, in DataFrame operations only.

Texts are cut where their own content says so, so equal passages give equal
chunks. Chunks are reduced to identifiers, and identifiers are checked against
the chunks' content; a document becomes the ordered list of its identifiers,
its recipe. Two texts are equal when their recipes are, so after the chunks
are checked once, only short lists move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..runtime import materialize

SHORTEST, LONGEST = 256, 8192
#: A chunk ends before a sentence or line that begins with A to H, once it is long enough.
#: Every character belongs to one chunk: the last alternative takes what has no such place.
CHUNK = rf"(?s).{{{SHORTEST},{LONGEST}}}?(?:(?<=\s)(?=[A-H])|\z)|.{{1,{LONGEST}}}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def clashing_identifiers(docs: DataFrame, text: str = "text", identify=F.xxhash64) -> list[int]:
    """Identifiers that stand for more than one chunk content.

    Each distinct chunk moves once, however often it occurs. With 64-bit
    identifiers a clash is expected only beyond billions of distinct chunks,
    so the list holds a handful of numbers at most.
    """
    chunk = docs.select(F.explode(_chunks(F.col(text))).alias("chunk"))
    distinct = chunk.groupBy(identify("chunk").alias("id"), "chunk").agg(F.lit(1).alias("one"))
    return [r.id for r in distinct.groupBy("id").agg(F.count("one").alias("n")).where("n > 1").collect()]


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", identify=F.xxhash64) -> DataFrame:
    """For every row: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of rows with equal texts the one with the largest ``key`` stays; ``keep_id``
    is its key. Null texts count as empty, and a null key is smaller than any
    other. Of rows that also share the key, exactly one stays. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    clashes = clashing_identifiers(docs, "text", identify)
    unclear = F.array(*map(F.lit, clashes)) if clashes else F.array().cast("array<bigint>")
    recipes = docs.select(
        "key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), _chunks(F.col("text")).alias("chunks"),
    ).select(
        "key", "text_sha256", F.transform("chunks", lambda c: identify(c)).alias("recipe"),
        # where an identifier is not unique, the content itself decides
        (F.filter("chunks", lambda c: F.array_contains(unclear, identify(c))) if clashes
         else F.array().cast("array<string>")).alias("spelled"),
        F.monotonically_increasing_id().alias("row"))
    recipes = materialize(recipes, "recipes")
    groups = (recipes.groupBy("recipe", "spelled")
              .agg(F.max(F.struct("key", "row")).alias("keep"), F.count(F.lit(1)).alias("size"))
              .where("size > 1"))
    # unique texts find no group; Spark splits a group that many rows look up
    return recipes.join(groups, ["recipe", "spelled"], "left").select(
        F.col("key").alias(key),
        F.when(F.col("size").isNull(), F.col("key")).otherwise(F.col("keep.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256")

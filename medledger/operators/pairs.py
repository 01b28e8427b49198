"""Candidate record pairs by sorted neighbourhood.

Comparing all records that share a blocking key is quadratic in the size of
the largest block. Instead, records are sorted on a blocking key and each is
paired with the next ``window`` records in that order; every record yields at
most ``window`` pairs per key, so the work is linear in the data however the
keys are distributed. Positions come from :func:`dense_keys` (range
partitions). Records are then dealt out in blocks of consecutive positions, all of
the same size, and meet their neighbours inside a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .keys import dense_keys

BLOCK = 1_000


def sorted_neighbourhood(df: DataFrame, id_col: str, key, window: int = 5) -> DataFrame:
    """Pairs ``(id_a, id_b)`` with ``id_a < id_b`` of records within ``window`` places of
    each other in ``key`` order; records with a null key take no part.

    ``df`` is read twice, so it should be stored. Every record is shuffled once more after the sort; only the first
    ``window`` of a block also go to the block before.
    """
    k = df.select(F.col(id_col).alias("__ml_id"), key.alias("__ml_bk")).where(F.col("__ml_bk").isNotNull())
    ranked = dense_keys(k, ["__ml_bk", "__ml_id"], "__ml_pos", materialize=False)
    size = max(BLOCK, window)
    own, before = (F.floor((F.col("__ml_pos") - back) / size) for back in (0, window))
    blocks = ranked.select("__ml_id", "__ml_pos", own.alias("__ml_own"),
                           F.explode(F.array_distinct(F.array(own, before))).alias("__ml_block"))
    order = Window.partitionBy("__ml_block").orderBy("__ml_pos")
    following = F.array(*[F.lead("__ml_id", d).over(order) for d in range(1, window + 1)])
    near = blocks.withColumn("__ml_next", following).where("__ml_own = __ml_block").select(
        F.col("__ml_id").alias("__ml_a"), F.explode("__ml_next").alias("__ml_id"))
    pairs = near.select(F.least("__ml_a", "__ml_id").alias("id_a"), F.greatest("__ml_a", "__ml_id").alias("id_b"))
    return pairs.where(F.col("id_a") != F.col("id_b"))


def shared_value_pairs(df: DataFrame, id_col: str, key) -> DataFrame:
    """Pairs ``(id_a, id_b)`` that hold all records with the same ``key`` together.

    Each record is paired with the smallest id of its key, so however many
    records share a value, all are linked and none gives more than one pair.
    """
    k = df.select(F.col(id_col).alias("id_b"), key.alias("__ml_bk")).where(F.col("__ml_bk").isNotNull())
    first = k.groupBy("__ml_bk").agg(F.min("id_b").alias("id_a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return k.join(first, "__ml_bk").where("id_a < id_b").select("id_a", "id_b")

"""Exact order statistics per group without gathering a group into one task.

Rows are numbered globally in (group, value) order by :func:`dense_keys`,
which range-partitions the data: a group holding a third of all rows is split
across many tasks like any other key range. A group's k-th smallest value
is then the row at position ``first position of the group + k - 1``, found
by a join on the (unique) position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .joins import BROADCAST_ROWS
from .keys import dense_keys


def kth_smallest(df: DataFrame, group_cols: list[str], value_col: str, k_expr, out_col: str) -> DataFrame:
    """Per group: ``n`` (non-null values) and the ``k``-th smallest value as ``out_col``.

    ``k_expr(n)`` maps the group's count column to the wanted rank (1-based).
    Null group keys form their own group.
    """
    # Range partitioning keeps equal keys together; a row id breaks ties so a
    # value repeated by a third of the rows is still split across tasks. The
    # id is fixed when dense_keys stores its input, so recomputation keeps it.
    rows = (df.select(*group_cols, value_col).where(F.col(value_col).isNotNull())
            .withColumn("__ml_tie", F.monotonically_increasing_id()))
    ranked = dense_keys(rows, group_cols + [value_col, "__ml_tie"], "__ml_pos")
    stats = ranked.groupBy(*group_cols).agg(F.min("__ml_pos").alias("__ml_first"),
                                             F.count(F.lit(1)).alias("n"))
    target = stats.select(*group_cols, "n", (F.col("__ml_first") + k_expr(F.col("n")) - 1).alias("__ml_pos"))
    picked = ranked.select("__ml_pos", F.col(value_col).alias(out_col))
    if target.count() <= BROADCAST_ROWS:
        target = F.broadcast(target)
    return target.join(picked, "__ml_pos").drop("__ml_pos")


def lower_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """The ceil(n/2)-th smallest value per group, and ``n``."""
    return kth_smallest(df, group_cols, value_col, lambda n: F.ceil(n / 2).cast("long"), out_col)

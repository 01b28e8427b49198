"""Choosing the current version of a transaction.

A transaction extract holds every version of a billing line. The current
version per (source, TransactionID) is the one with the latest
``ModifiedDate``; among those, the largest ``PaidAmount`` (null lowest);
remaining ties go to the row smallest in its other columns in table order,
nulls last. Exact repeats are one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..constants import TRANSACTION_COLUMNS

KEY = ["source", "TransactionID"]


def version_order() -> list:
    """Sort order whose first row per key is the current version."""
    order = [F.col("ModifiedDate").desc_nulls_last(), F.col("PaidAmount").desc_nulls_last()]
    for c in TRANSACTION_COLUMNS:
        if c not in ("TransactionID", "ModifiedDate", "PaidAmount"):
            order.append(F.col(c).asc_nulls_last())
    return order


def current_versions(df: DataFrame) -> DataFrame:
    """One row per (source, TransactionID): its current version.

    A window partitioned by the transaction key; keys are per line, so no key
    is hot. The ``= 1`` filter lets Spark keep only each partition's best
    row before the shuffle.
    """
    w = Window.partitionBy(*KEY).orderBy(*version_order())
    return df.withColumn("__ml_rn", F.row_number().over(w)).where("__ml_rn = 1").drop("__ml_rn")

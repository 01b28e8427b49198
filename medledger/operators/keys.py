"""Dense surrogate keys and ranks that scale past one task.

``row_number()`` over an unpartitioned window moves every row to a single
task. :func:`dense_keys` gives the same numbers with the work spread over
range partitions: rows are range-partitioned and sorted on the order columns,
each row gets its position inside its partition, and the rows are stored with
both. A small table of per-partition row counts (one row per partition, so its
size is bounded by the partition count, not by the data) then turns positions
into global numbers. Counts and numbers come from the same stored copy, because
a range partitioning that is computed twice may draw its bounds differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..runtime import materialize as stored

_PID, _POS = "__ml_pid", "__ml_localpos"


def _order(cols):
    out = []
    for c in cols:
        if isinstance(c, Column):
            out.append(c)
        else:
            out.append(F.col(c).asc_nulls_last())
    return out


def dense_keys(df: DataFrame, order_by: list, key_col: str, start: int = 0,
               partitions: int | None = None, small: bool = False, materialize: bool = True) -> DataFrame:
    """Number rows ``start+1 .. start+n`` in ``order_by`` order (ascending, nulls last).

    With unique order columns the numbering does not depend on how the data
    is partitioned. Range partitioning reads its input twice (sampling for
    the bounds, then the shuffle); ``materialize`` stores the input first, so
    an expensive upstream plan runs once. ``small=True`` uses a single-task window, meant only
    for tables whose size is bounded by design (dates, codes, providers).
    """
    order = _order(order_by)
    if small:
        w = Window.orderBy(*order)
        return df.withColumn(key_col, (F.row_number().over(w) + F.lit(start)).cast("long"))
    if materialize:
        df = stored(df, "dense-keys-input")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn(_PID, F.spark_partition_id())
    # monotonically_increasing_id = partition id << 33 + index in partition
    ranged = ranged.withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    ranged = stored(ranged, "dense-keys-ranged")
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__ml_n"))
    offsets = counts.select(
        _PID,
        (F.sum("__ml_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__ml_off"),
    ).fillna(0, ["__ml_off"])
    out = ranged.join(F.broadcast(offsets), _PID).withColumn(
        key_col, (F.col("__ml_off") + F.col(_POS) + F.lit(1) + F.lit(start)).cast("long"))
    return out.drop(_PID, _POS, "__ml_off")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest stored key, 0 for an empty table (one small aggregate job)."""
    row = df.agg(F.max(key_col).alias("m")).first()
    return int(row["m"] or 0)

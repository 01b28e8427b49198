"""Lookup joins that survive hot keys.

A fact table looks up a dimension that has one row per key. When the
dimension is small (its row count is checked, not assumed) it is broadcast
and no shuffle of the fact happens. Otherwise the join shuffles on the key,
and keys that hold a large share of the fact rows are salted: their fact rows
are spread over ``salt`` buckets and the matching dimension rows are copied
into every bucket, so no single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Dimension rows that may be broadcast; the projected lookups carry a key and
# one or two values, so this stays within tens of megabytes.
BROADCAST_ROWS = 2_000_000

_SALT = "__ml_salt"


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key, dim_key: str, how: str = "left",
                null_safe: bool = False, broadcast_rows: int = BROADCAST_ROWS,
                salt: int = 32, hot_share: float = 0.01) -> DataFrame:
    """Join ``fact`` to ``dim`` (one row per ``dim_key``) on ``fact[fact_key] == dim[dim_key]``.

    ``fact_key`` is a column name of ``fact``. The key column of ``dim`` is
    dropped from the result. ``null_safe`` makes null match null.
    """
    dim_rows = dim.count()
    k = "__ml_dimkey"
    d = dim.withColumnRenamed(dim_key, k)
    if dim_rows <= broadcast_rows:
        cond = fact[fact_key].eqNullSafe(F.col(k)) if null_safe else fact[fact_key] == F.col(k)
        return fact.join(F.broadcast(d), cond, how).drop(k)
    # A shuffle join would send every null key to one task. Null keys match
    # only the dimension's null row (at most one, so it is broadcast), or
    # nothing when null does not match null.
    fact_null = fact.where(F.col(fact_key).isNull())
    fact = fact.where(F.col(fact_key).isNotNull())
    d_null = d.where(F.col(k).isNull())
    d = d.where(F.col(k).isNotNull())
    if null_safe:
        nulls = fact_null.join(F.broadcast(d_null), fact_null[fact_key].eqNullSafe(d_null[k]), how).drop(k)
    elif how == "inner":
        nulls = None
    else:
        nulls = fact_null.select(*fact_null.columns, *[F.lit(None).cast(t).alias(c) for c, t in d.dtypes if c != k])
    # Keys holding at least hot_share of the fact rows, found in one pass by
    # Spark's frequent-items sketch (bounded memory, at most a few times
    # 1 / hot_share candidates). A false positive only salts a key that did
    # not need it; the join result does not depend on which keys are salted.
    found = fact.select(F.col(fact_key).alias("__ml_hot")).stat.freqItems(["__ml_hot"], hot_share).first()
    hot_keys = [h for h in found[0] if h is not None]
    if not hot_keys:
        out = fact.join(d, fact[fact_key] == F.col(k), how).drop(k)
    else:
        is_hot_f = F.col(fact_key).isin(hot_keys)
        f2 = fact.withColumn(
            _SALT, F.when(is_hot_f, F.pmod(F.xxhash64(*fact.columns), F.lit(salt))).otherwise(F.lit(0)))
        d2 = d.withColumn(
            _SALT,
            F.explode(F.when(F.col(k).isin(hot_keys), F.sequence(F.lit(0), F.lit(salt - 1)))
                      .otherwise(F.array(F.lit(0)))))
        cond = (f2[fact_key] == d2[k]) & (f2[_SALT] == d2[_SALT])
        out = f2.join(d2, cond, how).drop(k, _SALT)
    return out if nulls is None else out.unionByName(nulls.select(*out.columns))

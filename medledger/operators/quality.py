"""Validation: business rules and referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..functions import iso_date


def business_rule_violations(df: DataFrame, key_cols=("source", "TransactionID")) -> DataFrame:
    """One row per (row, violated rule) in a single scan.

    ``invalid_amount``: ``Amount <= 0`` (a null amount passes).
    ``invalid_service_date``: ``ServiceDate`` null or not a date.
    A rule whose column is absent is skipped.
    """
    rules = []
    if "Amount" in df.columns:
        rules.append(F.when(F.coalesce(F.col("Amount") <= 0, F.lit(False)), F.lit("invalid_amount")))
    if "ServiceDate" in df.columns:
        d = F.col("ServiceDate")
        if dict(df.dtypes)["ServiceDate"] != "date":
            d = iso_date(d)
        rules.append(F.when(d.isNull(), F.lit("invalid_service_date")))
    if not rules:
        return df.select(*key_cols, F.lit(None).cast("string").alias("rule")).limit(0)
    failed = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return df.select(*key_cols, F.explode(failed).alias("rule"))


def referential_integrity(checks: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Report missing counts for ``(fact_table, fact, fact_key, dim_table, dim, dim_key)`` checks.

    Returns ``fact_table, fact_key, dim_table, missing``: the fact rows whose
    key is null or matches no dimension key, compared as integers. A check
    whose key column is absent reports null instead of failing the run.

    Each fact is scanned once, whatever the number of its keys: its key columns
    become (check, value) rows, counted per value in every task before anything
    is shuffled, so a hot key costs nothing extra. All dimensions are then met in one join; one that
    several keys refer to is scanned once as well.
    """
    spark = checks[0][1].sparkSession
    facts: dict[int, tuple[DataFrame, list]] = {}
    dims: dict[tuple[int, str], tuple[DataFrame, list]] = {}
    names = []
    for i, (fact_table, fact, fact_key, dim_table, dim, dim_key) in enumerate(checks):
        possible = fact_key in fact.columns and dim is not None and dim_key in dim.columns
        names.append((i, fact_table, fact_key, dim_table, possible))
        if possible:
            pair = F.struct(F.lit(i).alias("check"), F.col(fact_key).cast("long").alias("value"))
            facts.setdefault(id(fact), (fact, []))[1].append(pair)
            dims.setdefault((id(dim), dim_key), (dim, []))[1].append(F.lit(i))
    names = spark.createDataFrame(names, "check int, fact_table string, fact_key string, dim_table string, possible boolean")
    if not dims:
        return names.select("fact_table", "fact_key", "dim_table", F.lit(None).cast("long").alias("missing"))
    values = [fact.select(F.inline(F.array(*pairs))) for fact, pairs in facts.values()]
    keys = [dim.select(F.explode(F.array(*ids)).alias("check"), F.col(key).cast("long").alias("value"),
                       F.lit(True).alias("known")) for (_, key), (dim, ids) in dims.items()]
    counted = reduce(DataFrame.union, values).groupBy("check", "value").agg(F.count(F.lit(1)).alias("n"))
    unmet = counted.join(reduce(DataFrame.union, keys).distinct(), ["check", "value"], "left").where("known IS NULL")
    missing = unmet.groupBy("check").agg(F.sum("n").alias("missing"))
    return names.join(missing, "check", "left").select(
        "fact_table", "fact_key", "dim_table", F.expr("if(possible, coalesce(missing, 0), null)").alias("missing"))


def missing_keys(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """The number of fact rows whose key is null or matches no dimension key; one row, ``missing``."""
    return referential_integrity([("fact", fact, fact_key, "dimension", dim, dim_key)]).select("missing")

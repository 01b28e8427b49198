"""Dense keys and exact order statistics against brute force, at several partitionings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window, functions as F

from medledger.operators.keys import dense_keys
from medledger.operators.quantiles import lower_median


def test_dense_keys_equal_row_number_for_any_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), f"t{rnd.randrange(10_000):05d}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "s string, t string").distinct()
    want = {(r["s"], r["t"]): r["k"] for r in df.withColumn(
        "k", F.row_number().over(Window.orderBy(F.col("s").asc_nulls_last(), "t"))).collect()}
    for parts in (1, 5, 13):
        got = {(r["s"], r["t"]): r["k"] for r in dense_keys(df.repartition(parts), ["s", "t"], "k",
                                                             start=100, partitions=parts).collect()}
        assert got == {k: v + 100 for k, v in want.items()}


@pytest.mark.parametrize("parts", [4, 8, 200])
def test_dense_keys_of_a_large_table_with_more_columns(spark, parts):
    rows = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), "id",
                                       F.repeat(F.lit("x"), 20).alias("extra"))
    keyed = dense_keys(rows, ["k"], "n", partitions=parts)
    assert keyed.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n")).first()[:] == (
        300_000, 300_000, 1, 300_000)


def test_lower_median_matches_sorting_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [("hot", rnd.randrange(1000)) for _ in range(5000)]
    rows += [(g, rnd.randrange(50)) for g in ("a", "b", None) for _ in range(rnd.randrange(1, 40))]
    rows += [("c", None), ("c", 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: (r["median"], r["n"]) for r in lower_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: (sorted(vs)[(len(vs) + 1) // 2 - 1], len(vs)) for g, vs in groups.items()}
    assert got == want


def test_lower_median_splits_a_hot_repeated_value(spark):
    rows = [("hot", 30)] * 4000 + [("hot", v) for v in range(100)] + [("cold", 5), ("cold", 6)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: (r["median"], r["n"]) for r in lower_median(df, ["g"], "v").collect()}
    assert got == {"hot": (30, 4100), "cold": (5, 2)}

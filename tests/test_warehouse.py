"""Loads and warehouse runs: round trips, replacement, resume after a stop, next batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from medledger.plans import history, warehouse
from medledger.runtime import read_text
from medledger.sources import landing


def rows_by_key(df, key=("source", "TransactionID")):
    return {tuple(r[k] for k in key): tuple(r) for r in df.collect()}


def test_partitioned_load_round_trip_and_replace(spark, sf0001, scratch):
    fact = warehouse.fact_transactions(spark, sf0001)
    path = f"{scratch}/fact"
    once = warehouse.load_partitioned_table(spark, sf0001, path)
    assert once.dtypes == fact.dtypes
    assert rows_by_key(once) == rows_by_key(fact)
    twice = warehouse.load_partitioned_table(spark, sf0001, path)
    assert rows_by_key(twice) == rows_by_key(fact) and twice.count() == fact.count()
    days = [d for d in os.listdir(path) if d.startswith("ServiceDate=")]
    assert "ServiceDate=__HIVE_DEFAULT_PARTITION__" in days
    assert len(days) == fact.select("ServiceDate").distinct().count()
    # Rows are sorted by claim within each file.
    f = spark.read.parquet(path).where(F.col("ServiceDate").isNotNull()).limit(1).collect()[0]["ServiceDate"]
    one_day = spark.read.parquet(f"{path}/ServiceDate={f.isoformat()}")
    for name in [n for n in os.listdir(f"{path}/ServiceDate={f.isoformat()}") if n.endswith(".parquet")]:
        ids = [r[0] for r in spark.read.parquet(f"{path}/ServiceDate={f.isoformat()}/{name}").select("ClaimID").collect()]
        assert ids == sorted(ids, key=lambda x: (x is None, x))
    assert one_day.count() > 0


def test_full_run_counts_and_restart(spark, sf0001, scratch):
    counts = {r["table_name"]: r["row_count"] for r in warehouse.warehouse_full_run(spark, sf0001, f"{scratch}/a").collect()}
    assert counts["dim_patients"] == history.scd2_replay_batches(spark, sf0001).count()
    assert counts["fact_transactions"] == warehouse.fact_transactions(spark, sf0001).count()
    assert counts["fact_claims"] == warehouse.fact_claims(spark, sf0001).count()
    resumed = warehouse.warehouse_restart_after_failure(spark, sf0001, f"{scratch}/b", fail_after=3)
    got = {r["table_name"]: (r["row_count"], r["resumed"]) for r in resumed.collect()}
    assert {t: n for t, (n, _) in got.items()} == counts
    assert sorted(t for t, (_, res) in got.items() if res) == ["dim_patients", "dim_procedures", "dim_providers"]
    assert read_text(spark, f"{scratch}/b/_PUBLISHED")


def test_next_batch_run_equals_full_replay(spark, sf0001, scratch):
    got = warehouse.warehouse_next_batch_run(spark, sf0001, f"{scratch}/c")
    want = history.scd2_replay_batches(spark, sf0001)
    assert {r["patient_sk"]: tuple(r) for r in got.collect()} == {r["patient_sk"]: tuple(r) for r in want.collect()}


def test_a_later_run_continues_the_history_of_a_full_run(spark, sf0001, scratch):
    dates = landing.snapshot_dates(spark, sf0001)

    def landed(name, wanted):
        os.makedirs(f"{scratch}/{name}")
        for table in os.listdir(sf0001):
            if table.startswith("patients_"):
                rows = spark.read.parquet(f"{sf0001}/{table}").where(F.col("extracted_on").isin(wanted))
                rows.write.parquet(f"{scratch}/{name}/{table}")
            else:
                os.symlink(f"{sf0001}/{table}", f"{scratch}/{name}/{table}")
        return f"{scratch}/{name}"

    warehouse.warehouse_full_run(spark, landed("first", dates[:-1]), f"{scratch}/w")
    got = warehouse.warehouse_next_batch_run(spark, landed("next", dates[-1:]), f"{scratch}/w")
    want = history.scd2_replay_batches(spark, sf0001)
    assert {r["patient_sk"]: tuple(r) for r in got.collect()} == {r["patient_sk"]: tuple(r) for r in want.collect()}


def test_day_partitions_are_pruned_and_month_grain_round_trips(spark, sf0001, scratch):
    import datetime as dt
    from medledger.sinks.tables import load_table
    fact = warehouse.fact_transactions(spark, sf0001)
    load_table(fact, f"{scratch}/day", partition_col="ServiceDate", cluster_cols=["ClaimID"])
    day = dt.date(2023, 3, 1)
    q = spark.read.parquet(f"{scratch}/day").where(F.col("ServiceDate") == F.lit(day))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ServiceDate" in plan and "ServiceDate#" in plan
    assert q.count() == fact.where(F.col("ServiceDate") == F.lit(day)).count()
    load_table(fact, f"{scratch}/month", partition_col="ServiceDate", cluster_cols=["ClaimID"], grain="month")
    back = spark.read.parquet(f"{scratch}/month")
    assert all(n.startswith("ServiceDate_month=") for n in os.listdir(f"{scratch}/month") if "=" in n)
    assert rows_by_key(back.select(*fact.columns)) == rows_by_key(fact)

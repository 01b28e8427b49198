"""Warehouse runs as data lands: scheduled runs, late snapshots, changed sources, and reading the hospitals' own systems."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from medledger.plans import history, warehouse
from medledger.sinks.history import PatientHistory
from medledger.sources import jdbc, landing
from medledger.sources.deliveries import HospitalSystems, LandedTables


def by_key(df):
    return {r["patient_sk"]: tuple(r) for r in df.collect()}


def landed_until(spark, data_dir, day, folder):
    """A data folder with the rows that had come by ``day``."""
    files = spark.read.parquet(f"{data_dir}/claim_lines.parquet").groupBy("file_name").agg(F.max("file_modified").alias("m"))
    files = [r[0] for r in files.where(F.to_date("m") <= F.lit(day)).collect()]
    come = {"patients_a": F.col("extracted_on") <= F.lit(day), "patients_b": F.col("extracted_on") <= F.lit(day),
            "transactions_a": F.col("ModifiedDate") <= F.lit(day), "transactions_b": F.col("ModifiedDate") <= F.lit(day),
            "claim_lines": F.col("file_name").isin(files), "cpt_codes": F.lit(True)}
    for table, rows in come.items():
        spark.read.parquet(f"{data_dir}/{table}.parquet").where(rows).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_scheduled_runs_equal_full_runs_over_what_had_landed(spark, sf0001, scratch):
    got = warehouse.warehouse_scheduled_runs(spark, sf0001, f"{scratch}/w").collect()
    assert len(got) == 18
    second = landing.snapshot_dates(spark, sf0001)[-2]
    folder = landed_until(spark, sf0001, second, f"{scratch}/second")
    want = {r["table_name"]: r["row_count"] for r in warehouse.warehouse_full_run(spark, folder, f"{scratch}/f").collect()}
    assert {r["table_name"]: r["row_count"] for r in got if r["run_no"] == 2} == want
    stored = spark.read.parquet(f"{scratch}/w/_runs/scheduled-2/fact_transactions")
    fact = warehouse.published_table(spark, f"{scratch}/f", "fact_transactions")
    assert stored.select(fact.columns).exceptAll(fact).isEmpty()
    lost = {r["table_name"]: r["without_patient"] for r in got if r["run_no"] == 2}
    assert lost["fact_transactions"] == fact.where("patient_sk IS NULL").count() and lost["dim_date"] == 0
    assert by_key(warehouse.published_table(spark, f"{scratch}/w", "dim_patients")) == \
        by_key(history.scd2_replay_batches(spark, sf0001))


def test_a_late_snapshot_corrects_the_history_and_keeps_published_keys(spark, odd, scratch):
    dates = landing.snapshot_dates(spark, odd)
    old = history.replay(spark, odd, f"{scratch}/w/patient_history", dates[:-2] + dates[-1:]).collect()
    got = warehouse.warehouse_late_snapshot(spark, odd, f"{scratch}/w")
    want = history.scd2_replay_batches(spark, odd).drop("patient_sk")
    assert got.count() == want.count() and got.select(want.columns).exceptAll(want).isEmpty()
    rows = got.collect()
    versions = {}
    for r in rows:
        versions.setdefault(r["unified_patient_id"], []).append(r)
    for o in old:
        valid = [r["patient_sk"] for r in versions[o["unified_patient_id"]]
                 if r["effective_date"] <= o["effective_date"] < r["expiry_date"]]
        assert valid == [o["patient_sk"]]
    kept = {o["patient_sk"] for o in old}
    new = sorted((r["effective_date"], r["unified_patient_id"], r["patient_sk"]) for r in rows if r["patient_sk"] not in kept)
    assert [sk for *_, sk in new] == list(range(max(kept) + 1, max(kept) + 1 + len(new)))
    fact = warehouse.published_table(spark, f"{scratch}/w", "fact_transactions")
    current = got.where("is_current").select("patient_sk")
    assert fact.where("patient_sk IS NOT NULL").join(current, "patient_sk", "left_anti").isEmpty()
    assert by_key(warehouse.warehouse_late_snapshot(spark, odd, f"{scratch}/w")) == by_key(got)


def test_closed_versions_are_never_written_again(spark, sf0001, scratch):
    dates = landing.snapshot_dates(spark, sf0001)
    store = PatientHistory(spark, f"{scratch}/h")
    clean = lambda d: history.cleaned_snapshot(spark, sf0001, d)
    store.apply(dates[:3], clean)
    before = {p: os.path.getmtime(p) for p in _files(scratch)}
    store.apply(dates[3:], clean)
    assert all(os.path.getmtime(p) == t for p, t in before.items())
    added = [p for p in _files(scratch) if p not in before and "is_current=false" in p]
    last = store.read().where((F.col("expiry_date") == F.lit(dates[-1])) & ~F.col("is_current"))
    assert spark.read.parquet(*added).count() == last.count()


def _files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def test_a_stopped_run_refuses_changed_sources(spark, sf0001, scratch):
    day = landing.snapshot_dates(spark, sf0001)[0]
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.WarehouseRun(spark, LandedTables(spark, sf0001, day), scratch, "monday").run(fail_after=1)
    with pytest.raises(ValueError, match="sources have changed"):
        warehouse.WarehouseRun(spark, sf0001, scratch, "monday").run()


def test_a_run_without_claim_files_gives_an_empty_fact(spark, sf0001):
    lines = landing.read_table(spark, sf0001, "claim_lines").where("file_name NOT LIKE '%.csv'")
    claims = warehouse.claim_files.ingest(lines, required=False)
    dates = warehouse.dim_date(spark, sf0001)
    assert warehouse.facts.fact_claims(claims, history.full_history(spark, sf0001), dates).isEmpty()


def test_the_warehouse_can_be_built_from_databases_and_folders(spark, sf0001, scratch, monkeypatch):
    """The databases are stood in for by the landed tables; folder and code file are real files."""
    last = landing.snapshot_dates(spark, sf0001)[-1]

    def read_table(spark, source, table, split=None):
        rows = spark.read.parquet(f"{sf0001}/{table}_{source.url}.parquet")
        return rows.where(F.col("extracted_on") == F.lit(last)).drop("extracted_on") if table == "patients" else rows

    monkeypatch.setattr(jdbc, "read_table", read_table)
    os.makedirs(f"{scratch}/drop")
    lines = landing.read_table(spark, sf0001, "claim_lines").where("file_name NOT LIKE '%/%'").orderBy("file_name", "line_no")
    for r in lines.collect():
        with open(f"{scratch}/drop/{r['file_name']}", "a", encoding="utf-8", newline="") as f:
            f.write(r["line"] + "\n")
    codes = landing.read_table(spark, sf0001, "cpt_codes").toPandas()
    codes.columns = ["CPT Codes", "Procedure Code Descriptions"]
    codes.to_csv(f"{scratch}/codes.csv", index=False)
    systems = HospitalSystems(spark, {"hospital_a": jdbc.JdbcSource("a"), "hospital_b": jdbc.JdbcSource("b")},
                              f"{scratch}/drop", f"{scratch}/codes.csv", last)
    got = {r["table_name"]: r["row_count"] for r in warehouse.WarehouseRun(spark, systems, f"{scratch}/w").run().collect()}
    assert got["dim_patients"] == history.cleaned_snapshot(spark, sf0001, last).count()
    assert got["fact_transactions"] == warehouse.fact_transactions(spark, sf0001).count()
    assert got["fact_claims"] == warehouse.fact_claims(spark, sf0001).count()
    procedures = warehouse.published_table(spark, f"{scratch}/w", "dim_procedures")
    want = warehouse.dim_procedures(spark, sf0001)
    assert procedures.select(want.columns).exceptAll(want).isEmpty()


def test_large_days_are_split_and_small_ones_are_one_file(spark, scratch):
    from medledger.sinks.tables import load_table
    rows = spark.range(1000).select(F.when(F.col("id") < 900, F.date_add(F.lit("2024-01-01").cast("date"), 0)).otherwise(
        F.date_add(F.lit("2024-01-02").cast("date"), F.col("id").cast("int") % 3)).alias("day"),
        F.col("id").cast("string").alias("claim"))
    load_table(rows, f"{scratch}/t", "day", ["claim"], rows_per_file=200)
    files = {d: len([f for f in os.listdir(f"{scratch}/t/{d}") if f.endswith(".parquet")])
             for d in os.listdir(f"{scratch}/t") if "=" in d}
    assert files.pop("day=2024-01-01") > 1 and set(files.values()) == {1}
    assert spark.read.parquet(f"{scratch}/t").count() == 1000


def test_rows_counted_elsewhere_are_not_stored_before_the_load(spark, scratch, monkeypatch):
    from medledger.sinks import tables
    monkeypatch.setattr(tables, "materialize", lambda *_: pytest.fail("stored again"))
    spark.range(1000).selectExpr("id", "if(id < 900, date'2024-01-01', if(id < 990, date'2024-01-02', null)) day").write.parquet(f"{scratch}/in")
    stored = spark.read.parquet(f"{scratch}/in")
    rows = stored.withColumn("claim", F.col("id").cast("string"))
    # A day that was not counted is loaded all the same.
    counted = stored.where("day IS NULL OR day = date'2024-01-01'")
    for grain, name in (("day", "day"), ("month", "day_month")):
        tables.load_table(rows, f"{scratch}/{grain}", "day", ["claim"], grain=grain, rows_per_file=200, counted=counted)
        back = spark.read.parquet(f"{scratch}/{grain}")
        assert sorted(r["id"] for r in back.collect()) == list(range(1000))
        first = f"{scratch}/{grain}/{name}=2024-01-01"
        assert len([f for f in os.listdir(first) if f.endswith(".parquet")]) > 1

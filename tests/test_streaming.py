"""Streaming jobs end where the batch jobs end, across restarts and replays."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from medledger.constants import TRANSACTION_COLUMNS
from medledger.operators.upsert import CURRENT_COLUMNS
from medledger.plans import history, incremental, transactions
from medledger.sources import landing
from medledger.streaming import common, transactions as stream_tx
from medledger.streaming.patients import run_patient_history


def split_files(spark, src, dest, parts):
    """Write a landing table as ``parts`` files under ``dest/all`` and return their paths."""
    spark.read.parquet(src).repartition(parts).write.parquet(f"{dest}/all")
    return sorted(os.path.join(f"{dest}/all", n) for n in os.listdir(f"{dest}/all") if n.endswith(".parquet"))


def keyed(df):
    return {(r["source"], r["TransactionID"]): tuple(r) for r in df.select(*CURRENT_COLUMNS).collect()}


def test_transaction_state_survives_a_restart(spark, sf0001, scratch):
    files = {}
    for src, table in (("hospital_a", "transactions_a"), ("hospital_b", "transactions_b")):
        files[src] = split_files(spark, f"{sf0001}/{table}.parquet", f"{scratch}/{src}", 3)
        os.makedirs(f"{scratch}/in_{src}")
        for p in files[src][:2]:
            shutil.copy(p, f"{scratch}/in_{src}/")
    sources = {s: f"{scratch}/in_{s}" for s in files}
    stream_tx.run_transaction_state(spark, sources, f"{scratch}/cur", f"{scratch}/ck", max_files_per_trigger=1)
    for s, paths in files.items():
        shutil.copy(paths[2], f"{sources[s]}/")
    final = stream_tx.run_transaction_state(spark, sources, f"{scratch}/cur", f"{scratch}/ck",
                                            max_files_per_trigger=1)
    assert keyed(final) == keyed(transactions.transaction_extract(spark, sf0001))
    assert common.VersionedTable(spark, f"{scratch}/cur").tag() > "b000000000000"
    # a new checkpoint reads all files again; rows that are stored already change nothing
    again = stream_tx.run_transaction_state(spark, sources, f"{scratch}/cur", f"{scratch}/ck2")
    assert keyed(again) == keyed(final)


def test_daily_totals_catch_up_after_a_stop_between_the_two_tables(spark, sf0001, scratch, monkeypatch):
    sources = {"hospital_a": f"{sf0001}/transactions_a.parquet", "hospital_b": f"{sf0001}/transactions_b.parquet"}
    args = (spark, sources, f"{scratch}/cur", f"{scratch}/ck", f"{scratch}/totals")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(stream_tx, "apply_to_totals", stop)
        with pytest.raises(Exception, match="stopped"):
            stream_tx.run_transaction_state(*args)
    stream_tx.run_transaction_state(*args)
    got = stream_tx.daily_totals(common.VersionedTable(spark, f"{scratch}/totals").read())
    want = incremental.stream_daily_billing_totals(spark, sf0001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_daily_totals_switched_on_late_cover_the_whole_table(spark, sf0001, scratch):
    """One hospital is loaded without totals, the other with them."""
    a, b = ({f"hospital_{s}": f"{sf0001}/transactions_{s}.parquet"} for s in "ab")
    stream_tx.run_transaction_state(spark, a, f"{scratch}/cur", f"{scratch}/ck-a")
    stream_tx.run_transaction_state(spark, b, f"{scratch}/cur", f"{scratch}/ck-b", f"{scratch}/totals")
    got = stream_tx.daily_totals(common.VersionedTable(spark, f"{scratch}/totals").read())
    want = incremental.stream_daily_billing_totals(spark, sf0001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_snapshot_files_that_come_after_the_next_snapshot_are_not_lost(spark, sf0001, scratch):
    dates = landing.snapshot_dates(spark, sf0001)
    args = f"{scratch}/in/*/*.parquet", None, f"{scratch}/history", f"{scratch}/ck"

    def arrive(date, part):
        rows = landing.extract_patients(spark, sf0001, date).withColumn("extracted_on", F.lit(date))
        rows.where(F.pmod(F.xxhash64("PatientID"), F.lit(2)) == part).write.parquet(f"{scratch}/in/{date}-{part}")
        return rows.schema

    for date, part in [(d, p) for d in dates for p in (0, 1) if (d, p) != (dates[1], 1)]:
        schema = arrive(date, part)
    run_patient_history(spark, args[0], schema, *args[2:], max_files_per_trigger=100)
    arrive(dates[1], 1)
    got = run_patient_history(spark, args[0], schema, *args[2:])
    want = history.scd2_replay_batches(spark, sf0001)
    assert got.count() == want.count() and got.select(want.columns).exceptAll(want).count() == 0


def test_snapshots_in_several_files_give_the_replayed_history(spark, sf0001, scratch):
    for d in landing.snapshot_dates(spark, sf0001):
        rows = landing.extract_patients(spark, sf0001, d).withColumn("extracted_on", F.lit(d))
        rows.repartition(4).write.parquet(f"{scratch}/in/{d}")
    got = run_patient_history(spark, f"{scratch}/in/*/*.parquet", rows.schema, f"{scratch}/history", f"{scratch}/ck",
                              max_files_per_trigger=3)
    want = history.scd2_replay_batches(spark, sf0001)
    assert got.count() == want.count() and got.select(want.columns).exceptAll(want).count() == 0


def test_dedup_stream_keeps_one_row_per_distinct_content(spark, sf0001):
    got = incremental.stream_dedup_transactions(spark, sf0001)
    raw = None
    for src, table in (("hospital_a", "transactions_a"), ("hospital_b", "transactions_b")):
        t = spark.read.parquet(f"{sf0001}/{table}.parquet").select(*TRANSACTION_COLUMNS, F.lit(src).alias("source"))
        raw = t if raw is None else raw.unionByName(t)
    assert got.count() == raw.distinct().count()
    assert got.exceptAll(raw.distinct()).count() == 0


def test_upsert_runs_at_any_cutoffs_equal_the_extract(spark, sf0001, scratch):
    import datetime as dt
    want = keyed(transactions.transaction_extract(spark, sf0001))
    cutoffs = [dt.date(2023, 3, 1), dt.date(2024, 7, 1), dt.date(2026, 1, 1)]
    got = incremental.transaction_upsert_merge(spark, sf0001, cutoffs, f"{scratch}/t")
    assert keyed(got) == want
    again = incremental.upsert_run(spark, sf0001, f"{scratch}/t", cutoffs[-1])
    assert keyed(again) == want


def test_daily_totals_follow_replaced_versions_across_batches(spark, sf0001, scratch):
    from medledger.sinks.store import current_version
    files = {}
    for src, table in (("hospital_a", "transactions_a"), ("hospital_b", "transactions_b")):
        files[src] = split_files(spark, f"{sf0001}/{table}.parquet", f"{scratch}/{src}", 4)
        os.makedirs(f"{scratch}/in_{src}")
        for p in files[src]:
            shutil.copy(p, f"{scratch}/in_{src}/")
    sources = {s: f"{scratch}/in_{s}" for s in files}
    stream_tx.run_transaction_state(spark, sources, f"{scratch}/cur", f"{scratch}/ck",
                                    totals_dir=f"{scratch}/tot", max_files_per_trigger=1)
    got = stream_tx.daily_totals(spark.read.parquet(current_version(spark, f"{scratch}/tot")))
    from medledger.plans.reports import money_sum
    want = transactions.transaction_extract(spark, sf0001).where(F.col("ServiceDate").isNotNull()).groupBy(
        "source", "ServiceDate").agg(F.count(F.lit(1)).alias("lines"), money_sum("Amount").alias("billed"),
                                     money_sum("PaidAmount").alias("paid"))
    key = lambda df: {(r[0], r[1]): tuple(r) for r in df.collect()}
    assert key(got) == key(want)


def test_claim_files_are_loaded_without_joining_lines_to_headers(spark, scratch, monkeypatch):
    """The claim files are made up for the test."""
    from medledger.streaming.claims import run_claims_folder
    os.makedirs(f"{scratch}/drop")
    texts = {"hospital_a_1.csv": 'PatientID,ClaimID,Notes\nP1,C1,"late, twice"\nP2,,\n', "hospital_b_1.csv": "ClaimID,PatientID\nC9,P9",
             "payors.csv": "Name\nX\n", "notes.txt": "PatientID\n1\n", "empty.csv": ""}
    for name, text in texts.items():
        with open(f"{scratch}/drop/{name}", "w") as f:
            f.write(text)

    def join(*_, **__):
        raise AssertionError("a join for every batch")

    monkeypatch.setattr(type(spark.range(1)), "join", join)
    got = run_claims_folder(spark, *[f"{scratch}/{d}" for d in ("drop", "claims", "files", "ck")], max_files_per_trigger=2)
    rows = sorted(tuple(r) for r in got.select("file_name", "line_no", "PatientID", "ClaimID", F.coalesce("Notes", F.lit("-"))).fillna("-").collect())
    assert rows == [("hospital_a_1.csv", 2, "P1", "C1", "late, twice"), ("hospital_a_1.csv", 3, "P2", "-", "-"),
                    ("hospital_b_1.csv", 2, "P9", "C9", "-")]
    files = {r["file_name"]: (r["status"], r["data_lines"]) for r in spark.read.parquet(f"{scratch}/files").collect()}
    assert files == {"hospital_a_1.csv": ("loaded", 2), "hospital_b_1.csv": ("loaded", 1), "payors.csv": ("skipped", 0),
                     "notes.txt": ("ignored", 0)}


def test_an_upsert_writes_its_own_rows_only(spark, sf0001, scratch):
    from medledger.sinks.transactions import CONTENTS, CurrentTransactions
    rows = landing.raw_transactions(spark, sf0001)
    table = CurrentTransactions(spark, f"{scratch}/t")
    table.upsert(rows, "all")
    one = table.read().limit(1).select(*TRANSACTION_COLUMNS, "source").withColumns(
        {"ModifiedDate": F.lit("2099-01-01").cast("date"), "PaidAmount": F.lit(7.0)})
    one = spark.createDataFrame(one.collect(), one.schema)
    before = table.read().count()
    table.upsert(one, "one")
    with open(f"{scratch}/t/{CONTENTS}") as f:
        assert spark.read.parquet(f"{scratch}/t/{f.read().split()[-1]}").count() == 1
    for _ in range(2):
        got = table.read()
        assert got.count() == before and got.columns == CURRENT_COLUMNS
        assert [r["PaidAmount"] for r in got.where("ModifiedDate = '2099-01-01'").collect()] == [7.0]
        table.compact()

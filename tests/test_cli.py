"""The command-line entry point lists jobs and writes one job's result."""

from __future__ import annotations

from medledger.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"warehouse_full_run", "denial_rate_by_payor", "stream_transaction_state", "submit_missing_claims",
            "patient_statements"} <= set(listed)
    assert set(listed) == set(jobs())


def test_writes_a_job_result(spark, sf0001, scratch):
    assert main(["job", "denial_rate_by_payor", sf0001, f"{scratch}/out", "--format", "json"]) == 0
    back = spark.read.json(f"{scratch}/out")
    assert back.count() == jobs()["denial_rate_by_payor"](spark, sf0001).count()

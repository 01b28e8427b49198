"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from medledger.plans import claims, history, reports, warehouse


def keyed(df, key):
    return {tuple(r[k] for k in key): tuple(r) for r in df.collect()}


@pytest.mark.parametrize("job,key", [
    (warehouse.assign_surrogate_keys, ("source", "TransactionID")),
    (warehouse.fact_claims, ("file_name", "line_no")),
    (warehouse.dim_procedures, ("procedure_sk",)),
    (history.scd2_initial_load, ("patient_sk",)),
    (reports.days_to_payment_by_payor, ("PayorID",)),
    (claims.claim_reconciliation, ("source", "ClaimID")),
], ids=lambda x: getattr(x, "__name__", "key"))
def test_same_result_at_any_partition_count(spark, sf0001, job, key):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(keyed(job(spark, sf0001), key))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

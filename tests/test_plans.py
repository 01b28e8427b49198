"""Physical plans: no Python in the data path, pruned scans, no single-task windows over big tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from medledger.plans import approximate, claims, patients, reports, transactions, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    transactions.transaction_extract, transactions.transaction_transform, patients.patient_transform,
    claims.claims_folder_ingest, claims.claim_reconciliation, reports.billed_paid_by_hospital_year_status,
    reports.patient_billing_summary, reports.provider_productivity, reports.monthly_revenue_rollup,
    reports.revenue_by_department_month, approximate.approx_payment_lag_quantiles, warehouse.dim_date,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_global_window(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES)
    if job is not warehouse.dim_date:
        # A window without partition columns runs in one task.
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert m.group(1).strip(), "window without partition columns"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(approximate.approx_top_procedures(spark, sf0001))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["ProcedureCode:int"] * 2
    plan = plan_text(patients.validate_emails(spark, sf0001))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["extracted_on:date,PatientID:string,Email:string"]


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(transactions.transaction_extract(spark, sf0001, dt.date(2023, 1, 1), dt.date(2023, 6, 30)))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("ServiceDate" in p for p in pushed)
    plan = plan_text(patients.patient_extract(spark, sf0001, dt.date(2024, 1, 2), log_counts=False))
    assert sum("EqualTo(extracted_on" in p for p in re.findall(r"PushedFilters: \[([^\]]*)\]", plan)) == 2

"""Forgotten claims come back through the drop folder; statements against a plain computation."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from medledger.plans import history, statements, submission
from medledger.plans.transactions import transaction_extract
from medledger.sinks.claims import write_claim_files
from medledger.sources import claims, landing

from .conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def data(request):
    return os.path.join(data_root(), request.param)


def test_submitted_claims_are_loaded_and_not_missing_again(spark, data, scratch):
    missing = submission.submit_missing_claims(spark, data, scratch).collect()
    written = claims.lines_from_folder(spark, scratch)
    loaded = claims.ingest(written)
    assert missing
    assert {(r.source, r.ClaimID, r.PatientID, r.ServiceDate and str(r.ServiceDate), r.ClaimAmount, r.PayorID) for r in missing} == {
        (r.source, r.ClaimID, r.PatientID, r.ServiceDate, float(r.ClaimAmount), r.PayorID) for r in loaded.collect()}
    files = {(r.source, r.ServiceDate and r.ServiceDate.replace(day=1)) for r in missing}
    assert len([f for f in os.listdir(scratch) if f.endswith(".csv")]) == len(files)
    everything = landing.read_table(spark, data, "claim_lines").unionByName(written)
    assert submission.submit_missing_claims(spark, data, scratch, everything).isEmpty()


def test_claim_files_keep_odd_values_and_earlier_files(spark, scratch):
    # Made-up claims with quotes, commas, spaces and a large amount.
    rows = [("hospital_a", ' C"1, ', dt.date(2024, 1, 2), "12345678.90"), ("hospital_a", "C2", None, None),
            ("hospital_b", "C3\\", dt.date(2024, 1, 31), "0.10")]
    made = spark.createDataFrame(rows, "source string, ClaimID string, ServiceDate date, amount string").selectExpr(
        "source", "ClaimID", "'P1' AS PatientID", "ServiceDate", "CAST(amount AS decimal(28,2)) AS ClaimAmount")
    first = write_claim_files(made, scratch)
    second = write_claim_files(made, scratch)
    assert len(first) == 3 and len({*first, *second}) == 6
    back = claims.ingest(claims.lines_from_folder(spark, scratch)).collect()
    assert sorted((r.source, r.ClaimID, r.ServiceDate or "", r.ClaimAmount or "") for r in back) == sorted(
        2 * [(s, c, str(d or ""), a or "") for s, c, d, a in rows])
    assert write_claim_files(made.limit(0), scratch) == []


def test_statements_add_up_month_by_month(spark, data):
    cents = lambda x: round(x * 100)
    form = lambda x: x.strip().lower()
    moves, versions = defaultdict(lambda: defaultdict(lambda: [0, 0])), defaultdict(list)
    for r in transaction_extract(spark, data).where("unified_patient_id IS NOT NULL").collect():
        for side, day, amount in ((0, r.ServiceDate, r.Amount), (1, r.PaidDate, r.PaidAmount)):
            if day and amount is not None and day < dt.date(2025, 2, 1):
                moves[form(r.unified_patient_id)][day.replace(day=1)][side] += cents(amount)
    for r in history.full_history(spark, data).collect():
        versions[form(r.unified_patient_id)].append((r.effective_date, r.expiry_date, r.Address))
    want = {}
    for patient, months in moves.items():
        balance, month, known = 0, min(months), sorted(versions[patient], key=lambda v: v[0])
        while month < dt.date(2025, 2, 1):
            following = (month + dt.timedelta(31)).replace(day=1)
            last_day = following - dt.timedelta(1)
            charged, paid = months.get(month, (0, 0))
            closing = balance + charged - paid
            if charged or paid or closing:
                at = [a for start, end, a in known if start <= last_day < end]
                if known and last_day < known[0][0]:
                    at = [known[0][2]]
                want[patient, month] = (balance, charged, paid, closing, at[0] if at else None)
            balance, month = closing, following
    got = statements.patient_statements(spark, data).collect()
    assert len(got) == len(want)
    assert {(r.patient_id, r.month): (*map(cents, (r.opening, r.charged, r.paid, r.closing)), r.address) for r in got} == want

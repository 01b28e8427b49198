"""Payments, closes and patient records against plain computations over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from medledger.operators.versions import current_versions
from medledger.plans import care, history, payments
from medledger.plans.transactions import transaction_extract
from medledger.sources import landing

from .conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def data(request):
    return os.path.join(data_root(), request.param)


def test_posting_fills_lines_in_order(spark, data):
    cents = lambda x: round((x or 0) * 100)
    money, lines, want = defaultdict(int), defaultdict(list), {}
    for r in payments.payments(spark, data).where("ClaimID IS NOT NULL").collect():
        money[r.source, r.ClaimID] += cents(r.PaidAmount)
    for r in transaction_extract(spark, data).where("Amount > 0").collect():
        lines[r.source, r.ClaimID].append((r.ServiceDate or dt.date.max, r.TransactionID, cents(r.Amount)))
    for claim, left in money.items():
        for _, line, amount in sorted(lines[claim]):
            want[*claim, line] = taken = max(0, min(amount, left))
            left -= taken
        if left:
            want[*claim, None] = left
    got = payments.payment_posting(spark, data).collect()
    assert {(r.source, r.ClaimID, r.TransactionID): cents(r.posted) for r in got} == want
    assert len(got) == len(want)


def test_closes_show_the_state_of_their_day(spark, data):
    found = payments.revenue_as_known_at_close(spark, data)
    for close in (dt.date(2022, 1, 31), dt.date(2023, 5, 31), dt.date(2025, 1, 31)):
        state = current_versions(landing.raw_transactions(spark, data).where(F.col("ModifiedDate") <= F.lit(close)))
        want = state.where("ServiceDate IS NOT NULL").groupBy("source", F.trunc("ServiceDate", "month").alias("m")).agg(
            F.count(F.lit(1)), F.coalesce(F.sum("Amount"), F.lit(0.0)), F.coalesce(F.sum("PaidAmount"), F.lit(0.0)))
        got = found.where(F.col("close_date") == F.lit(close)).drop("close_date")
        assert {r[:3]: pytest.approx(r[3:], abs=0.011) for r in want.collect()} == {r[:3]: r[3:] for r in got.collect()}


def test_expected_collections_follow_the_chain_ladder(spark, data):
    close, month = 2024 * 12 + 12, lambda d: d.year * 12 + d.month
    paid = defaultdict(lambda: defaultdict(float))
    for r in transaction_extract(spark, data).where("ServiceDate IS NOT NULL AND PaidAmount IS NOT NULL").collect():
        if r.PaidDate and max(r.PaidDate, r.ServiceDate) <= dt.date(2024, 12, 31):
            step = max(0, month(r.PaidDate) - month(r.ServiceDate))
            paid[r.source, r.ServiceDate.replace(day=1)][step] += r.PaidAmount
    upto = lambda c, k: sum(v for step, v in paid[c].items() if step <= k)
    want = {}
    for source, m in list(paid):
        total, age = upto((source, m), 999), close - month(m)
        mine = [c for c in paid if c[0] == source]
        expected = total
        for k in range(age, max(close - month(c[1]) for c in mine)):
            old = [c for c in mine if close - month(c[1]) > k]
            now = sum(upto(c, k) for c in old)
            expected *= sum(upto(c, k + 1) for c in old) / now if now else 1
        want[source, m] = pytest.approx((total, expected))
    got = {(r.source, r.service_month): (r.paid_to_date, r.expected_total)
           for r in payments.expected_collections(spark, data).collect()}
    assert want == got


def test_one_best_record_per_person(spark, data):
    people = defaultdict(list)
    for r in history.full_history(spark, data).where("is_current").collect():
        ssn = "".join(c for c in r.SSN or "" if c in "0123456789")
        people[(r.DOB, ssn) if r.DOB and len(ssn) == 9 else r.unified_patient_id].append(r)
    want = {}
    for rows in people.values():
        rows.sort(key=lambda r: (-r.ModifiedDate.toordinal(), r.unified_patient_id))
        ids = sorted(r.unified_patient_id for r in rows)
        want[ids[0]] = [ids] + [next((r[c] for r in rows if r[c] and r[c].strip()), None) for c in (
            "FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender", "Address")]
    got = {r.person_id: [r.patient_ids, r.FirstName, r.LastName, r.MiddleName, r.SSN, r.PhoneNumber, r.Gender, r.Address]
           for r in care.patient_golden_records(spark, data).collect()}
    assert got == want


def test_research_extract_withholds_small_groups(spark, data):
    rows = care.deidentified_research_extract(spark, data, secret="made up for the test")
    sizes = rows.groupBy("source", "service_year", "age_from", "gender").agg(F.countDistinct("patient_code").alias("n"))
    assert sizes.where("n < 11").isEmpty()
    everyone = care.deidentified_research_extract(spark, data, secret="made up for the test", smallest_group=1)
    kept = everyone.join(sizes.select("source", "service_year", "gender", F.coalesce("age_from", F.lit(-1)).alias("a")),
                         (everyone["source"] == sizes["source"]) & (everyone["service_year"] == sizes["service_year"])
                         & (everyone["gender"] == sizes["gender"]) & (F.coalesce("age_from", F.lit(-1)) == F.col("a")))
    assert kept.count() == rows.count()

"""Type 2 patient history: the worked two-batch case, replay laws and re-runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medledger import schemas
from medledger.operators.scd2 import merge_history, prepare_history
from medledger.plans import history
from medledger.sources.stored import read_existing_dimension

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
COLS = "unified_patient_id string, PatientID string, FirstName string, LastName string, MiddleName string, " \
       "SSN string, PhoneNumber string, Gender string, DOB date, Address string, ModifiedDate date, source string"


def person(uid, address, dob=dt.date(1980, 1, 1), modified=D1):
    src, pid = uid.rsplit("_", 1)
    return (uid, pid, "Ann", "Lee", None, "111-22-3333", "+1-212-555-0101", "F", dob, address, modified, src)


def test_two_batches_as_worked_by_hand(spark):
    b1 = spark.createDataFrame([person("hospital_a_P1", "1 Oak St"), person("hospital_a_P2", "2 Oak St"),
                                person("hospital_a_P3", "3 Oak St", dob=None), person("hospital_b_P1", "4 Oak St")], COLS)
    h1 = merge_history(None, b1, D1)
    b2 = spark.createDataFrame([person("hospital_a_P1", " 1 OAK ST ", modified=D2), person("hospital_a_P2", "9 Pine St"),
                                person("hospital_a_P3", "3 Oak St", dob=None), person("hospital_b_P2", "5 Elm St")], COLS)
    h2 = merge_history(h1, b2, D2)
    got = sorted((r["patient_sk"], r["unified_patient_id"], r["version"], r["effective_date"], r["expiry_date"],
                  r["is_current"]) for r in h2.collect())
    far = dt.date(2099, 12, 31)
    assert got == [
        (1, "hospital_a_P1", 1, D1, far, True), (2, "hospital_a_P2", 1, D1, D2, False),
        (3, "hospital_a_P3", 1, D1, far, True), (4, "hospital_b_P1", 1, D1, far, True),
        (5, "hospital_a_P2", 2, D2, far, True), (6, "hospital_b_P2", 1, D2, far, True)]
    again = merge_history(h2, b2, D2)
    assert {r["patient_sk"]: tuple(r) for r in again.collect()} == {r["patient_sk"]: tuple(r) for r in h2.collect()}


def test_replay_laws(spark, sf001):
    h = history.scd2_replay_batches(spark, sf001)
    rows = h.collect()
    assert len({r["patient_sk"] for r in rows}) == len(rows)
    current = {}
    versions = {}
    for r in rows:
        if r["is_current"]:
            assert r["unified_patient_id"] not in current
            current[r["unified_patient_id"]] = r
        versions.setdefault(r["unified_patient_id"], []).append(r)
    for uid, vs in versions.items():
        vs.sort(key=lambda r: r["version"])
        assert [v["version"] for v in vs] == list(range(1, len(vs) + 1))
        assert uid in current
        for a, b in zip(vs, vs[1:]):
            assert a["expiry_date"] == b["effective_date"]


def test_rerun_of_last_batch_changes_nothing(spark, sf001):
    replay = {r["patient_sk"]: tuple(r) for r in history.scd2_replay_batches(spark, sf001).collect()}
    rerun = {r["patient_sk"]: tuple(r) for r in history.scd2_rerun_last_batch(spark, sf001).collect()}
    assert rerun == replay


def test_prepare_history_defaults_and_conversions(spark):
    df = spark.createDataFrame([("k1", "2024-01-05", "x", "7"), ("k2", "junk", "2", "bad")],
                               "unified_patient_id string, effective_date string, version string, patient_sk string")
    got = sorted(tuple(r) for r in prepare_history(df).select(
        "unified_patient_id", "effective_date", "expiry_date", "is_current", "version", "patient_sk").collect())
    assert got == [("k1", dt.date(2024, 1, 5), None, False, 1, 7), ("k2", None, None, False, 2, 0)]


def test_stored_history_reader(spark, scratch):
    empty = read_existing_dimension(spark, f"{scratch}/nothing-here")
    assert empty.count() == 0 and empty.schema == schemas.PATIENT_HISTORY
    with open(f"{scratch}/corrupt.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_existing_dimension(spark, f"{scratch}/corrupt.parquet").collect()


def test_stored_comparison_form_and_all_versions(spark):
    from medledger.operators import facts
    b1 = spark.createDataFrame([person("hospital_a_P1", "1 Oak St")], COLS)
    h1 = merge_history(None, b1, D1, store_normalized=True)
    h2 = merge_history(h1, spark.createDataFrame([person("hospital_a_P1", "2 Oak St")], COLS), D2,
                       store_normalized=True)
    rows = h2.orderBy("version").collect()
    assert [r["Address"] for r in rows] == ["1 oak st", "2 oak st"] and rows[0]["FirstName"] == "ann"
    from medledger.functions import comparison_form
    tx = spark.createDataFrame([("hospital_a_P1",)], "unified_patient_id string")
    key = comparison_form("unified_patient_id")
    assert sorted(r["patient_sk"] for r in facts._patient_lookup(tx, h2, key, "all").collect()) == [1, 2]
    assert [r["patient_sk"] for r in facts._patient_lookup(tx, h2, key).collect()] == [2]


def _norm(v):
    if v is None:
        return None
    return str(v).strip().lower()


def test_merge_equals_a_row_by_row_merge(spark, sf0001):
    from medledger.constants import TRACKED_COLUMNS
    from medledger.plans.patients import patient_transform
    from medledger.sources import landing
    dates = landing.snapshot_dates(spark, sf0001)
    start = [r.asDict() for r in history.scd2_initial_load(spark, sf0001).collect()]
    batch = [r.asDict() for r in patient_transform(spark, sf0001, dates[1], log_removed=False).collect()]
    # One batch row per key in comparison form: latest ModifiedDate, then smallest key.
    reduced = {}
    for b in sorted(batch, key=lambda b: (-b["ModifiedDate"].toordinal(), b["unified_patient_id"])):
        reduced.setdefault(_norm(b["unified_patient_id"]), b)
    current = {_norm(h["unified_patient_id"]): h for h in start if h["is_current"]}
    out = {h["patient_sk"]: dict(h) for h in start}
    next_sk = max(out)
    far = dt.date(2099, 12, 31)
    for b in sorted(reduced.values(), key=lambda b: b["unified_patient_id"]):
        h = current.get(_norm(b["unified_patient_id"]))
        if h is not None:
            same = all((h[c] == b[c]) if c == "DOB" else (_norm(h[c]) == _norm(b[c])) for c in TRACKED_COLUMNS)
            if same:
                continue
            out[h["patient_sk"]].update(expiry_date=dates[1], is_current=False)
        next_sk += 1
        row = dict(b, effective_date=dates[1], expiry_date=far, is_current=True,
                   version=(h["version"] + 1) if h is not None else 1, patient_sk=next_sk)
        out[next_sk] = row
    got = {r["patient_sk"]: r.asDict() for r in history.scd2_merge(spark, sf0001).collect()}
    assert got.keys() == out.keys()
    for sk, row in out.items():
        assert {k: got[sk][k] for k in row} == row, sk

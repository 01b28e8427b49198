"""Claim files: CSV rules, header alignment, skipped and ignored files, folder reading."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from medledger.constants import CLAIM_FIELDS
from medledger.functions import iso_date
from medledger.sources import claims as C

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)

# Claim files made up for the test: odd quoting, a byte-order mark, carriage
# returns, a header with another order, a payor list and files that are not claims.
FILES = {
    "claims_hospital_a_1.csv": ["﻿ClaimID,PatientID,ServiceDate,ClaimAmount,Notes\r",
                                'C1,007,2024-01-05,10.50,"said ""hi"", then left"\r',
                                "C2,P2,not-a-date,NA,\r",
                                "C3,P3"],
    "claims_hospital_b_2.csv": ["PatientID,ClaimID,PaidDate,Extra", " p9,C9,2024-02-01,x", ",,,"],
    "claims_other_3.csv": ["ClaimID,PatientID", "C4,P4"],
    "payors.csv": ["PayorID,Name", "PY1,Acme"],
    "bad_header_hospital_a.csv": ["ClaimID,Patient ID", "C5,P5"],
    "header_only_hospital_a.csv": ["ClaimID,PatientID"],
    "notes.txt": ["ClaimID,PatientID", "C6,P6"],
    "OLD_hospital_a.CSV": ["ClaimID,PatientID", "C7,P7"],
    "archive/claims_hospital_a_0.csv": ["ClaimID,PatientID", "C8,P8"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i + 1, line, T0) for name, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, file_modified timestamp_ntz")


def test_fields_follow_csv_rules_and_header_names(lines):
    got = {(r["file_name"], r["line_no"]): r for r in C.ingest(lines).collect()}
    a1 = got[("claims_hospital_a_1.csv", 2)]
    assert (a1["ClaimID"], a1["PatientID"], a1["ServiceDate"], a1["ClaimAmount"]) == ("C1", "007", "2024-01-05", "10.50")
    assert a1["Notes"] == 'said "hi", then left' and a1["source"] == "hospital_a" and a1["PaidDate"] is None
    a2 = got[("claims_hospital_a_1.csv", 3)]
    assert a2["ServiceDate"] == "not-a-date" and a2["ClaimAmount"] is None and a2["Notes"] is None
    a3 = got[("claims_hospital_a_1.csv", 4)]
    assert a3["PatientID"] == "P3" and a3["ServiceDate"] is None
    b = got[("claims_hospital_b_2.csv", 2)]
    assert (b["ClaimID"], b["PatientID"], b["PaidDate"], b["source"]) == ("C9", " p9", "2024-02-01", "hospital_b")
    assert got[("claims_hospital_b_2.csv", 3)]["ClaimID"] is None
    assert got[("claims_other_3.csv", 2)]["source"] is None
    assert len(got) == 6


def test_file_report(lines):
    got = {r["file_name"]: (r["status"], r["data_lines"]) for r in C.report_files(lines).collect()}
    assert got == {
        "claims_hospital_a_1.csv": ("loaded", 3), "claims_hospital_b_2.csv": ("loaded", 2),
        "claims_other_3.csv": ("loaded", 1), "payors.csv": ("skipped", 0), "bad_header_hospital_a.csv": ("skipped", 0),
        "header_only_hospital_a.csv": ("loaded", 0), "notes.txt": ("ignored", 0), "OLD_hospital_a.CSV": ("ignored", 0),
        "archive/claims_hospital_a_0.csv": ("ignored", 0)}


def test_no_loadable_file_fails(spark, lines):
    with pytest.raises(ValueError):
        C.ingest(lines.where(F.col("file_name").isin("payors.csv", "notes.txt")))


def test_folder_reader_gives_the_same_lines(spark, lines, scratch):
    for name, ls in FILES.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(ls) + "\n")
    from_folder = C.lines_from_folder(spark, scratch)
    got = sorted((r["file_name"], r["line_no"], r["ClaimID"]) for r in C.ingest(from_folder).collect())
    want = sorted((r["file_name"], r["line_no"], r["ClaimID"]) for r in C.ingest(lines).collect())
    assert got == want
    report = {r["file_name"]: r["status"] for r in C.report_files(from_folder).collect()}
    assert report["archive/claims_hospital_a_0.csv"] == "ignored" and report["payors.csv"] == "skipped"


def test_procedure_lookup_csv_round_trip(spark, sf0001, scratch):
    from medledger.plans.warehouse import procedure_lookup_ingest
    from medledger.sources.lookups import read_procedure_csv
    src = spark.read.parquet(f"{sf0001}/cpt_codes.parquet")
    src.withColumnsRenamed({"cpt_code": "CPT Codes", "description": "Procedure Code Descriptions"}) \
        .write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/cpt")
    got = sorted(map(tuple, read_procedure_csv(spark, f"{scratch}/cpt").collect()), key=str)
    want = sorted(map(tuple, procedure_lookup_ingest(spark, sf0001).collect()), key=str)
    assert got == want


def test_quarantine_split_keeps_every_line_once(spark, lines, scratch):
    from medledger.plans.claims import claim_rule_violations, split_clean_and_quarantine
    loaded = C.ingest(lines)
    split_clean_and_quarantine(loaded, f"{scratch}/clean", f"{scratch}/quarantine")
    clean = spark.read.parquet(f"{scratch}/clean")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert clean.count() + bad.count() == loaded.count()
    rules = {(r["file_name"], r["line_no"]): sorted(r["rules"]) for r in bad.collect()}
    assert rules[("claims_hospital_a_1.csv", 3)] == ["bad_service_date"]
    assert rules[("claims_hospital_b_2.csv", 3)] == ["missing_claim_id", "missing_patient_id"]
    assert rules[("claims_other_3.csv", 2)] == ["unknown_source"]
    assert claim_rule_violations(clean).count() == 0


def test_clean_and_quarantined_lines_make_up_all_claims(spark, odd, scratch):
    from medledger.plans import claims
    claims.claims_validation_quarantine(spark, odd, scratch)
    clean, bad = (spark.read.parquet(f"{scratch}/{part}") for part in ("clean", "quarantine"))
    assert clean.unionByName(bad.drop("rules")).exceptAll(claims.claims_folder_ingest(spark, odd)).isEmpty()
    assert clean.count() + bad.count() == claims.claims_folder_ingest(spark, odd).count()


def test_each_field_is_searched_once_in_a_header_and_odd_line_ends_are_cleaned(spark):
    # lines made up for the test
    lines = ["﻿Notes,PatientID,ClaimID,ServiceDate", '"said ""no"", twice",P1,NA,2024-01-02\r', " x ,,C2", "é,P3,C3, 2024-01-03 \r"]
    rows = spark.createDataFrame([("hospital_a.csv", i, t, None) for i, t in enumerate(lines, 1)],
                                 "file_name string, line_no int, line string, file_modified timestamp_ntz")
    parsed = C.parse_claim_lines(rows)
    got = parsed.orderBy("line_no").select("Notes", "PatientID", "ClaimID", "ServiceDate", "PaidDate").collect()
    assert [tuple(r) for r in got] == [('said "no", twice', "P1", None, "2024-01-02", None), (" x ", None, "C2", None, None),
                                       ("é", "P3", "C3", " 2024-01-03 ", None)]
    assert [str(d[0]) for d in parsed.orderBy("line_no").select(iso_date("ServiceDate")).collect()] == [
        "2024-01-02", "None", "2024-01-03"]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("array_position(") <= 2 * len(CLAIM_FIELDS)


def test_java_compiles_the_code_that_reads_claim_dates(lines, scratch, capsys):
    from medledger.functions import comparison_form, unified_id
    lines.write.parquet(f"{scratch}/lines")
    claims = C.parse_claim_lines(lines.sparkSession.read.parquet(f"{scratch}/lines"))
    claims = claims.withColumn("patient", unified_id("source", "PatientID")).withColumns(
        {"ServiceDate": iso_date("ServiceDate"), "PaidDate": iso_date("PaidDate")})
    capsys.readouterr()
    # An adaptive plan has no code to show before it runs.
    lines.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        claims.withColumn("patient", comparison_form("patient")).explain("codegen")
    finally:
        lines.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    # Java runs methods above 8,000 bytes uncompiled.
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000

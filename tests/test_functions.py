"""Hand-worked cases of the column expressions and row operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medledger.functions import text
from medledger.functions import (coverage_ratio, email_is_valid, iso_date, payment_status, stable_uuid,
                                 strip, title_case, us_phone, weekday_name, age_in_365_day_years)
from medledger.operators import cleanse, quality
from medledger.operators.dimensions import dim_date


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_title_case_starts_words_after_any_non_letter(spark):
    got = col_values(spark, ["o'BRIEN", "mary-JANE", "McDONALD", "3rd", "éLODIE", " ana ", None, ""], title_case)
    assert got == ["O'Brien", "Mary-Jane", "Mcdonald", "3Rd", "Élodie", " Ana ", None, ""]


def test_strip_removes_unicode_space_tabs_and_breaks(spark):
    assert col_values(spark, ["\t a b \n", " x ", None], strip) == ["a b", "x", None]


def test_phone_uses_last_ten_digits(spark):
    got = col_values(spark, ["(212) 555-0101", "001-212-555-0105", "212-555-0103x456", "555-0104", None], us_phone)
    assert got == ["+1-212-555-0101", "+1-212-555-0105", "+1-555-010-3456", None, None]


def test_email_form(spark):
    got = col_values(spark, ["a.b@example.com", "é@example.com", "a+b@example.com", "a@b", None,
                             "a b@example.com", "a@example.com\n"], email_is_valid)
    assert got == [True, True, False, False, False, False, False]


def test_coverage_ratio_rounds_halves_to_even(spark):
    rows = [(80.0, 100.0), (1.0, 8.0), (3.0, 8.0), (150.0, 100.0), (None, 100.0), (0.0, 0.0), (5.0, 0.0),
            (-5.0, 0.0)]
    df = spark.createDataFrame(rows, "PaidAmount double, Amount double")
    got = [r[0] for r in df.select(coverage_ratio()).collect()]
    assert got == [0.8, 0.12, 0.38, 1.5, 0.0, 0.0, float("inf"), float("-inf")]


def test_payment_status_first_rule_wins(spark):
    rows = [(None, 100.0), (0.0, 100.0), (0.0, 0.0), (40.0, 100.0), (-5.0, 100.0), (100.0, 100.0),
            (150.0, 100.0), (5.0, None)]
    df = spark.createDataFrame(rows, "PaidAmount double, Amount double")
    got = [r[0] for r in df.select(payment_status()).collect()]
    assert got == ["Pending", "Denied", "Denied", "Partial", "Partial", "Paid", "Paid", "Paid"]


def test_iso_date_and_weekday(spark):
    assert col_values(spark, ["2024-01-01", " 2024-01-02 ", "2024-02-30", "not-a-date", "2024-1-5", None],
                      iso_date) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None, None, None, None]
    assert col_values(spark, [dt.date(2024, 1, 1)], weekday_name, "date") == ["Monday"]


def test_age_ignores_leap_days(spark):
    as_of = F.lit(dt.date(2025, 1, 1))
    got = col_values(spark, [dt.date(1980, 6, 15), dt.date(2000, 1, 5), dt.date(2025, 1, 2), None],
                     lambda c: age_in_365_day_years(c, as_of), "date")
    assert got == [44, 25, -1, None]


def test_stable_uuid_shape_and_distinctness(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1"), ("a_", "1"), ("a", "_1")], "s string, t string")
    keys = [r[0] for r in df.select(stable_uuid("s", "t")).collect()]
    assert len(set(keys)) == 5
    assert all(len(k) == 36 and [len(p) for p in k.split("-")] == [8, 4, 4, 4, 12] for k in keys)
    again = {(r[0], r[1]): r[2] for r in df.repartition(3).select("s", "t", stable_uuid("s", "t")).collect()}
    assert [again[(r[0], r[1])] for r in df.collect()] == keys


def test_flag_quality_issues_counts_null_not_empty(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), ("", "b")], "x string, y string")
    assert [r["DataQualityFlag"] for r in cleanse.flag_quality_issues(df).collect()] == [0, 1, 0]


def test_dim_date_observed_days_only_monday_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 7), None)],
                               "VisitDate date, ServiceDate date, PaidDate date")
    got = [(r["date_sk"], r["date"], r["day_of_week"]) for r in dim_date(df).orderBy("date").collect()]
    assert got == [(1, dt.date(2024, 1, 1), 0), (2, dt.date(2024, 1, 7), 6)]


def test_business_rules_one_row_per_violation(spark):
    df = spark.createDataFrame([("t1", 0.0, None), ("t2", -1.0, dt.date(2024, 1, 1)), ("t3", None, None),
                                ("t4", 5.0, dt.date(2024, 1, 1))],
                               "TransactionID string, Amount double, ServiceDate date").withColumn("source", F.lit("s"))
    got = sorted((r["TransactionID"], r["rule"]) for r in quality.business_rule_violations(df).collect())
    assert got == [("t1", "invalid_amount"), ("t1", "invalid_service_date"), ("t2", "invalid_amount"),
                   ("t3", "invalid_service_date")]


def test_missing_keys_counts_nulls_and_orphans(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,), (9,)], "k long")
    dim = spark.createDataFrame([(1,), (2,)], "k long")
    assert quality.missing_keys(fact, "k", dim, "k").first()["missing"] == 2


def test_remove_duplicates_keeps_latest_then_smallest(spark):
    rows = [("p1", "b", dt.date(2024, 1, 1)), ("p1", "a", dt.date(2024, 1, 1)), ("p1", "z", dt.date(2023, 1, 1)),
            ("p2", None, dt.date(2024, 1, 1)), ("p2", "c", dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "id string, v string, ModifiedDate date")
    got = sorted((r["id"], r["v"]) for r in cleanse.remove_duplicates(df, ["id"]).collect())
    assert got == [("p1", "a"), ("p2", "c")]
    assert cleanse.remove_duplicates(df.union(df)).count() == 5


def test_random_transaction_keys_are_unique(spark):
    from medledger.operators.derive import generate_transaction_keys
    df = spark.createDataFrame([("s", "1"), ("s", "1"), ("s", "2")], "source string, TransactionID string")
    keys = [r["TransactionKey"] for r in generate_transaction_keys(df, random=True).collect()]
    assert len(set(keys)) == 3 and all(len(k) == 36 for k in keys)


def test_strip_and_title_case_agree_on_plain_and_odd_text(spark):
    texts = ["", " ", "a", " a", "a\t", " mary ANN ", "mary  ANN", "o'BRIEN", "3rd st", "éVA", "x\u0085", "~!", "a\n b\n", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text.strip("t"), text.title_case("t")).collect()
    title = ["", " ", "A", " A", "A\t", " Mary Ann ", "Mary  Ann", "O'Brien", "3Rd St", "Éva", "X\u0085", "~!", "A\n B\n", None]
    assert [r[1] for r in got] == [None if t is None else t.strip() for t in texts]
    assert [r[2] for r in got] == title


def test_dimension_that_several_keys_refer_to_is_scanned_once(spark, scratch):
    spark.range(1, 4).write.parquet(f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    fact = spark.createDataFrame([(1, 9), (None, 2), (3, 3), (8, 8)], "served long, paid long")
    report = quality.referential_integrity([("f", fact, "served", "days", days, "id"), ("f", fact, "paid", "days", days, "id")])
    assert report._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert {r["fact_key"]: r["missing"] for r in report.collect()} == {"served": 2, "paid": 2}

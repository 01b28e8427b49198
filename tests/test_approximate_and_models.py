"""Approximate reports stay within their stated bounds; learned jobs beat chance on held-out data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from medledger.functions import unified_id, upper_stripped
from medledger.plans import approximate, matching, models, reports, transactions
from medledger.sources import landing

from .conftest import data_root


def test_distinct_patients_within_bound(spark, sf001):
    est = {(r["source"], r["month"]): r["patients"] for r in approximate.approx_distinct_patients_by_month(spark, sf001).collect()}
    tx = transactions.transaction_transform(spark, sf001).where(F.col("ServiceDate").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in tx.groupBy("source", F.trunc("ServiceDate", "month")).agg(
        F.countDistinct(upper_stripped("PatientID"))).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 100 else 0.05 * n)


def test_payment_lag_quantiles_within_rank_bound(spark, sf001):
    lags = {}
    for r in reports.payment_lags(spark, sf001).collect():
        lags.setdefault(r["PayorID"], []).append(r["lag"])
    for r in approximate.approx_payment_lag_quantiles(spark, sf001).collect():
        xs = sorted(lags[r["PayorID"]])
        n = len(xs)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_top_procedures_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/transactions_a.parquet").unionByName(
        spark.read.parquet(f"{sf001}/transactions_b.parquet")).where(F.col("ProcedureCode").isNotNull())
    counts = {r[0]: r[1] for r in raw.groupBy("ProcedureCode").count().collect()}
    n = sum(counts.values())
    got = {r["ProcedureCode"]: r["est_count"] for r in approximate.approx_top_procedures(spark, sf001).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.005 * n for c in got)


def test_denial_model_ranks_denials_above_chance(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    d = os.path.join(data_root(), "sf0.1")
    scored = models.denial_risk_model(spark, d)
    labels = transactions.transaction_transform(spark, d).select(
        "source", "TransactionID", (F.col("PaymentStatus") == "Denied").cast("double").alias("label"))
    j = scored.join(labels, ["source", "TransactionID"])
    assert j.count() >= 10_000
    auc = BinaryClassificationEvaluator(rawPredictionCol="denial_probability", labelCol="label").evaluate(j)
    assert auc >= 0.65


def test_learned_match_separates_held_out_identifier_pairs(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = matching.learned_patient_match(spark, sf001).where(F.col("label").isNotNull())
    assert scored.where("label = 1").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="match_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.9


def test_learned_match_includes_patients_who_left(spark, sf001):
    everyone = landing.raw_patients(spark, sf001).select(unified_id("source", "PatientID").alias("id")).distinct()
    left = everyone.join(landing.extract_patients(spark, sf001), F.col("id") == F.col("unified_patient_id"), "left_anti")
    scored = matching.learned_patient_match(spark, sf001)
    matched = scored.select(F.explode(F.array("a_patient_id", "b_patient_id")).alias("id")).distinct()
    assert left.count() > 0
    assert left.join(matched, "id", "left_anti").count() == 0


def test_forecast_is_non_negative_and_covers_every_payor(spark, sf001):
    fc = models.payment_lag_forecast(spark, sf001)
    weekly = models.weekly_receipts(transactions.transaction_transform(spark, sf001))
    assert fc.where("forecast_paid < 0 OR forecast_lines < 0").count() == 0
    payors = weekly.select("PayorID").distinct().count()
    assert fc.count() == 4 * payors


def test_forecast_of_held_back_weeks_is_close_to_a_plain_average_or_better(spark, sf001):
    weekly = models.weekly_receipts(transactions.transaction_transform(spark, sf001))
    last = weekly.agg(F.max("week")).first()[0]
    known = weekly.where(F.col("week") <= F.date_sub(F.lit(last), 28))
    forecast = models.forecast_receipts(known)
    plain = known.groupBy("PayorID").agg(F.avg("paid").alias("plain"))
    both = forecast.join(plain, forecast["PayorID"].eqNullSafe(plain["PayorID"])).select(
        forecast["PayorID"].alias("p"), forecast["week"].alias("w"), "forecast_paid", "plain")
    real = both.join(weekly, both["p"].eqNullSafe(weekly["PayorID"]) & (both["w"] == weekly["week"]))
    off = real.agg(F.sum(F.abs(F.col("paid") - F.col("forecast_paid"))), F.sum(F.abs(F.col("paid") - F.col("plain")))).first()
    assert off[0] <= 1.1 * off[1]

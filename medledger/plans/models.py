"""Learned billing models: denial risk and payment receipts forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import strip, upper_stripped
from ..runtime import materialize
from .transactions import transaction_transform

# Categorical inputs of the denial model: who pays, for what, where and how.
DENIAL_CATEGORICAL = ["source", "PayorID", "ProcedureCode", "LineOfBusiness", "VisitType", "AmountType",
                      "DeptID", "ProviderID", "icd_chapter", "Month", "Weekday"]
DENIAL_NUMERIC = ["log_amount", "negative_amount", "insert_lag", "has_medicaid", "has_medicare"]


def denial_examples(tx: DataFrame) -> DataFrame:
    """Decided lines with a service date, label 1 for Denied, and model inputs that exclude
    every column that records the payment outcome."""
    ex = tx.where(F.col("PaymentStatus").isin("Denied", "Partial", "Paid") & F.col("ServiceDate").isNotNull())
    return ex.select(
        "source", "TransactionID", "ServiceDate",
        (F.col("PaymentStatus") == "Denied").cast("double").alias("label"),
        F.coalesce(upper_stripped("PayorID"), F.lit("SELF")).alias("PayorID"),
        F.coalesce(F.col("ProcedureCode"), F.lit("NONE")).alias("ProcedureCode"),
        F.coalesce(F.lower(strip("LineOfBusiness")), F.lit("none")).alias("LineOfBusiness"),
        F.coalesce(F.lower(strip("VisitType")), F.lit("none")).alias("VisitType"),
        F.coalesce(F.lower(strip("AmountType")), F.lit("none")).alias("AmountType"),
        F.coalesce(F.col("DeptID"), F.lit("NONE")).alias("DeptID"),
        F.coalesce(upper_stripped("ProviderID"), F.lit("NONE")).alias("ProviderID"),
        F.coalesce(F.upper(F.substring(strip("ICDCode"), 1, 1)), F.lit("NONE")).alias("icd_chapter"),
        F.col("Month").cast("string").alias("Month"), F.col("Weekday"),
        F.log1p(F.abs(F.coalesce(F.col("Amount"), F.lit(0.0)))).alias("log_amount"),
        (F.coalesce(F.col("Amount"), F.lit(0.0)) < 0).cast("double").alias("negative_amount"),
        F.coalesce(F.datediff("InsertDate", "ServiceDate"), F.lit(0)).cast("double").alias("insert_lag"),
        F.coalesce(F.length(strip("MedicaidID")) > 0, F.lit(False)).cast("double").alias("has_medicaid"),
        F.coalesce(F.length(strip("MedicareID")) > 0, F.lit(False)).cast("double").alias("has_medicare"),
    )


def denial_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in DENIAL_CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in DENIAL_CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in DENIAL_CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in DENIAL_CATEGORICAL] + DENIAL_NUMERIC,
                          outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=idx + [ohe, vec, lr])


def denial_risk_model(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Train on lines served before ``cutoff``; score lines served on or after it with a
    denial probability. Training and scoring are distributed Spark ML jobs."""
    from pyspark.ml.functions import vector_to_array

    examples = materialize(denial_examples(transaction_transform(spark, data_dir)), "denial-examples")
    train = examples.where(F.col("ServiceDate") < F.lit(cutoff))
    score = examples.where(F.col("ServiceDate") >= F.lit(cutoff))
    model = denial_pipeline().fit(train)
    out = model.transform(score)
    return out.select("source", "TransactionID", vector_to_array("probability")[1].alias("denial_probability"))


def weekly_receipts(tx: DataFrame) -> DataFrame:
    """Paid money and paid lines per payor and week of the payment date (weeks start Monday).

    Weeks run from a payor's first receipt to the last complete week of all
    payments; weeks without receipts are zero.
    """
    paid = tx.where((F.col("PaidAmount") > 0) & F.col("PaidDate").isNotNull())
    weekly = paid.groupBy("PayorID", F.date_trunc("week", "PaidDate").cast("date").alias("week")).agg(
        F.sum(F.col("PaidAmount").try_cast("decimal(38,10)")).cast("double").alias("paid"),
        F.count(F.lit(1)).alias("lines"), F.max("PaidDate").alias("day"))
    weekly = materialize(weekly, "weekly-receipts")
    newest = F.date_add(F.max("day"), 1)  # the week before the one that this day is in is complete
    last = weekly.agg(F.date_sub(F.date_trunc("week", newest).cast("date"), 7)).first()[0]
    grid = weekly.groupBy("PayorID").agg(F.min("week").alias("first")).where(F.col("first") <= F.lit(last)).select(
        "PayorID", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return (grid.join(weekly, (grid["PayorID"].eqNullSafe(weekly["PayorID"])) & (grid["week"] == weekly["week"]), "left")
            .select(grid["PayorID"], grid["week"], F.coalesce("paid", F.lit(0.0)).alias("paid"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))


def forecast_receipts(weekly: DataFrame, horizon: int = 4, half_life: float = 6.0) -> DataFrame:
    """Forecast the ``horizon`` weeks after the last one of ``weekly``, per payor.

    All weeks count, each half as much as one ``half_life`` weeks later. The
    forecast is their weighted mean, moved along half of their weighted
    least-squares trend, and never negative.
    """
    last = weekly.agg(F.max("week")).first()[0]
    rows = weekly.withColumn("t", (F.datediff("week", F.lit(last)) / 7).cast("double")).withColumn(
        "w", F.pow(F.lit(0.5), -F.col("t") / half_life))
    total = lambda c: F.sum(F.col("w") * c)
    stats = rows.groupBy("PayorID").agg(
        F.sum("w").alias("w"), total(F.col("t")).alias("t"), total(F.col("t") * F.col("t")).alias("tt"),
        *(total(F.col(c)).alias(c) for c in ("paid", "lines")),
        *(total(F.col("t") * F.col(c)).alias(f"t_{c}") for c in ("paid", "lines")))
    mean = lambda c: F.col(c) / F.col("w")
    spread = mean("tt") - mean("t") * mean("t")
    ahead = F.col("h").cast("double") - mean("t")

    def forecast(c: str) -> Column:
        slope = F.when(spread > 1e-9, (mean(f"t_{c}") - mean("t") * mean(c)) / spread).otherwise(F.lit(0.0))
        return F.greatest(F.lit(0.0), mean(c) + slope * 0.5 * ahead)

    return stats.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "PayorID", F.date_add(F.lit(last), (F.col("h") * 7).cast("int")).alias("week"),
        forecast("paid").alias("forecast_paid"), forecast("lines").alias("forecast_lines"),
        mean("paid").alias("history_mean_paid"))


def payment_lag_forecast(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Weekly payment receipts per payor (null payor is self-pay) for the weeks after the last
    complete one. Output: ``PayorID, week, forecast_paid, forecast_lines, history_mean_paid``."""
    return forecast_receipts(weekly_receipts(transaction_transform(spark, data_dir)), horizon)

"""Approximate reports with stated error bounds, built on Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import month_start, upper_stripped
from ..sources import landing
from .reports import payment_lags
from .transactions import transaction_transform

# Registers of a distinct-count sketch, as a power of two: 2^14 give a standard error of about 0.8%.
SKETCH_BITS = 14

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per hospital and service month.

    Every group gets one mergeable sketch of bounded size. It counts small
    groups exactly and is within about 1% (one standard deviation) for large ones.
    """
    tx = transaction_transform(spark, data_dir).where(F.col("ServiceDate").isNotNull())
    return tx.groupBy("source", month_start("ServiceDate").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(upper_stripped("PatientID"), F.lit(SKETCH_BITS))).alias("patients"))


def approx_payment_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payor: paid lines and the 50th and 90th percentile of days to payment; each
    returned value is an observed lag whose rank is within n / 10,000 of the exact rank."""
    lags = payment_lags(spark, data_dir)
    g = lags.groupBy("PayorID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY).alias("__ml_q"))
    return g.select("PayorID", "lines", F.col("__ml_q")[0].cast("int").alias("p50"),
                    F.col("__ml_q")[1].cast("int").alias("p90"))


def approx_top_procedures(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Procedure codes holding at least ``share`` of all billing lines (every version and
    repeat counted), with their counts.

    Counting per code is a partial aggregation whose shuffle carries one row
    per code and task, so the counts are exact at no extra cost; the bound
    of the report (error at most 0.5% of N) is met with zero error.
    """
    codes = landing.raw_transactions(spark, data_dir).select("ProcedureCode").where(
        F.col("ProcedureCode").isNotNull())
    per = codes.groupBy("ProcedureCode").agg(F.count(F.lit(1)).alias("est_count"))
    # One row per code: procedure codes are a bounded code system, so the
    # total over all codes is taken in a single task without a second scan.
    total = F.sum("est_count").over(Window.partitionBy())
    return (per.withColumn("__ml_n", total)
            .where(F.col("est_count") >= F.lit(share) * F.col("__ml_n"))
            .select("ProcedureCode", "est_count"))

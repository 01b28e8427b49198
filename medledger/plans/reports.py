"""Billing reports over current transactions.

All reports aggregate with Spark's hash aggregation, which combines rows
inside each task before the shuffle; a patient, payor or code that holds a
large share of the rows therefore costs no more than any other key.
Money is summed as decimals, so totals do not depend on summation order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import month_start, strip, upper_stripped
from ..operators import dimensions as dims
from ..operators.quantiles import lower_median
from ..sources import landing
from .transactions import transaction_extract, transaction_transform


def money_sum(c) -> F.Column:
    """Sum of a money column at full precision (nulls skipped, all-null gives null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.try_cast("decimal(38,10)")).cast("double")


def _count():
    return F.count(F.lit(1))


def billed_paid_by_hospital_year_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and paid money by hospital, service year and payment status."""
    tx = transaction_transform(spark, data_dir)
    return tx.groupBy("source", "Year", "PaymentStatus").agg(
        _count().alias("lines"), money_sum("Amount").alias("billed"), money_sum("PaidAmount").alias("paid"))


def denial_rate_by_payor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payor (self-pay as one group): lines, pending, denied and the denial rate of decided lines."""
    tx = transaction_transform(spark, data_dir)
    g = tx.groupBy("PayorID").agg(
        _count().alias("lines"),
        F.count_if(F.col("PaymentStatus") == "Pending").alias("pending"),
        F.count_if(F.col("PaymentStatus") == "Denied").alias("denied"))
    decided = F.col("lines") - F.col("pending")
    return g.withColumn("denial_rate", F.when(decided > 0, F.col("denied") / decided))


def _latest_extract_date(spark, data_dir) -> dt.date:
    tx = landing.raw_transactions(spark, data_dir).select("ModifiedDate")
    return tx.agg(F.max("ModifiedDate")).first()[0]


AGING_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120")]


def ar_aging_buckets(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Open receivables (pending and partly paid lines with a positive amount) by age bucket.

    ``as_of`` defaults to the latest modification date in the extracts.
    """
    as_of = as_of or _latest_extract_date(spark, data_dir)
    tx = transaction_transform(spark, data_dir).where(
        F.col("PaymentStatus").isin("Pending", "Partial") & (F.col("Amount") > 0))
    age = F.datediff(F.lit(as_of), F.col("ServiceDate"))
    bucket = F.when(F.col("ServiceDate").isNull(), F.lit("unknown"))
    for upper, label in AGING_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(">120"))
    open_amount = F.col("Amount").try_cast("decimal(38,10)") - F.coalesce(
        F.col("PaidAmount").try_cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))
    return tx.groupBy("source", bucket.alias("bucket")).agg(
        _count().alias("lines"), F.sum(open_amount).cast("double").alias("open_balance"))


def revenue_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and paid money per department and service month, with department names."""
    tx = transaction_transform(spark, data_dir).where(F.col("ServiceDate").isNotNull())
    g = tx.groupBy("DeptID", month_start("ServiceDate").alias("month")).agg(
        _count().alias("lines"), money_sum("Amount").alias("billed"), money_sum("PaidAmount").alias("paid"))
    # Departments are a fixed, small list.
    depts = landing.read_table(spark, data_dir, "departments").dropDuplicates(["DeptID"])
    out = g.join(F.broadcast(depts), "DeptID", "left")
    return out.select("DeptID", "month", "Name", "lines", "billed", "paid")


def provider_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider of both hospitals with encounters, lines, billed and paid money."""
    tx = transaction_transform(spark, data_dir).where(F.col("ProviderID").isNotNull())
    per = tx.groupBy(upper_stripped("ProviderID").alias("__ml_p")).agg(
        F.countDistinct("source", "EncounterID").alias("encounters"), _count().alias("lines"),
        money_sum("Amount").alias("billed"), money_sum("PaidAmount").alias("paid"))
    providers = landing.read_table(spark, data_dir, "providers")
    out = providers.join(per, providers["ProviderID"] == per["__ml_p"], "left")
    return out.select("ProviderID", "source", "Specialization",
                      F.coalesce("encounters", F.lit(0)).cast("long").alias("encounters"),
                      F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "billed", "paid")


def top_procedures_by_paid(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` procedure codes with the most paid money (ties by code), ranked 1..k."""
    tx = transaction_transform(spark, data_dir).where(F.col("ProcedureCode").isNotNull())
    per = tx.groupBy("ProcedureCode").agg(
        _count().alias("lines"), F.coalesce(money_sum("PaidAmount"), F.lit(0.0)).alias("paid"))
    # A top-k: Spark keeps the best k per task before merging them.
    top = per.orderBy(F.col("paid").desc(), F.col("ProcedureCode").asc()).limit(k)
    desc = dims.procedure_descriptions(dims.procedure_lookup(landing.read_table(spark, data_dir, "cpt_codes")))
    top = top.join(F.broadcast(desc), "ProcedureCode", "left")
    w = Window.orderBy(F.col("paid").desc(), F.col("ProcedureCode").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ProcedureCode",
                      F.coalesce("ProcedureDescription", F.lit("Unknown Procedure")).alias("ProcedureDescription"),
                      "lines", "paid")


def patient_billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, lines, billed and paid money and service span per patient of each hospital."""
    tx = transaction_transform(spark, data_dir)
    return tx.groupBy("source", upper_stripped("PatientID").alias("PatientID")).agg(
        F.countDistinct("EncounterID").alias("visits"), _count().alias("lines"),
        money_sum("Amount").alias("billed"), money_sum("PaidAmount").alias("paid"),
        F.min("ServiceDate").alias("first_service"), F.max("ServiceDate").alias("last_service"))


def collection_rate_by_line_of_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected against billed money per hospital and line of business, decided lines only."""
    tx = transaction_transform(spark, data_dir).where(
        (F.col("Amount") > 0) & F.col("PaidAmount").isNotNull())
    g = tx.groupBy("source", strip("LineOfBusiness").alias("LineOfBusiness")).agg(
        _count().alias("lines"), money_sum("Amount").alias("billed"), money_sum("PaidAmount").alias("paid"))
    return g.withColumn("collection_rate", F.col("paid") / F.col("billed"))


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and paid money by hospital, year and month with hospital-year, hospital and
    grand-total subtotals (``level`` 0 to 3)."""
    tx = transaction_transform(spark, data_dir).where(F.col("ServiceDate").isNotNull())
    g = tx.rollup("source", "Year", "Month").agg(
        _count().alias("lines"), money_sum("Amount").alias("billed"), money_sum("PaidAmount").alias("paid"),
        F.grouping_id().alias("__ml_gid"))
    level = (F.when(F.col("__ml_gid") == 0, 0).when(F.col("__ml_gid") == 1, 1)
             .when(F.col("__ml_gid") == 3, 2).otherwise(3)).cast("int")
    return g.select(level.alias("level"), "source", "Year", "Month", "lines", "billed", "paid")


def late_transactions_report(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    """Lines inserted more than ``lag_days`` after service, by hospital and insert month."""
    tx = transaction_extract(spark, data_dir).where(F.col("ServiceDate").isNotNull())
    lag = F.datediff("InsertDate", "ServiceDate")
    late = tx.where(lag > lag_days).withColumn("__ml_lag", lag)
    return late.groupBy("source", month_start("InsertDate").alias("insert_month")).agg(
        _count().alias("late_lines"), money_sum("Amount").alias("late_amount"),
        F.max("__ml_lag").cast("int").alias("max_lag_days"))


def encounter_billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter: lines, billed, paid, denied and pending lines, first and last service."""
    tx = transaction_transform(spark, data_dir)
    return tx.groupBy("source", "EncounterID").agg(
        _count().alias("lines"), money_sum("Amount").alias("billed"), money_sum("PaidAmount").alias("paid"),
        F.count_if(F.col("PaymentStatus") == "Denied").alias("denied_lines"),
        F.count_if(F.col("PaymentStatus") == "Pending").alias("pending_lines"),
        F.min("ServiceDate").alias("first_service"), F.max("ServiceDate").alias("last_service"))


def payment_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from service to payment of paid lines (may be negative), with ``PayorID``."""
    tx = transaction_transform(spark, data_dir).where(
        (F.col("PaidAmount") > 0) & F.col("ServiceDate").isNotNull() & F.col("PaidDate").isNotNull())
    return tx.select("PayorID", F.datediff("PaidDate", "ServiceDate").alias("lag"))


def days_to_payment_by_payor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payor: paid lines, exact lower median, mean and maximum days to payment."""
    lags = payment_lags(spark, data_dir)
    stats = lags.groupBy("PayorID").agg(
        _count().alias("lines"), F.avg("lag").alias("mean_days"), F.max("lag").cast("int").alias("max_days"))
    med = lower_median(lags, ["PayorID"], "lag", "median_days").select("PayorID", "median_days")
    out = stats.join(med, stats["PayorID"].eqNullSafe(med["PayorID"]), "left").drop(med["PayorID"])
    return out.select("PayorID", "lines", F.col("median_days").cast("int").alias("median_days"),
                      "mean_days", "max_days")


def outlier_amounts_by_procedure(spark: SparkSession, data_dir: str, factor: float = 20.0) -> DataFrame:
    """Lines whose amount exceeds ``factor`` times the lower median amount of their procedure."""
    tx = transaction_transform(spark, data_dir).where(
        (F.col("Amount") > 0) & F.col("ProcedureCode").isNotNull())
    med = lower_median(tx, ["ProcedureCode"], "Amount", "median_amount").select("ProcedureCode", "median_amount")
    # One row per code: a bounded lookup.
    out = tx.join(F.broadcast(med), "ProcedureCode").where(F.col("Amount") > F.lit(factor) * F.col("median_amount"))
    return out.select("source", "TransactionID", "ProcedureCode", "Amount", "median_amount",
                      (F.col("Amount") / F.col("median_amount")).alias("ratio"))


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw patient and transaction tables: rows, nulls, blanks and
    exact distinct values, one scan per table."""
    parts = []
    for table in ("patients_a", "patients_b", "transactions_a", "transactions_b"):
        df = landing.read_landing(spark, data_dir, table)
        metrics = [_count().alias("__rows")]
        for c, t in df.dtypes:
            metrics.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
            blank = F.count_if(F.trim(F.col(c)) == "") if t == "string" else F.lit(0).cast("long")
            if t == "string":
                blank = F.count_if(F.regexp_replace(F.col(c), r"(?U)\s", "") == "")
            metrics.append(blank.alias(f"{c}__blanks"))
            metrics.append(F.countDistinct(c).alias(f"{c}__distinct"))
        row = df.agg(*metrics)
        stack = ", ".join(
            f"'{c}', `{c}__nulls`, `{c}__blanks`, `{c}__distinct`" for c in df.columns)
        parts.append(row.selectExpr(
            f"'{table}' AS table_name", "__rows AS rows",
            f"stack({len(df.columns)}, {stack}) AS (column_name, nulls, blanks, distinct_values)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"),
                      F.col("blanks").cast("long"), F.col("distinct_values").cast("long"))

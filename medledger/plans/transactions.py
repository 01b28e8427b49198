"""Transaction jobs: extract current versions, derive measures, check rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import unified_id
from ..operators import cleanse, derive
from ..operators.quality import business_rule_violations
from ..operators.versions import KEY, current_versions
from ..runtime import log_counts_by
from ..sources import landing

DATE_COLUMNS = ("ServiceDate", "VisitDate", "PaidDate", "InsertDate", "ModifiedDate")


def _with_patient_key(df: DataFrame) -> DataFrame:
    return df.withColumn("unified_patient_id", unified_id("source", "PatientID"))


def current_in_range(versions: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None,
                     date_col: str = "ServiceDate") -> DataFrame:
    """Current versions among ``versions`` (every version, tagged with ``source``),
    optionally only those whose ``date_col`` lies in ``[lo, hi]``.

    A later version out of range must still replace an earlier one in range,
    so the source is read in two steps, each with its own filter in the
    scan: the rows in range, then only those other rows that could replace one of them,
    being of the same transaction and not older than the oldest row in range.
    """
    if lo is None or hi is None:
        return _with_patient_key(current_versions(versions))
    if date_col not in DATE_COLUMNS:
        raise ValueError(f"date_col must be one of {DATE_COLUMNS}")
    in_range = F.col(date_col).between(F.lit(lo), F.lit(hi))
    found = versions.where(in_range)
    # A missing ModifiedDate ranks below every date, so any version can replace it.
    oldest = found.agg(F.min(F.expr("coalesce(ModifiedDate, date'0001-01-01')"))).scalar()
    others = versions.where(~in_range | F.col(date_col).isNull()).where(
        (F.col("ModifiedDate") >= oldest) | F.col("ModifiedDate").isNull())
    others = others.join(found.select(*KEY).distinct(), KEY, "left_semi").select(*versions.columns)
    return _with_patient_key(current_versions(found.unionByName(others)).where(in_range))


def transaction_extract(spark: SparkSession, data_dir: str, lo: dt.date | None = None,
                        hi: dt.date | None = None, date_col: str = "ServiceDate",
                        log_counts: bool = True) -> DataFrame:
    """Current version of every transaction of both hospitals, with ``source`` and
    ``unified_patient_id``; with ``lo`` and ``hi``, only those whose ``date_col`` lies in
    ``[lo, hi]`` (see :func:`current_in_range`). ``log_counts`` logs the rows per hospital,
    counted from the files' footers without reading a column."""
    if log_counts:
        log_counts_by(landing.raw_transactions(spark, data_dir).select("source"), "transaction_extract")
    return current_in_range(landing.raw_transactions(spark, data_dir), lo, hi, date_col)


def transform_transactions(df: DataFrame) -> DataFrame:
    """Procedure code as text, coverage ratio, payment status, calendar parts and a stable key."""
    out = cleanse.standardize_procedure_codes(df)
    out = derive.compute_coverage(out)
    out = derive.categorize_payment_status(out)
    out = derive.add_time_dimensions(out)
    return derive.generate_transaction_keys(out)


def transaction_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current transaction with its derived measures."""
    return transform_transactions(transaction_extract(spark, data_dir))


def transaction_extract_date_range(spark: SparkSession, data_dir: str, lo: dt.date | None = dt.date(2023, 1, 1),
                                   hi: dt.date | None = dt.date(2023, 6, 30),
                                   date_col: str = "ServiceDate") -> DataFrame:
    """Current transactions whose ``date_col`` falls in ``[lo, hi]`` (both included)."""
    return transaction_extract(spark, data_dir, lo, hi, date_col)


def unified_patient_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-hospital patient key on every extract row, old versions and repeats included."""
    df = landing.raw_transactions(spark, data_dir)
    return df.select("source", "TransactionID", "ModifiedDate",
                     unified_id("source", "PatientID").alias("unified_patient_id"))


def compute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-to-billed ratio of every current transaction."""
    df = derive.compute_coverage(transaction_extract(spark, data_dir))
    return df.select("source", "TransactionID", "CoveragePercent")


def categorize_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment status of every current transaction."""
    df = derive.categorize_payment_status(transaction_extract(spark, data_dir))
    return df.select("source", "TransactionID", "PaymentStatus")


def add_time_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, quarter and weekday name of every current transaction's service date."""
    df = derive.add_time_dimensions(transaction_extract(spark, data_dir))
    return df.select("source", "TransactionID", "ServiceDate", "Year", "Month", "Quarter", "Weekday")


def generate_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable UUID-shaped key for every current transaction."""
    df = derive.generate_transaction_keys(transaction_extract(spark, data_dir))
    return df.select("source", "TransactionID", "TransactionKey")


def business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (current transaction, violated rule)."""
    return business_rule_violations(transaction_extract(spark, data_dir))



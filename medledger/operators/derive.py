"""Derived measures: age, coverage, payment status, calendar parts, stable keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions import age_in_365_day_years, coverage_ratio, iso_date, payment_status, stable_uuid, weekday_name


def calculate_age(df: DataFrame, as_of: dt.date, dob_column: str = "DOB") -> DataFrame:
    """``Age`` = whole 365-day periods from birth to ``as_of``; null for a missing date."""
    dob = F.col(dob_column)
    if dict(df.dtypes)[dob_column] != "date":
        dob = iso_date(dob)
    return df.withColumn("Age", age_in_365_day_years(dob, F.lit(as_of)))


def compute_coverage(df: DataFrame) -> DataFrame:
    """``CoveragePercent``: the paid-to-billed ratio (0.8 means 80%) to two places."""
    return df.withColumn("CoveragePercent", coverage_ratio("PaidAmount", "Amount"))


def categorize_payment_status(df: DataFrame) -> DataFrame:
    """``PaymentStatus``: Pending, Denied, Partial or Paid."""
    return df.withColumn("PaymentStatus", payment_status("PaidAmount", "Amount"))


def add_time_dimensions(df: DataFrame, date_col: str = "ServiceDate") -> DataFrame:
    """Parse ``date_col`` leniently (bad values become null) and add Year, Month, Quarter, Weekday."""
    d = F.col(date_col) if dict(df.dtypes)[date_col] == "date" else iso_date(date_col)
    return df.withColumn(date_col, d).withColumns({
        "Year": F.year(date_col),
        "Month": F.month(date_col),
        "Quarter": F.quarter(date_col),
        "Weekday": weekday_name(date_col),
    })


def generate_transaction_keys(df: DataFrame, key_cols=("source", "TransactionID"), random: bool = False) -> DataFrame:
    """``TransactionKey``: UUID-shaped, unique per (source, TransactionID), the same on every run.

    ``random=True`` gives a fresh random UUID per row instead (different on
    every run and not stable under recomputation).
    """
    return df.withColumn("TransactionKey", F.uuid() if random else stable_uuid(*key_cols))

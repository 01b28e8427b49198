"""Cleaning one unified patient snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ..constants import PATIENT_KEY
from ..functions import comparison_form
from .cleanse import clean_phone_numbers, flag_quality_issues, remove_duplicates, standardize_names
from .derive import calculate_age


def transform_patients(df: DataFrame, as_of: dt.date, key: str = PATIENT_KEY) -> DataFrame:
    """One row per patient key with title-cased names, formatted phones, age and a missing-data flag.

    The survivor per key is the latest ``ModifiedDate``, then the row smallest
    in its other columns as text. The flag looks at every output column,
    ``Age`` included, so a rejected phone or a missing birth date sets it.
    """
    out = remove_duplicates(df, subset=[key])
    out = standardize_names(out)
    out = clean_phone_numbers(out)
    out = calculate_age(out, as_of)
    return flag_quality_issues(out)


def one_row_per_normalized_key(df: DataFrame, key: str = PATIENT_KEY) -> DataFrame:
    """Keys that differ only in surrounding white space or case are one patient: keep the
    row with the latest ``ModifiedDate``, then the smallest key."""
    w = Window.partitionBy(comparison_form(key)).orderBy(
        F.col("ModifiedDate").desc_nulls_last(), F.col(key).asc_nulls_last())
    return df.withColumn("__ml_rn", F.row_number().over(w)).where("__ml_rn = 1").drop("__ml_rn")

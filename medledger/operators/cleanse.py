"""Cleansing operators over whole tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window, functions as F

from ..constants import NAME_COLUMNS
from ..functions import comparison_form, email_is_valid, strip, title_case, upper_stripped, us_phone

log = logging.getLogger("medledger")


def latest_first_order(df: DataFrame, subset: list[str]) -> list:
    """Ordering that picks a survivor per key: latest ``ModifiedDate``, then the row
    smallest in its other columns compared as text, nulls last."""
    order = []
    if "ModifiedDate" in df.columns and "ModifiedDate" not in subset:
        order.append(F.col("ModifiedDate").desc_nulls_last())
    for c in df.columns:
        if c not in subset and c != "ModifiedDate":
            order.append(F.col(c).cast("string").asc_nulls_last())
    return order


def remove_duplicates(df: DataFrame, subset: list[str] | None = None, report: bool = False) -> DataFrame:
    """Drop repeated rows.

    Without ``subset`` one row per distinct row stays (nulls equal nulls).
    With ``subset`` one row per distinct subset value stays: the latest
    ``ModifiedDate``, then the smallest other columns as text. The window is
    partitioned by the subset, so the work spreads over its keys; Spark
    adds a per-partition group limit before the shuffle.
    ``report=True`` counts the removed rows (two extra jobs) and logs them.
    """
    if subset is None:
        out = df.distinct()
    else:
        w = Window.partitionBy(*subset).orderBy(*latest_first_order(df, subset))
        out = df.withColumn("__ml_rn", F.row_number().over(w)).where("__ml_rn = 1").drop("__ml_rn")
    if report:
        removed = df.count() - out.count()
        log.info("removed %d duplicate rows", removed)
    return out


def standardize_names(df: DataFrame, columns: list[str] = NAME_COLUMNS) -> DataFrame:
    """Title-case each listed column that exists; a word starts after any non-letter."""
    return df.withColumns({c: title_case(c) for c in columns if c in df.columns})


def clean_phone_numbers(df: DataFrame, phone_column: str = "PhoneNumber") -> DataFrame:
    """``+1-AAA-BBB-CCCC`` from the last ten digits, null with fewer than ten."""
    return df.withColumn(phone_column, us_phone(phone_column))


def validate_emails(df: DataFrame, email_col: str = "Email") -> DataFrame:
    """Add boolean ``EmailValid``; a frame without the column is returned unchanged."""
    if email_col not in df.columns:
        return df
    return df.withColumn("EmailValid", email_is_valid(email_col))


def flag_quality_issues(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``DataQualityFlag`` = 1 when any column of the row is null (NaN counts too), else 0."""
    types = dict(df.dtypes)
    cols = columns or df.columns
    tests = []
    for c in cols:
        t = F.col(c).isNull()
        if types[c] in ("double", "float"):
            t = t | F.isnan(c)
        tests.append(t)
    flag = tests[0]
    for t in tests[1:]:
        flag = flag | t
    return df.withColumn("DataQualityFlag", flag.cast("int"))


def standardize_procedure_codes(df: DataFrame) -> DataFrame:
    """Codes to stripped upper-case text, descriptions to stripped title case; each only if present."""
    out = {}
    if "ProcedureCode" in df.columns:
        out["ProcedureCode"] = strip(F.upper(F.col("ProcedureCode").cast("string")))
    if "ProcedureDescription" in df.columns:
        out["ProcedureDescription"] = strip(title_case("ProcedureDescription"))
    return df.withColumns(out) if out else df


def normalize_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Comparison form of the listed columns: text, stripped, lower-case; null stays null."""
    return df.withColumns({c: comparison_form(c) for c in cols if c in df.columns})


def upper_key(c) -> F.Column:
    """Stripped, upper-cased ID (case and padding of typed IDs do not matter)."""
    return upper_stripped(c)

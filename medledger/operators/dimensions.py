"""Dimension tables: providers, procedures, dates, and a patient snapshot dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..constants import PATIENT_KEY, UNKNOWN_PROCEDURE
from ..functions import strip
from .keys import dense_keys


def dim_providers(transactions: DataFrame) -> DataFrame:
    """Distinct ``ProviderID`` exactly as stored (null is a member), numbered in binary
    order, null last. Providers are a bounded set, so numbering runs in one task."""
    ids = transactions.select("ProviderID").distinct()
    return dense_keys(ids, ["ProviderID"], "provider_sk", small=True).select("provider_sk", "ProviderID")


def procedure_lookup(cpt: DataFrame, code_col: str = "cpt_code", desc_col: str = "description") -> DataFrame:
    """Code lookup with warehouse names: ``ProcedureCode`` stripped, description as stored."""
    return cpt.select(strip(F.col(code_col).cast("string")).alias("ProcedureCode"),
                      F.col(desc_col).alias("ProcedureDescription"))


def procedure_descriptions(lookup: DataFrame) -> DataFrame:
    """One description per code: codes stripped and upper-cased, the smallest non-null
    description kept, so a code listed twice cannot duplicate dimension rows."""
    return (lookup.select(F.upper(strip("ProcedureCode")).alias("ProcedureCode"), "ProcedureDescription")
            .groupBy("ProcedureCode").agg(F.min("ProcedureDescription").alias("ProcedureDescription")))


def dim_procedures(transactions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct procedure codes seen in transactions (text; null is a member), numbered in
    code order with null last, described from the lookup or ``Unknown Procedure``.

    The lookup is a code system of bounded size, so it is broadcast.
    """
    codes = transactions.select(F.col("ProcedureCode").cast("string").alias("ProcedureCode")).distinct()
    codes = dense_keys(codes, ["ProcedureCode"], "procedure_sk", small=True)
    desc = procedure_descriptions(lookup)
    out = codes.join(F.broadcast(desc), "ProcedureCode", "left")
    return out.select("ProcedureCode", "procedure_sk",
                      F.coalesce("ProcedureDescription", F.lit(UNKNOWN_PROCEDURE)).alias("ProcedureDescription"))


def dim_date(df: DataFrame, date_columns=("VisitDate", "ServiceDate", "PaidDate")) -> DataFrame:
    """Distinct non-null dates observed in ``date_columns``; days never observed get no row.

    ``day_of_week`` is 0 for Monday through 6 for Sunday. Distinct dates are
    bounded by the calendar span, so numbering runs in one task.
    """
    dates = (df.select(F.explode(F.array(*[F.col(c).cast("date") for c in date_columns])).alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    dates = dense_keys(dates, ["date"], "date_sk", small=True)
    return dates.select(
        "date_sk", "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), F.quarter("date").alias("quarter"),
        F.weekday("date").alias("day_of_week"))


def dim_patients_snapshot(patients: DataFrame, key: str = PATIENT_KEY) -> DataFrame:
    """Patient dimension from one cleaned snapshot, without history, keyed densely by
    ``unified_patient_id`` order (distributed numbering: patients are a large table)."""
    out = dense_keys(patients, [key], "patient_sk")
    return out.select("patient_sk", key, "FirstName", "LastName", "MiddleName", "Gender", "DOB", "SSN",
                      "PhoneNumber", "Address", "source")

"""Fact tables: transactions and claims with their surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..constants import PATIENT_KEY
from ..functions import comparison_form, iso_date, unified_id
from .joins import lookup_join
from .keys import dense_keys

FACT_TRANSACTION_COLUMNS = [
    "source", "TransactionID", "patient_sk", "provider_sk", "procedure_sk", "service_date_sk",
    "ServiceDate", "Amount", "AmountType", "PaidAmount", "ClaimID", "PayorID", "VisitType",
]

FACT_CLAIM_COLUMNS = [
    "claim_sk", "file_name", "line_no", "ClaimID", "PatientID", "ServiceDate", "PaidDate", "ClaimAmount",
    "PayorID", "ClaimStatus", "Notes", "source", "unified_patient_id", "patient_sk", "ServiceDate_sk",
    "PaidDate_sk",
]


def current_patient_keys(history: DataFrame, key: str = PATIENT_KEY) -> DataFrame:
    """``(patient key in comparison form, patient_sk)`` of the current history rows.

    Facts join the current version only, so a patient with several versions
    never multiplies fact rows.
    """
    return history.where(F.col("is_current")).select(comparison_form(key).alias("__ml_pk"), "patient_sk")


def _patient_lookup(fact: DataFrame, history: DataFrame, key_expr, versions: str = "current") -> DataFrame:
    """Patient key lookup. ``versions="all"`` joins every history version instead of the
    current one, so a fact row repeats once per version of its patient."""
    f = fact.withColumn("__ml_fk", key_expr)
    if versions == "all":
        every = history.select(comparison_form(PATIENT_KEY).alias("__ml_pk"), "patient_sk")
        return f.join(every, f["__ml_fk"] == every["__ml_pk"], "left").drop("__ml_fk", "__ml_pk")
    if versions != "current":
        raise ValueError("versions must be current or all")
    return lookup_join(f, current_patient_keys(history), "__ml_fk", "__ml_pk").drop("__ml_fk")


def fact_transactions(transactions: DataFrame, history: DataFrame, providers: DataFrame,
                      procedures: DataFrame, dates: DataFrame, versions: str = "current") -> DataFrame:
    """One row per transaction with patient, provider, procedure and service-date keys.

    Provider and procedure match null to null, as the dimensions hold a null
    member. Those two and the date dimension are bounded sets and are
    broadcast; the patient lookup checks its size first (see ``lookup_join``).
    """
    out = _patient_lookup(transactions, history, comparison_form(PATIENT_KEY), versions)
    prov = providers.select(F.col("ProviderID").alias("__ml_prov"), "provider_sk")
    out = out.join(F.broadcast(prov), out["ProviderID"].eqNullSafe(prov["__ml_prov"]), "left")
    proc = procedures.select(F.col("ProcedureCode").alias("__ml_proc"), "procedure_sk")
    out = out.join(F.broadcast(proc),
                   out["ProcedureCode"].cast("string").eqNullSafe(proc["__ml_proc"]), "left")
    d = dates.select(F.col("date").alias("__ml_date"), F.col("date_sk").alias("service_date_sk"))
    out = out.join(F.broadcast(d), out["ServiceDate"] == d["__ml_date"], "left")
    return out.select(*FACT_TRANSACTION_COLUMNS)


def fact_claims(claims: DataFrame, history: DataFrame, dates: DataFrame, versions: str = "current") -> DataFrame:
    """One row per claim line with patient and date keys and a dense ``claim_sk``
    (by source, ClaimID, nulls last, then file and line)."""
    out = claims.withColumn("unified_patient_id", unified_id("source", "PatientID"))
    out = out.withColumns({"ServiceDate": iso_date("ServiceDate"), "PaidDate": iso_date("PaidDate")})
    out = _patient_lookup(out, history, comparison_form("unified_patient_id"), versions)
    for c in ("ServiceDate", "PaidDate"):
        d = dates.select(F.col("date").alias(f"__ml_{c}"), F.col("date_sk").alias(f"{c}_sk"))
        out = out.join(F.broadcast(d), out[c] == d[f"__ml_{c}"], "left").drop(f"__ml_{c}")
    out = dense_keys(out, ["source", "ClaimID", "file_name", "line_no"], "claim_sk")
    return out.select(*FACT_CLAIM_COLUMNS)

"""Patient jobs: extract one snapshot, conform, clean and derive."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..constants import PATIENT_KEY, TRACKED_COLUMNS
from ..operators import cleanse, derive
from ..operators.patients import transform_patients
from ..runtime import log_counts_by
from ..sources import landing

log = logging.getLogger("medledger")


def _batch(spark, data_dir, batch):
    return batch if batch is not None else landing.snapshot_dates(spark, data_dir)[-1]


def _snapshot(spark, data_dir, batch):
    return landing.extract_patients(spark, data_dir, _batch(spark, data_dir, batch))


def patient_extract(spark: SparkSession, data_dir: str, batch: dt.date | None = None,
                    log_counts: bool = True) -> DataFrame:
    """One snapshot (``extracted_on`` = ``batch``, the latest by default) of both hospitals,
    hospital B's names mapped, tagged with ``source`` and ``unified_patient_id``."""
    df = _snapshot(spark, data_dir, batch)
    if log_counts:
        log_counts_by(df.select("source"), "patient_extract")
    return df


def standardize_patient_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of both patient tables in one column layout with ``source``."""
    return landing.raw_patients(spark, data_dir)


def patient_transform(spark: SparkSession, data_dir: str, batch: dt.date | None = None,
                      as_of: dt.date | None = None, log_removed: bool = True) -> DataFrame:
    """One cleaned row per ``unified_patient_id`` of a snapshot; ages as of ``as_of``
    (the snapshot date by default). ``log_removed`` logs how many duplicate rows were
    dropped (two counting jobs)."""
    batch = _batch(spark, data_dir, batch)
    raw = landing.extract_patients(spark, data_dir, batch)
    out = transform_patients(raw, as_of or batch)
    if log_removed:
        log.info("patient_transform removed %d duplicate rows", raw.count() - out.count())
    return out


def remove_duplicates(spark: SparkSession, data_dir: str, batch: dt.date | None = None,
                      subset: list[str] | None = None) -> DataFrame:
    """Distinct rows of a unified snapshot (or one row per ``subset`` value)."""
    return cleanse.remove_duplicates(_snapshot(spark, data_dir, batch), subset, report=True)


def standardize_names(spark: SparkSession, data_dir: str, batch: dt.date | None = None) -> DataFrame:
    """Title-cased first, last and middle names."""
    return cleanse.standardize_names(_snapshot(spark, data_dir, batch))


def clean_phone_numbers(spark: SparkSession, data_dir: str, batch: dt.date | None = None) -> DataFrame:
    """Phone numbers as ``+1-AAA-BBB-CCCC`` or null."""
    return cleanse.clean_phone_numbers(_snapshot(spark, data_dir, batch))


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hospital A patient row with its e-mail and whether its form is valid."""
    df = landing.read_landing(spark, data_dir, "patients_a").select("extracted_on", "PatientID", "Email")
    return cleanse.validate_emails(df)


def flag_quality_issues(spark: SparkSession, data_dir: str, batch: dt.date | None = None) -> DataFrame:
    """A snapshot's rows with ``DataQualityFlag`` = 1 when any column is null."""
    return cleanse.flag_quality_issues(_snapshot(spark, data_dir, batch))


def calculate_age(spark: SparkSession, data_dir: str, batch: dt.date | None = None,
                  as_of: dt.date | None = None) -> DataFrame:
    """Each snapshot row's age in whole 365-day periods as of ``as_of`` (the snapshot date by default)."""
    batch = _batch(spark, data_dir, batch)
    df = derive.calculate_age(_snapshot(spark, data_dir, batch), as_of or batch)
    return df.select(PATIENT_KEY, "DOB", "Age")


def normalize_columns(spark: SparkSession, data_dir: str, batch: dt.date | None = None) -> DataFrame:
    """Comparison form of the key and the tracked attributes of a cleaned snapshot."""
    cols = [PATIENT_KEY] + TRACKED_COLUMNS
    df = patient_transform(spark, data_dir, batch, log_removed=False).select(*cols)
    return cleanse.normalize_columns(df, cols).withColumn("DOB", F.col("DOB").cast("string"))

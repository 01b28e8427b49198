"""Landing tables: one Parquet table per source extract, read with a declared schema.

Each hospital database lands as its own tables (``patients_a``,
``patients_b``, ``transactions_a``, ...). Reading through
:func:`read_landing` pins the declared schema, so column pruning and filters
reach the Parquet scan and a drifted file fails at read time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import schemas
from ..constants import HOSPITAL_A, HOSPITAL_B, HOSPITAL_B_PATIENT_RENAMES, PATIENT_COLUMNS, TRANSACTION_COLUMNS
from ..functions import comparison_form, unified_id


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(schemas.LANDING[name]).parquet(table_path(data_dir, name))


def snapshot_dates(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """Distinct ``extracted_on`` dates of both patient tables, ascending.

    One small aggregate: the result has one value per snapshot.
    """
    a = read_landing(spark, data_dir, "patients_a").select("extracted_on")
    b = read_landing(spark, data_dir, "patients_b").select("extracted_on")
    rows = a.union(b).where(F.col("extracted_on").isNotNull()).distinct().orderBy("extracted_on").collect()
    return [r[0] for r in rows]


def standardize_patient_schema(df: DataFrame, source: str, renames: dict | None = None) -> DataFrame:
    """Conform one hospital's patient rows to the canonical layout plus ``source``.

    Hospital B's column names are mapped; a canonical column the source lacks
    becomes a typed null; anything else is dropped.
    """
    renames = HOSPITAL_B_PATIENT_RENAMES if renames is None and source == HOSPITAL_B else (renames or {})
    present = {c: c for c in df.columns}
    for old, new in renames.items():
        if old in present:
            present[old] = new
    by_new = {new: old for old, new in present.items()}
    types = {f.name: f.dataType for f in schemas.PATIENT.fields}
    cols = []
    for c in PATIENT_COLUMNS:
        if c in by_new:
            cols.append(F.col(by_new[c]).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols, F.lit(source).alias("source"))


def unify(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name over any number of frames."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def raw_patients(spark: SparkSession, data_dir: str, batch: dt.date | None = None) -> DataFrame:
    """Both hospitals' patient rows in the canonical layout with ``source`` (all snapshots,
    or only ``batch``). The snapshot filter is pushed into both scans."""
    a = read_landing(spark, data_dir, "patients_a")
    b = read_landing(spark, data_dir, "patients_b")
    if batch is not None:
        a = a.where(F.col("extracted_on") == F.lit(batch))
        b = b.where(F.col("extracted_on") == F.lit(batch))
    return unify(standardize_patient_schema(a, HOSPITAL_A), standardize_patient_schema(b, HOSPITAL_B))


def extract_patients(spark: SparkSession, data_dir: str, batch: dt.date | None = None) -> DataFrame:
    """One patient snapshot of both hospitals, unified, with ``source`` and ``unified_patient_id``.

    ``batch`` is an ``extracted_on`` date; the latest snapshot by default.
    Values are copied unchanged and repeated rows stay.
    """
    if batch is None:
        batch = snapshot_dates(spark, data_dir)[-1]
    df = raw_patients(spark, data_dir, batch)
    return df.withColumn("unified_patient_id", unified_id("source", "PatientID"))


def latest_patients(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> DataFrame:
    """Every patient of both hospitals as in the last snapshot that has them, also those who left since.

    Snapshots after ``until`` are passed over. Columns and repeated rows are those of :func:`extract_patients`.
    """
    frames = []
    for name, source, renames in (("patients_a", HOSPITAL_A, {}), ("patients_b", HOSPITAL_B, HOSPITAL_B_PATIENT_RENAMES)):
        t = read_landing(spark, data_dir, name).where(F.col("extracted_on").isNotNull())
        if until is not None:
            t = t.where(F.col("extracted_on") <= F.lit(until))
        key = next((old for old, new in renames.items() if new == "PatientID"), "PatientID")
        last = F.max("extracted_on").over(Window.partitionBy(comparison_form(key)))
        t = t.withColumn("__ml_last", last).where("extracted_on = __ml_last")
        frames.append(standardize_patient_schema(t, source))
    return unify(*frames).withColumn("unified_patient_id", unified_id("source", "PatientID"))


def raw_transactions(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Every row of both transaction extracts (all versions), tagged with ``source``.

    ``where`` is an optional filter applied to each scan, so it is pushed down.
    """
    frames = []
    for name, source in (("transactions_a", HOSPITAL_A), ("transactions_b", HOSPITAL_B)):
        t = read_landing(spark, data_dir, name)
        if where is not None:
            t = t.where(where)
        frames.append(t.select(*TRANSACTION_COLUMNS, F.lit(source).alias("source")))
    return frames[0].unionByName(frames[1])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any landing table by name (cpt_codes, providers, departments, claim_lines, ...)."""
    return read_landing(spark, data_dir, name)

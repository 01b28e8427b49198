"""Patient history jobs (type 2 slowly changing dimension)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..constants import PATIENT_KEY, TRACKED_COLUMNS
from ..functions import comparison_form
from ..operators.patients import one_row_per_normalized_key, transform_patients
from ..operators.scd2 import initial_history, merge_history, prepare_history
from ..runtime import path_signature, workspace
from ..sinks.history import PatientHistory
from ..sinks.store import write_and_publish
from ..sources import landing
from ..sources.stored import read_existing_dimension as read_stored

_memo: dict = {}


def cleaned_snapshot(spark: SparkSession, data_dir: str, batch: dt.date) -> DataFrame:
    """patient_transform of one snapshot with ``as_of`` = its extract date."""
    return transform_patients(landing.extract_patients(spark, data_dir, batch), batch)


def replay(spark: SparkSession, data_dir: str, store_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Apply snapshots (all by default) in date order to the history stored at ``store_dir``.

    Every merge reads the previous result back from storage, so lineage
    stays short and a lost executor recomputes one step, not the chain.
    """
    dates = landing.snapshot_dates(spark, data_dir) if dates is None else dates
    return PatientHistory(spark, store_dir).apply(dates, lambda d: cleaned_snapshot(spark, data_dir, d))


def _fingerprint(spark, data_dir):
    parts = [spark.sparkContext.applicationId, data_dir]
    for t in ("patients_a", "patients_b"):
        parts.append(path_signature(spark, landing.table_path(data_dir, t)))
    return tuple(parts)


def full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after every snapshot, built once per session and data folder and stored
    under the checkpoint folder; later jobs of the session read the stored table."""
    key = _fingerprint(spark, data_dir)
    path = _memo.get(key)
    if path is None:
        store = workspace(spark, "patient-history")
        replay(spark, data_dir, store)
        _memo[key] = path = store
    return PatientHistory(spark, path).read()


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """History started from the earliest snapshot, with no stored history."""
    first = landing.snapshot_dates(spark, data_dir)[0]
    return initial_history(cleaned_snapshot(spark, data_dir, first), first)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second snapshot merged into the history started from the first."""
    dates = landing.snapshot_dates(spark, data_dir)
    store = workspace(spark, "scd2-merge")
    hist = replay(spark, data_dir, store, dates[:1])
    if len(dates) < 2:
        return hist
    return merge_history(hist, cleaned_snapshot(spark, data_dir, dates[1]), dates[1])


def scd2_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history after applying every snapshot in date order (written after each
    snapshot; a session reuses the stored result for the same input)."""
    return full_history(spark, data_dir)


def scd2_rerun_last_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot applied a second time: the history must not change."""
    dates = landing.snapshot_dates(spark, data_dir)
    hist = full_history(spark, data_dir)
    return merge_history(hist, cleaned_snapshot(spark, data_dir, dates[-1]), dates[-1])


def read_existing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history read back through the reader that tolerates a missing location."""
    store = workspace(spark, "stored-history")
    write_and_publish(full_history(spark, data_dir), store)
    return read_stored(spark, store)


def scd2_prepare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored history missing some history columns and holding others as text, given
    typed default history columns."""
    stored = scd2_initial_load(spark, data_dir)
    damaged = (stored.drop("expiry_date", "is_current")
               .withColumn("effective_date", F.col("effective_date").cast("string"))
               .withColumn("version", F.col("version").cast("string"))
               .withColumn("patient_sk", F.col("patient_sk").cast("string")))
    store = workspace(spark, "damaged-history")
    damaged.write.parquet(store)
    out = prepare_history(spark.read.parquet(store))
    return out.select(*[f.name for f in schemas.PATIENT_HISTORY.fields])


def patient_changes_between_batches(spark: SparkSession, data_dir: str, b1: dt.date | None = None,
                                    b2: dt.date | None = None) -> DataFrame:
    """Keys that are new, removed or changed between two snapshots, with the changed
    tracked columns in a fixed order."""
    dates = landing.snapshot_dates(spark, data_dir)
    b1 = b1 or dates[-2]
    b2 = b2 or dates[-1]
    old = one_row_per_normalized_key(cleaned_snapshot(spark, data_dir, b1))
    new = one_row_per_normalized_key(cleaned_snapshot(spark, data_dir, b2))
    k = "__ml_k"
    o = old.select(comparison_form(PATIENT_KEY).alias(k), F.col(PATIENT_KEY).alias("__ml_old_id"),
                   F.struct(*TRACKED_COLUMNS).alias("o"))
    n = new.select(comparison_form(PATIENT_KEY).alias(k), F.col(PATIENT_KEY).alias("__ml_new_id"),
                   F.struct(*TRACKED_COLUMNS).alias("n"))
    j = o.join(n, k, "full")
    diffs = []
    for c in TRACKED_COLUMNS:
        diffs.append(F.when(_one_changed(c), F.lit(c)))
    changed_cols = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    change = (F.when(F.col("__ml_old_id").isNull(), F.lit("new"))
              .when(F.col("__ml_new_id").isNull(), F.lit("removed"))
              .when(F.size(changed_cols) > 0, F.lit("changed")))
    out = j.select(F.coalesce("__ml_new_id", "__ml_old_id").alias(PATIENT_KEY), change.alias("change"),
                   F.when(change == "changed", changed_cols).otherwise(F.array().cast("array<string>"))
                   .alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def _one_changed(c: str) -> F.Column:
    left, right = F.col("n")[c], F.col("o")[c]
    if c == "DOB":
        return ~left.cast("date").eqNullSafe(right.cast("date"))
    return ~comparison_form(left).eqNullSafe(comparison_form(right))


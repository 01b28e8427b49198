"""Applying patient snapshots to the history as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.patients import transform_patients
from ..sinks.history import PatientHistory
from .common import MAX_FILE_AGE


def run_patient_history(spark: SparkSession, snapshots: str, schema, history_dir: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Merge each arriving snapshot into the type 2 history.

    ``snapshots`` is a folder (or glob) of files in the unified patient
    layout with ``extracted_on``; a snapshot may come in any number of files, in any order.
    Each is cleaned with ``as_of`` = its date. A snapshot later than all others extends the
    history. When files of an earlier one arrive, the history goes back to the time before it, and
    all that is there of it and of the later ones is merged anew. So the result is always that of merging
    the whole snapshots in date order, and applying a batch again changes nothing.
    """
    history = PatientHistory(spark, history_dir)

    def snapshot(date: dt.date) -> DataFrame:
        rows = spark.read.schema(schema).parquet(snapshots).where(F.col("extracted_on") == F.lit(date))
        return transform_patients(rows.drop("extracted_on"), date)

    def apply(batch: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in batch.select("extracted_on").where("extracted_on IS NOT NULL").distinct().collect()]
        history.apply(dates, snapshot, keep_keys=False)

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("maxFileAge", MAX_FILE_AGE).parquet(snapshots))
    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return history.read()

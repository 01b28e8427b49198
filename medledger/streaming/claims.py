"""Loading claim files as they land in the drop folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources import claims as C
from .common import MAX_FILE_AGE

log = logging.getLogger("medledger")


def _files(batch: DataFrame) -> DataFrame:
    """One row per file that has a line: name, lines, header fields and load status."""
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    files = batch.where(F.length("value") > 0).select(F.col("_metadata.file_name").alias("file_name"), lines.alias("lines"))
    return files.withColumn("header", C.csv_fields(C.clean_line(F.col("lines")[0]))).withColumn("status", C.file_status())


def run_claims_folder(spark: SparkSession, folder: str, out_dir: str, files_dir: str, checkpoint: str,
                      max_files_per_trigger: int = 16) -> DataFrame:
    """Load claim files of ``folder`` as they land, each file once and whole.

    Files are picked up oldest first; each micro-batch reads whole files
    and applies the batch loader's rules (skipped and ignored files are
    logged). A file arrives as one row, so its header goes with its lines and
    nothing is joined or shuffled. Loaded lines go to ``out_dir/batch=<id>`` and every processed
    file, with its status and line count, to ``files_dir/batch=<id>``;
    rewriting a batch's folder makes a replayed batch harmless. The stream
    checkpoint records the files already read, so a restart continues with
    new files only. Returns the loaded claim lines.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        files = _files(batch)
        loaded = F.col("status") == "loaded"
        data_lines = F.when(loaded, F.size("lines") - 1).otherwise(0).cast("long").alias("data_lines")
        files.select("file_name", "status", data_lines, F.lit(batch_id).alias("batch_id")).write.mode(
            "overwrite").parquet(f"{files_dir}/batch={batch_id}")
        for r in spark.read.parquet(f"{files_dir}/batch={batch_id}").where(~loaded).collect():
            log.warning("claims file %s %s", r["file_name"], r["status"])
        lines = files.where(loaded).select("file_name", "header", F.posexplode("lines").alias("pos", "line"))
        lines = lines.where("pos > 0").withColumn("line_no", F.col("pos") + 1)
        C.claim_fields(lines).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    stream = (spark.readStream.format("text").option("wholetext", True)
              .option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE)
              .load(folder))
    q = (stream.select("value", "_metadata").writeStream.foreachBatch(load)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_dir).drop("batch")

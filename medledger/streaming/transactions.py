"""Streaming transaction jobs: current-version state, daily totals, exact-repeat removal."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..constants import TRANSACTION_COLUMNS
from ..operators.upsert import merge_current
from .common import MAX_FILE_AGE, VersionedTable, file_glob

log = logging.getLogger("medledger")


def transaction_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """One stream of extract rows from several sources: ``{source name: folder or file}``,
    each row tagged with its ``source``."""
    out = None
    for source, path in sources.items():
        reader = spark.readStream.schema(schemas.TRANSACTIONS).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        s = reader.parquet(file_glob(path) if path.endswith(".parquet") else path)
        s = s.select(*TRANSACTION_COLUMNS, F.lit(source).alias("source"))
        out = s if out is None else out.unionByName(s)
    return out


DAY = ["source", "ServiceDate"]
_DEC = "decimal(38,10)"


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Signed per-day contributions of current versions: lines, exact sums and the number
    of non-null amounts (a sum over only nulls stays null)."""
    s = F.lit(sign)
    return rows.where(F.col("ServiceDate").isNotNull()).select(
        *DAY, s.alias("lines"),
        (F.coalesce(F.col("Amount").try_cast(_DEC), F.lit(0).cast(_DEC)) * s).alias("billed_sum"),
        (F.col("Amount").isNotNull().cast("long") * s).alias("billed_n"),
        (F.coalesce(F.col("PaidAmount").try_cast(_DEC), F.lit(0).cast(_DEC)) * s).alias("paid_sum"),
        (F.col("PaidAmount").isNotNull().cast("long") * s).alias("paid_n"))


def apply_to_totals(totals: DataFrame | None, replaced: DataFrame | None, current: DataFrame) -> DataFrame:
    """Running per-day totals updated by the keys a batch touched: their new current versions
    are added and the versions they replaced are taken out. Days left with no line vanish."""
    delta = _contributions(current, 1)
    if replaced is not None:
        delta = delta.unionByName(_contributions(replaced, -1))
    cols = ["lines", "billed_sum", "billed_n", "paid_sum", "paid_n"]
    delta = delta.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in cols])
    if totals is not None:
        both = totals.select(*DAY, *cols).unionByName(delta)
        delta = both.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in cols])
    return delta.where(F.col("lines") > 0).select(
        *DAY, F.col("lines").cast("long").alias("lines"),
        F.col("billed_sum").cast(_DEC).alias("billed_sum"), F.col("billed_n").cast("long").alias("billed_n"),
        F.col("paid_sum").cast(_DEC).alias("paid_sum"), F.col("paid_n").cast("long").alias("paid_n"))


def daily_totals(totals: DataFrame) -> DataFrame:
    """Per hospital and service day: lines, billed and paid money (null when every amount
    of the day is null)."""
    return totals.select(
        *DAY, "lines",
        F.when(F.col("billed_n") > 0, F.col("billed_sum").cast("double")).alias("billed"),
        F.when(F.col("paid_n") > 0, F.col("paid_sum").cast("double")).alias("paid"))


def run_transaction_state(spark: SparkSession, sources: dict[str, str], table_dir: str, checkpoint: str,
                          totals_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current version of every transaction while extract files arrive.

    Each micro-batch is upserted into the stored current-transactions table
    (a new version, published after it is complete). Merging rows a second
    time changes nothing, so a batch that is replayed after a stop is simply merged again. With
    ``totals_dir`` the per-day totals are updated after every batch from the
    keys it touched only: their new versions are added, the versions they
    replaced removed. Totals are tagged with the table version they belong to. If that is not
    the one before this batch (totals are new, were left out for a time, or a stop came between the
    two writes), they are summed from the whole table instead. Runs
    until the input present now is consumed; a later call with the same
    ``checkpoint`` resumes with the files that arrived since. Returns the
    stored current table.
    """
    table = VersionedTable(spark, table_dir)
    totals = VersionedTable(spark, totals_dir) if totals_dir else None

    def upsert(batch: DataFrame, batch_id: int) -> None:
        before = table.version()
        version = table.publish(merge_current(table.read(), batch), f"b{batch_id:012d}")
        if totals is not None:
            now = table.read(version)
            if before and totals.tag() == before:
                keys = batch.select("source", "TransactionID").distinct()
                replaced, added = (t.join(keys, ["source", "TransactionID"], "left_semi") for t in (table.read(before), now))
                totals.publish(apply_to_totals(totals.read(), replaced, added), version)
            else:
                totals.publish(apply_to_totals(None, None, now), version)
        log.info("batch %d upserted as %s", batch_id, version)

    q = (transaction_stream(spark, sources, max_files_per_trigger).writeStream
         .foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read()


def row_digest(cols: list[str]):
    """SHA-256 of a row's whole content; null fields are left out of the JSON and so
    differ from empty strings."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def run_dedup(spark: SparkSession, sources: dict[str, str], out_dir: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each extract row on the first time its whole content is seen.

    Seen rows are remembered by a 256-bit digest in the stream's state store
    (kept in ``checkpoint``), without a watermark, so a repeat is dropped
    however late it arrives. Output is appended to ``out_dir`` with
    exactly-once file-sink semantics.
    """
    cols = TRANSACTION_COLUMNS + ["source"]
    s = transaction_stream(spark, sources, max_files_per_trigger).withColumn("__ml_digest", row_digest(cols))
    q = (s.dropDuplicates(["__ml_digest"]).drop("__ml_digest").writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(out_dir))
    q.awaitTermination()
    return spark.read.schema(s.drop("__ml_digest").schema).parquet(out_dir)

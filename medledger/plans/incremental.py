"""Incremental transaction jobs: cutoff-based upserts and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..runtime import read_text, workspace, write_text
from ..sinks.store import current_version
from ..sinks.transactions import CurrentTransactions
from ..sources import landing
from ..streaming import transactions as stream_tx

log = logging.getLogger("medledger")

CUTOFF_MARKER = "_CUTOFF"


def _sources(data_dir):
    return {"hospital_a": landing.table_path(data_dir, "transactions_a"),
            "hospital_b": landing.table_path(data_dir, "transactions_b")}


def upsert_run(spark: SparkSession, data_dir: str, table_dir: str, cutoff: dt.date) -> DataFrame:
    """One incremental run: merge the extract rows modified after the stored cutoff and at
    or before ``cutoff`` into the stored current-transactions table.

    The filter on ``ModifiedDate`` is pushed into both scans. The rows read join
    the table, without writing the rest of it again, only after their write
    succeeded; then the cutoff reached is stored. A run stopped before
    publishing leaves the previous table in place, and repeating a run
    re-merges rows already present, which changes nothing.
    """
    marker = f"{table_dir.rstrip('/')}/{CUTOFF_MARKER}"
    done = read_text(spark, marker)
    prev = dt.date.fromisoformat(done.strip()) if done else None
    cond = F.col("ModifiedDate") <= F.lit(cutoff)
    if prev is not None:
        cond = cond & (F.col("ModifiedDate") > F.lit(prev))
    rows = landing.raw_transactions(spark, data_dir, cond)
    table = CurrentTransactions(spark, table_dir)
    table.upsert(rows, cutoff.isoformat())
    write_text(spark, marker, max(cutoff, prev or cutoff).isoformat())
    log.info("upsert through %s published in %s", cutoff, table_dir)
    return table.read()


def half_year_cutoffs(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """June 30 and December 31 of every year the extracts were modified in."""
    lo, hi = landing.raw_transactions(spark, data_dir).agg(F.min("ModifiedDate"), F.max("ModifiedDate")).first()
    out = []
    for y in range(lo.year, hi.year + 1):
        out += [dt.date(y, 6, 30), dt.date(y, 12, 31)]
    return [c for i, c in enumerate(out) if i == 0 or out[i - 1] < hi]


def transaction_upsert_merge(spark: SparkSession, data_dir: str, cutoffs: list[dt.date] | None = None,
                             table_dir: str | None = None) -> DataFrame:
    """The stored current-transactions table after incremental runs at ``cutoffs``
    (half-year ends by default); equals the current versions of the whole extract.
    After the last run the table is stored merged."""
    table_dir = table_dir or workspace(spark, "current-transactions")
    for c in cutoffs or half_year_cutoffs(spark, data_dir):
        upsert_run(spark, data_dir, table_dir, c)
    table = CurrentTransactions(spark, table_dir)
    table.compact()
    return table.read()


def stream_transaction_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every transaction, maintained from the extract files as a stream."""
    ws = workspace(spark, "stream-transaction-state")
    return stream_tx.run_transaction_state(spark, _sources(data_dir), f"{ws}/current", f"{ws}/checkpoint")


def stream_daily_billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hospital daily billed and paid totals kept up to date by the transaction stream."""
    ws = workspace(spark, "stream-daily-totals")
    stream_tx.run_transaction_state(spark, _sources(data_dir), f"{ws}/current", f"{ws}/checkpoint",
                                    totals_dir=f"{ws}/totals")
    return stream_tx.daily_totals(spark.read.parquet(current_version(spark, f"{ws}/totals")))


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction stream with exactly repeated rows removed."""
    ws = workspace(spark, "stream-dedup")
    return stream_tx.run_dedup(spark, _sources(data_dir), f"{ws}/out", f"{ws}/checkpoint")

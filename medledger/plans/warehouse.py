"""Star-schema jobs: dimensions, facts, integrity checks and the warehouse runs."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions import comparison_form
from ..operators import cleanse
from ..operators import dimensions as dims
from ..operators import facts
from ..operators.joins import lookup_join
from ..operators.keys import dense_keys
from ..operators.patients import transform_patients
from ..operators.quality import referential_integrity as ri_report
from ..runtime import materialize, path_exists, read_text, stage_scope, workspace, write_text
from ..sinks.history import PatientHistory
from ..sinks.tables import load_table
from ..sources import claims as claim_files
from ..sources import landing
from ..sources.deliveries import Deliveries, LandedTables
from .history import full_history, replay
from .patients import patient_transform
from .transactions import current_in_range, transaction_extract, transaction_transform, transform_transactions

log = logging.getLogger("medledger")


def procedure_lookup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The procedure-code lookup with warehouse column names and stripped codes."""
    return dims.procedure_lookup(landing.read_table(spark, data_dir, "cpt_codes"))


def standardize_procedure_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup codes upper-cased and stripped, descriptions title-cased and stripped."""
    return cleanse.standardize_procedure_codes(procedure_lookup_ingest(spark, data_dir))


def dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider dimension from the providers seen in current transactions."""
    return dims.dim_providers(transaction_extract(spark, data_dir))


def dim_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure dimension from codes seen in current transactions, described from the lookup."""
    return dims.dim_procedures(transaction_transform(spark, data_dir), procedure_lookup_ingest(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension from every observed visit, service and paid date."""
    return dims.dim_date(transaction_extract(spark, data_dir))


def dim_patients_snapshot(spark: SparkSession, data_dir: str, batch: dt.date | None = None) -> DataFrame:
    """Patient dimension of one cleaned snapshot, without history."""
    return dims.dim_patients_snapshot(patient_transform(spark, data_dir, batch, log_removed=False))


def assign_surrogate_keys(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Dense keys ``start+1 ..`` over current transactions in (source, TransactionID) order,
    computed over range partitions rather than in one task."""
    tx = transaction_extract(spark, data_dir).select("source", "TransactionID")
    return dense_keys(tx, ["source", "TransactionID"], "sk", start=start)


def _star(spark, data_dir, history=None):
    # Three dimensions and a fact derive from the same transformed
    # transactions: store them once instead of recomputing the version window.
    tx = materialize(transaction_transform(spark, data_dir), "transactions")
    history = full_history(spark, data_dir) if history is None else history
    providers = dims.dim_providers(tx)
    procedures = dims.dim_procedures(tx, procedure_lookup_ingest(spark, data_dir))
    dates = dims.dim_date(tx)
    return tx, history, providers, procedures, dates


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fact with patient, provider, procedure and service-date keys."""
    tx, history, providers, procedures, dates = _star(spark, data_dir)
    return facts.fact_transactions(tx, history, providers, procedures, dates)


def claims_ingest(spark, data_dir):
    return claim_files.ingest(landing.read_table(spark, data_dir, "claim_lines"))


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim fact with patient and date keys and a dense claim key."""
    history = full_history(spark, data_dir)
    dates = dims.dim_date(transaction_extract(spark, data_dir))
    return facts.fact_claims(claims_ingest(spark, data_dir), history, dates)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions whose patient key matches no current history row."""
    tx = transaction_extract(spark, data_dir)
    keys = facts.current_patient_keys(full_history(spark, data_dir))
    t = tx.select("source", "TransactionID", "unified_patient_id", comparison_form("unified_patient_id").alias("__ml_fk"))
    found = lookup_join(t, keys, "__ml_fk", "__ml_pk")
    return found.where("patient_sk IS NULL").select("source", "TransactionID", "unified_patient_id")


def integrity_checks(fact_tx, fact_cl, history, providers, procedures, dates):
    return [
        ("fact_transactions", fact_tx, "patient_sk", "dim_patients", history, "patient_sk"),
        ("fact_transactions", fact_tx, "provider_sk", "dim_providers", providers, "provider_sk"),
        ("fact_transactions", fact_tx, "procedure_sk", "dim_procedures", procedures, "procedure_sk"),
        ("fact_transactions", fact_tx, "service_date_sk", "dim_date", dates, "date_sk"),
        ("fact_claims", fact_cl, "patient_sk", "dim_patients", history, "patient_sk"),
        ("fact_claims", fact_cl, "ServiceDate_sk", "dim_date", dates, "date_sk"),
        ("fact_claims", fact_cl, "PaidDate_sk", "dim_date", dates, "date_sk"),
    ]


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key of both facts: fact rows with a null key or one missing from its dimension."""
    tx, history, providers, procedures, dates = _star(spark, data_dir)
    # Each fact is checked against several dimensions: store it once.
    providers, procedures, dates = (materialize(d, "dimension") for d in (providers, procedures, dates))
    ft = materialize(facts.fact_transactions(tx, history, providers, procedures, dates), "fact-transactions")
    fc = materialize(facts.fact_claims(claims_ingest(spark, data_dir), history, dates), "fact-claims")
    return ri_report(integrity_checks(ft, fc, history, providers, procedures, dates))


def load_partitioned_table(spark: SparkSession, data_dir: str, path: str | None = None,
                           mode: str = "overwrite") -> DataFrame:
    """Write the transaction fact partitioned by service day (null day included), sorted by
    claim within partitions, and read it back. Writing twice in ``overwrite`` mode leaves
    the same content as writing once."""
    path = path or workspace(spark, "fact-transactions")
    fact = fact_transactions(spark, data_dir)
    load_table(fact, path, partition_col="ServiceDate", cluster_cols=["ClaimID"], mode=mode)
    return read_back(spark, path, fact)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the column order and types of the frame that was written
    (partition columns come back last and, for dates, would otherwise be re-inferred)."""
    back = spark.read.parquet(path)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in like.dtypes])


# ---------------------------------------------------------------------------
# Warehouse runs

TABLE_LAYOUT = {
    # table: (partition column, cluster columns)
    "dim_patients": ("effective_date", ["unified_patient_id"]),
    "dim_providers": (None, ["provider_sk"]),
    "dim_procedures": (None, ["procedure_sk"]),
    "dim_date": ("date", []),
    "fact_transactions": ("ServiceDate", ["ClaimID"]),
    "fact_claims": ("ServiceDate", ["ClaimID"]),
}

MANIFEST = "_PUBLISHED"


class WarehouseRun:
    """One build of the six warehouse tables under ``root``, from a data folder or any other ``Deliveries``.

    Tables are written to ``root/_runs/<run_id>/<table>``; a table whose
    folder holds Spark's ``_SUCCESS`` marker is complete and is not rebuilt
    when the same run is resumed. When all six are complete, the manifest
    ``root/_PUBLISHED`` is replaced in one rename to name the run: readers
    resolve tables through it and see the previous or the new complete
    warehouse, never a mix or a partial table.

    The run also stores what its sources had delivered. Resuming it after more has come
    fails: the tables already written would not fit the others. Start a new run then.
    """

    def __init__(self, spark: SparkSession, sources: str | Deliveries, root: str, run_id: str | None = None,
                 history_dir: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.sources = LandedTables(spark, sources) if isinstance(sources, str) else sources
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.history_dir = history_dir or f"{self.root}/patient_history"
        self.resumed: list[str] = []
        self.without_patient: dict[str, int] = {}

    def table_path(self, table: str) -> str:
        return f"{self.root}/_runs/{self.run_id}/{table}"

    def _done(self, table: str) -> bool:
        return path_exists(self.spark, f"{self.table_path(table)}/_SUCCESS")

    def _write(self, table: str, df: DataFrame, counted: DataFrame | None) -> DataFrame:
        path = self.table_path(table)
        if self._done(table):
            self.resumed.append(table)
            log.info("%s already written by run %s; kept", table, self.run_id)
        else:
            part, cluster = TABLE_LAYOUT[table]
            load_table(df, path, partition_col=part, cluster_cols=cluster, counted=counted)
        return read_back(self.spark, path, df)

    def _note_deliveries(self) -> None:
        path, now = self.table_path("_DELIVERED"), json.dumps(self.sources.delivered(), sort_keys=True)
        before = read_text(self.spark, path)
        if before is None:
            write_text(self.spark, path, now)
        elif before != now:
            raise ValueError(f"run {self.run_id} cannot go on: its sources have changed from {before} to {now}")

    def history(self) -> DataFrame:
        """The stored patient history, extended by every snapshot that it does not hold yet.

        All runs share this history, so it also keeps what is no longer
        landed. A snapshot that belongs between two held ones is put in its place, if the later ones can still
        be read; every published patient key stays valid.
        """
        history = PatientHistory(self.spark, self.history_dir)
        held, landed = set(history.dates()), set(self.sources.snapshot_dates())
        new = landed - held
        lost = [d for d in held - landed if new and d > min(new)]
        if lost:
            raise ValueError(f"snapshot {min(new)} came late, and those of {sorted(lost)} are no longer there to merge again")
        return history.apply(new, lambda d: transform_patients(self.sources.patients(d), d))

    def run(self, fail_after: int | None = None) -> DataFrame:
        """Build, write and publish the warehouse; returns ``table_name, row_count``.

        ``fail_after`` stops the run with an error after that many tables
        were written (used to exercise restarts). Intermediate stages are
        removed after a successful run.
        """
        with stage_scope(self.spark):
            return self._run(fail_after)

    def _run(self, fail_after: int | None) -> DataFrame:
        spark, sources = self.spark, self.sources
        self._note_deliveries()
        counts = {}

        def step(table, df, counted=None):
            written = self._write(table, df, counted)
            counts[table] = written.count()
            log.info("stage %s ready: %d rows", table, counts[table])
            if fail_after is not None and len(counts) >= fail_after and len(counts) < len(TABLE_LAYOUT):
                raise RuntimeError(f"run {self.run_id} stopped after {table}")
            return written

        # What is stored already, or adds keys to stored rows, is not stored again for the load.
        history = self.history()
        history = step("dim_patients", history, history)
        tx = materialize(transform_transactions(current_in_range(sources.transactions())), "transactions")
        providers = step("dim_providers", dims.dim_providers(tx))
        procedures = step("dim_procedures", dims.dim_procedures(tx, sources.procedure_codes()))
        # The facts look dates up in one small file rather than in a folder per day.
        days = materialize(dims.dim_date(tx), "dates")
        dates = step("dim_date", days, days)
        ft = step("fact_transactions", facts.fact_transactions(tx, history, providers, procedures, days), tx)
        claims = claim_files.ingest(sources.claim_lines(), required=False)
        fc = facts.fact_claims(claims, history, days)
        fc = step("fact_claims", fc, fc)
        report = ri_report(integrity_checks(ft, fc, history, providers, procedures, dates))
        for r in report.collect():
            log.info("integrity %s.%s -> %s: %s missing", r["fact_table"], r["fact_key"], r["dim_table"],
                     r["missing"])
            if r["fact_key"] == "patient_sk":
                self.without_patient[r["fact_table"]] = r["missing"]
        write_text(spark, f"{self.root}/{MANIFEST}", self.run_id)
        log.info("warehouse run %s published: %s", self.run_id, counts)
        return spark.createDataFrame([(t, int(n)) for t, n in counts.items()],
                                     "table_name string, row_count bigint")


def published_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the published warehouse under ``root``."""
    run_id = read_text(spark, f"{root.rstrip('/')}/{MANIFEST}")
    if not run_id:
        raise FileNotFoundError(f"no warehouse published under {root}")
    df = spark.read.parquet(f"{root.rstrip('/')}/_runs/{run_id.strip()}/{table}")
    if table == "dim_patients":
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PATIENT_HISTORY.fields])
    return df


def warehouse_full_run(spark: SparkSession, data_dir: str, root: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Build the whole warehouse, write its six tables and return their row counts.

    Giving the ``run_id`` of a stopped run resumes it.
    """
    return WarehouseRun(spark, data_dir, root or workspace(spark, "warehouse"), run_id).run()


def warehouse_next_batch_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Extend a stored history (built from every snapshot but the latest) with the latest
    snapshot, publish it, rebuild the facts against it; returns the new dim_patients."""
    root = root or workspace(spark, "warehouse")
    dates = landing.snapshot_dates(spark, data_dir)
    history = PatientHistory(spark, f"{root}/patient_history")
    if not history.dates() and len(dates) > 1:
        replay(spark, data_dir, history.folder, dates[:-1])
    WarehouseRun(spark, data_dir, root).run()
    return published_table(spark, root, "dim_patients")


def warehouse_late_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take in a patient snapshot that came after a later one was merged; returns the corrected dim_patients.

    The warehouse first holds all snapshots but the last but one, unless ``root`` already has a history. History and
    facts then become what they had been with every snapshot in time, while each published patient key
    goes on to name the same patient at the same time.
    """
    root = root or workspace(spark, "warehouse")
    dates = landing.snapshot_dates(spark, data_dir)
    history = PatientHistory(spark, f"{root}/patient_history")
    if not history.dates() and len(dates) > 1:
        replay(spark, data_dir, history.folder, dates[:-2] + dates[-1:])
    WarehouseRun(spark, data_dir, root).run()
    return published_table(spark, root, "dim_patients")


def warehouse_scheduled_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Three warehouse runs while data lands, each going on from the history of the one before.

    The first run sees what had come by the day of the first patient snapshot, the second by the day of the last but
    one, the third everything. Returns the rows of every table after every run, and how many rows of the
    facts have no patient. Runs that were stopped go on when the job is started again with the same ``root``.
    """
    root = root or workspace(spark, "warehouse")
    dates = landing.snapshot_dates(spark, data_dir)
    out = []
    for number, until in enumerate([dates[0], dates[-2] if len(dates) > 2 else dates[0], None], 1):
        run = WarehouseRun(spark, LandedTables(spark, data_dir, until), root, f"scheduled-{number}")
        out += [(number, r["table_name"], r["row_count"], run.without_patient.get(r["table_name"], 0))
                for r in run.run().collect()]
    return spark.createDataFrame(out, "run_no int, table_name string, row_count bigint, without_patient bigint")


def warehouse_restart_after_failure(spark: SparkSession, data_dir: str, root: str | None = None,
                                    fail_after: int = 3) -> DataFrame:
    """A run stopped after ``fail_after`` tables, then resumed under the same run id.

    Returns ``table_name, row_count, resumed`` for the published warehouse;
    ``resumed`` marks tables kept from the stopped attempt.
    """
    root = root or workspace(spark, "warehouse")
    run_id = uuid.uuid4().hex[:12]
    try:
        WarehouseRun(spark, data_dir, root, run_id).run(fail_after=fail_after)
    except RuntimeError as e:
        log.warning("%s; resuming", e)
    if read_text(spark, f"{root}/{MANIFEST}") is not None:
        raise RuntimeError("a stopped run must not publish")
    run = WarehouseRun(spark, data_dir, root, run_id)
    counts = run.run()
    return counts.withColumn("resumed", F.col("table_name").isin(run.resumed))

"""What a warehouse run reads: patient snapshots, transactions, claim lines and procedure codes.

A run takes any object with these methods, so it does not matter whether the
data has landed as tables or still lies in the hospitals' databases.
"""

from __future__ import annotations

import datetime as dt
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.dimensions import procedure_lookup
from ..runtime import log_counts_by, path_signature
from . import jdbc, landing
from .claims import lines_from_folder
from .lookups import read_procedure_csv


class Deliveries(Protocol):
    def snapshot_dates(self) -> list[dt.date]:
        """The days of the patient snapshots that can be read."""

    def patients(self, date: dt.date) -> DataFrame:
        """One snapshot of all hospitals, unified, as it came."""

    def transactions(self) -> DataFrame:
        """Every version of every billing line, with ``source``."""

    def claim_lines(self) -> DataFrame:
        """The text lines of the claims drop folder."""

    def procedure_codes(self) -> DataFrame:
        """``ProcedureCode`` and ``ProcedureDescription``."""

    def delivered(self) -> dict:
        """What there is to read now, per source; differs as soon as anything came or changed."""


class LandedTables:
    """The landing tables of a data folder; with ``until``, only what had come by the end of that day."""

    def __init__(self, spark: SparkSession, data_dir: str, until: dt.date | None = None):
        self.spark, self.data_dir, self.until = spark, data_dir, until

    def snapshot_dates(self) -> list[dt.date]:
        dates = landing.snapshot_dates(self.spark, self.data_dir)
        return [d for d in dates if self.until is None or d <= self.until]

    def patients(self, date: dt.date) -> DataFrame:
        return landing.extract_patients(self.spark, self.data_dir, date)

    def transactions(self) -> DataFrame:
        come = None if self.until is None else F.col("ModifiedDate") <= F.lit(self.until)
        rows = landing.raw_transactions(self.spark, self.data_dir, come)
        log_counts_by(rows, "transactions")
        return rows

    def claim_lines(self) -> DataFrame:
        lines = landing.read_table(self.spark, self.data_dir, "claim_lines")
        if self.until is None:
            return lines
        files = lines.groupBy("file_name").agg(F.to_date(F.max("file_modified")).alias("day"))
        return lines.join(files.where(F.col("day") <= F.lit(self.until)), "file_name", "left_semi")

    def procedure_codes(self) -> DataFrame:
        return procedure_lookup(landing.read_table(self.spark, self.data_dir, "cpt_codes"))

    def delivered(self) -> dict:
        tables = ("patients_a", "patients_b", "transactions_a", "transactions_b", "claim_lines", "cpt_codes")
        found = {t: list(path_signature(self.spark, landing.table_path(self.data_dir, t))) for t in tables}
        return {"until": str(self.until), **found}


class HospitalSystems:
    """The hospitals' databases, the claims drop folder and the procedure-code file, read where they are.

    The databases hold patients as they are today, so their only snapshot is that of ``today``.
    """

    def __init__(self, spark: SparkSession, databases: dict[str, jdbc.JdbcSource], claims_folder: str,
                 codes_file: str, today: dt.date | None = None):
        self.spark, self.databases = spark, databases
        self.claims_folder, self.codes_file = claims_folder, codes_file
        self.today = today or dt.date.today()

    def snapshot_dates(self) -> list[dt.date]:
        return [self.today]

    def patients(self, date: dt.date) -> DataFrame:
        if date != self.today:
            raise ValueError(f"the databases hold the patients of {self.today}, not of {date}")
        return jdbc.extract_patients(self.spark, self.databases)

    def transactions(self) -> DataFrame:
        rows = jdbc.raw_transactions(self.spark, self.databases)
        log_counts_by(rows, "transactions")
        return rows

    def claim_lines(self) -> DataFrame:
        return lines_from_folder(self.spark, self.claims_folder)

    def procedure_codes(self) -> DataFrame:
        return read_procedure_csv(self.spark, self.codes_file)

    def delivered(self) -> dict:
        """File changes by their metadata; of each hospital's transactions the rows and the latest change, of its
        patients the rows alone."""
        last = jdbc.raw_transactions(self.spark, self.databases).groupBy("source").agg(
            F.count(F.lit(1)), F.max("ModifiedDate").cast("string")).orderBy("source").collect()
        people = jdbc.extract_patients(self.spark, self.databases).groupBy("source").count().orderBy("source").collect()
        return {"today": str(self.today), "transactions": [list(r) for r in last], "patients": [list(r) for r in people],
                "claims": list(path_signature(self.spark, self.claims_folder)),
                "codes": list(path_signature(self.spark, self.codes_file))}

"""The stored patient history: closed versions are written once and never again.

Every snapshot adds one folder with the versions that it closed and all
versions that are current after it. The history after a snapshot is the closed
versions of all folders up to then and the current ones of the last. A list
of the folders, replaced in one rename, says which of them count. Cutting the
list short gives the history as it was before a snapshot, which is how one that arrives
late, or in several parts, is put in its place.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..constants import PATIENT_KEY
from ..functions import comparison_form
from ..operators.keys import dense_keys, max_key
from ..operators.scd2 import merge_current
from ..runtime import path_exists, read_text, stage_scope, write_text

log = logging.getLogger("medledger")

CONTENTS = "_SNAPSHOTS"


def _date(folder: str) -> dt.date:
    return dt.date.fromisoformat(folder[2:12])


class PatientHistory:
    """The history stored under ``folder``; empty while nothing was applied."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _folders(self) -> list[str]:
        return (read_text(self.spark, f"{self.folder}/{CONTENTS}") or "").split()

    def _publish(self, folders: list[str]) -> None:
        write_text(self.spark, f"{self.folder}/{CONTENTS}", "\n".join(folders))

    def dates(self) -> list[dt.date]:
        """The snapshots that the history holds."""
        return [_date(f) for f in self._folders()]

    def _versions(self, folders: list[str], current: bool) -> DataFrame:
        """The current or the closed versions that the named folders hold."""
        paths = [f"{self.folder}/{f}/is_current={str(current).lower()}" for f in folders]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schemas.PATIENT_HISTORY)
        rows = self.spark.read.schema(schemas.PATIENT_HISTORY).parquet(*paths)
        return rows.withColumn("is_current", F.lit(current))

    def _read(self, folders: list[str]) -> DataFrame:
        return self._versions(folders[-1:], True).unionByName(self._versions(folders, False))

    def read(self) -> DataFrame:
        return self._read(self._folders())

    def apply(self, dates: Iterable[dt.date], snapshot: Callable[[dt.date], DataFrame],
              keep_keys: bool = True) -> DataFrame:
        """Take in the snapshots of ``dates``; ``snapshot`` gives the cleaned rows of a date.

        Later snapshots than those held are merged one by one, each published
        when it is complete. If one belongs before or in place of a held one, all from there on are
        merged again and published together. With ``keep_keys`` every stored ``patient_sk`` then stays valid:
        it goes to the version of the same patient that is valid on the day its old version began.
        """
        held, dates = self._folders(), sorted(dates)
        if not dates:
            return self._read(held)
        folders = [f for f in held if _date(f) < dates[0]]
        again = [f for f in held if _date(f) >= dates[0]]
        for d in sorted({*dates, *map(_date, again)}):
            folders = folders + [self._merge(folders, snapshot(d), d)]
            if not again:
                self._publish(folders)
            log.info("snapshot %s merged into the history", d)
        if again:
            if keep_keys:
                folders = self._with_stored_keys(folders, held, dates[0])
            self._publish(folders)
        return self._read(folders)

    def _write(self, rows: DataFrame, date: dt.date) -> str:
        folder = f"s-{date.isoformat()}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy("is_current").parquet(f"{self.folder}/{folder}")
        return folder

    def _merge(self, folders: list[str], batch: DataFrame, date: dt.date) -> str:
        with stage_scope(self.spark):
            rows = merge_current(self._versions(folders[-1:], True) if folders else None, batch, date,
                                 max_key(self._read(folders), "patient_sk") if folders else 0)
            return self._write(rows, date)

    def _with_stored_keys(self, folders: list[str], held: list[str], since: dt.date) -> list[str]:
        """Copies of the folders from ``since`` on whose rows keep the keys that the ``held`` folders gave them."""
        key = comparison_form(PATIENT_KEY).alias("patient")
        old, new = self._read(held), self._read(folders)
        was = old.select(key, F.col("effective_date").alias("began"), F.col("patient_sk").alias("kept"))
        now = new.select(key, PATIENT_KEY, "effective_date", "expiry_date", "patient_sk")
        kept = now.join(was, "patient").where("effective_date <= began AND began < expiry_date").select("patient_sk", "kept")
        with stage_scope(self.spark):
            rest = now.join(kept, "patient_sk", "left_anti")
            rest = dense_keys(rest, ["effective_date", PATIENT_KEY], "kept", start=max_key(old, "patient_sk"))
            keys = kept.unionByName(rest.select("patient_sk", "kept"))
            out = []
            for f in folders:
                if _date(f) >= since:
                    rows = self._versions([f], True).unionByName(self._versions([f], False))
                    rows = rows.join(keys, "patient_sk", "left")
                    f = self._write(rows.withColumn("patient_sk", F.coalesce("kept", "patient_sk")).drop("kept"), _date(f))
                out.append(f)
        return out

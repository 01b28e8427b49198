"""The stored current-transactions table: every run adds what it read, nothing is written over.

A run writes one folder with the current versions among its own rows. A list of
the folders, replaced in one rename, says which of them count, so readers never see half a run.
Reading merges the folders by the rule that chooses current versions;
:meth:`CurrentTransactions.compact` stores that result as a single folder. So a run costs as much as
its rows, however large the table has grown.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.upsert import merge_current
from ..runtime import read_text, write_text

CONTENTS = "_RUNS"


class CurrentTransactions:
    """The table stored under ``folder``; without a folder in its list, nothing was stored yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _folders(self) -> list[str]:
        return (read_text(self.spark, f"{self.folder}/{CONTENTS}") or "").split()

    def _publish(self, kept: list[str], rows: DataFrame, tag: str) -> None:
        name = f"r-{tag}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.folder}/{name}")
        write_text(self.spark, f"{self.folder}/{CONTENTS}", "\n".join([*kept, name]))

    def upsert(self, rows: DataFrame, tag: str) -> None:
        """Merge ``rows`` in by (source, TransactionID); the same rows a second time change nothing."""
        self._publish(self._folders(), merge_current(None, rows), tag)

    def read(self) -> DataFrame:
        """The current version of every stored transaction."""
        folders = self._folders()
        rows = self.spark.read.parquet(*[f"{self.folder}/{f}" for f in folders])
        return rows if len(folders) == 1 else merge_current(None, rows)

    def compact(self) -> None:
        """Store the merged table as one folder, which later readers take as it is."""
        if len(self._folders()) > 1:
            self._publish([], self.read(), "merged")

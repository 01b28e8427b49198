"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ..sinks.store import current_version, publish_path, write_version


# File streams skip files older than the newest file seen minus maxFileAge
# (7 days by default). Extracts and claim files can land months late, so the
# age limit is set far beyond any landing delay; seen files are still
# remembered by path in the stream checkpoint.
MAX_FILE_AGE = "36500d"


def file_glob(path: str) -> str:
    """A glob that matches exactly ``path``: file streams watch folders or globs, so a
    single landing file is watched through a one-file glob."""
    if path.endswith("]") or "*" in path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


class VersionedTable:
    """A stored table whose versions are tagged, with a micro-batch or with the version of another table."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark, self.table_dir = spark, table_dir.rstrip("/")

    def version(self) -> str | None:
        """The subfolder of the published version."""
        path = current_version(self.spark, self.table_dir)
        return path.rsplit("/", 1)[-1] if path else None

    def tag(self) -> str | None:
        """The tag of the published version."""
        m = re.search(r"/v-(.+)-[0-9a-f]+$", current_version(self.spark, self.table_dir) or "")
        return m.group(1) if m else None

    def read(self, version: str | None = None) -> DataFrame | None:
        """The published version, or the one in the subfolder ``version``."""
        path = f"{self.table_dir}/{version}" if version else current_version(self.spark, self.table_dir)
        return self.spark.read.parquet(path) if path else None

    def publish(self, df: DataFrame, tag: str) -> str:
        """Write and publish a new version; returns the name of its subfolder."""
        path = write_version(df, self.table_dir, tag=tag)
        publish_path(self.spark, self.table_dir, path)
        return path.rsplit("/", 1)[-1]

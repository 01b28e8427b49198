"""Versioned table folders with atomic publication.

Plain Parquet has no transactions, and overwriting a folder from a plan that
reads it destroys the input. A stored table is therefore a folder of
versions: each write goes to a new ``v-<tag>`` subfolder, and only after it
succeeded a small ``_CURRENT`` pointer file is replaced (one rename) to name
it. Readers follow the pointer, so they see the old or the new complete
version, never a partial one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..runtime import path_exists, read_text, write_text

POINTER = "_CURRENT"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the published version, or None when nothing was published."""
    name = read_text(spark, f"{table_dir.rstrip('/')}/{POINTER}")
    return f"{table_dir.rstrip('/')}/{name.strip()}" if name else None


def publish_path(spark: SparkSession, table_dir: str, version_dir: str) -> None:
    """Make ``version_dir`` (a subfolder of ``table_dir``) the published version."""
    write_text(spark, f"{table_dir.rstrip('/')}/{POINTER}", version_dir.rstrip("/").rsplit("/", 1)[-1])


def write_version(df: DataFrame, table_dir: str, tag: str | None = None, writer=None) -> str:
    """Write ``df`` as a new, unpublished version; returns its folder.

    ``writer(df, path)`` does the write (default: plain Parquet).
    """
    suffix = uuid.uuid4().hex[:12]
    # Always a new folder: a version is never written over the one being read.
    path = f"{table_dir.rstrip('/')}/v-{tag}-{suffix}" if tag else f"{table_dir.rstrip('/')}/v-{suffix}"
    if writer is None:
        df.write.mode("overwrite").parquet(path)
    else:
        writer(df, path)
    return path


def write_and_publish(df: DataFrame, table_dir: str, tag: str | None = None, writer=None) -> str:
    path = write_version(df, table_dir, tag, writer)
    publish_path(df.sparkSession, table_dir, path)
    return path


def exists(spark: SparkSession, table_dir: str) -> bool:
    return path_exists(spark, table_dir)

"""Session-level helpers: scratch locations, logging and row-count observation."""

from __future__ import annotations

import contextlib
import logging
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("medledger")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given: a folder on one machine's disk is
    invisible to the other executors. In local mode an unset setting gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="medledger-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's stored tables, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/medledger/{name}-{uuid.uuid4().hex[:12]}"


_scopes = threading.local()


@contextlib.contextmanager
def stage_scope(spark: SparkSession):
    """Delete, on exit, the stage folders that :func:`materialize` wrote inside the block.

    Only for blocks whose results are fully written elsewhere before the
    block ends: a DataFrame still reading a stage folder must not outlive it.
    Folders are removed only when the block ends without an error, so a
    failed run can be inspected.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    paths: list[str] = []
    stack.append(paths)
    try:
        yield
    finally:
        stack.pop()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        hpath.getFileSystem(conf).delete(hpath, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the input only
    once (a reliable RDD checkpoint recomputes an uncached input to write
    it) and stores it columnar. A lost executor re-reads the stored files
    instead of replaying the plan. Inside :func:`stage_scope` the folder is
    removed when the scope ends.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is on the local file system."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" not in path:
        return path
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_signature(spark: SparkSession, path: str) -> tuple:
    """(files, bytes, newest modification time) under ``path``, from file-system metadata
    only; changes whenever a file is added, replaced or rewritten. Works on any
    Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return (0, 0, 0)
    files, size, newest = 0, 0, 0
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        files += 1
        size += st.getLen()
        newest = max(newest, st.getModificationTime())
    return (files, size, newest)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or pointer) atomically, on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = hpath.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One rename that replaces the old file: a stop leaves the old or the new text, never none.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(tmp), fs.makeQualified(hpath), how)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`; None if it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def log_counts_by(df: DataFrame, stage: str, column: str = "source") -> dict:
    """Log the row count per value of ``column`` (one small aggregate job) and return it.

    Meant for the read side of an extract, where the counts come from a
    pruned scan. ``DataFrame.observe`` is not used: a session that has
    observed a frame can no longer ship Spark ML models to executors.
    """
    counts = {r[0]: r[1] for r in df.groupBy(column).count().collect()}
    log.info("rows %s: %s", stage, counts)
    return counts

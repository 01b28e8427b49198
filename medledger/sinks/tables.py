"""Writing warehouse tables: typed, partitioned, sorted within files, published atomically."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from ..functions import iso_date
from ..runtime import materialize

log = logging.getLogger("medledger")

ROWS_PER_FILE = 2_000_000
_DAY, _FILES = "__ml_day", "__ml_files"


def coerce_for_load(df: DataFrame, partition_col: str | None = None, schema=None) -> DataFrame:
    """Coerce a frame to its load types in one projection.

    The partition column becomes a date (text that is not a ``yyyy-MM-dd``
    date becomes null). With ``schema``, every other column is cast with
    ``try_cast`` to its declared type. Nulls stay null: no value turns into a
    word such as ``None`` or ``nan``.
    """
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    cols = []
    for c, t in df.dtypes:
        if c == partition_col:
            cols.append((F.col(c) if t == "date" else iso_date(c)).alias(c))
        elif c in types:
            cols.append(F.col(c).try_cast(types[c]).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def load_table(df: DataFrame, path: str, partition_col: str | None = None,
               cluster_cols: list[str] | None = None, mode: str = "overwrite",
               fmt: str = "parquet", grain: str = "day", options: dict | None = None,
               rows_per_file: int = ROWS_PER_FILE, counted: DataFrame | None = None) -> None:
    """Write ``df`` to ``path``.

    ``partition_col`` makes one folder per value, null included (``grain``
    ``day``; ``month`` or ``year`` write a derived ``<col>_month`` /
    ``<col>_year`` partition column instead, for fewer, larger files).
    Rows are sorted by ``cluster_cols`` within every file. The input is computed
    once and stored; its rows are counted per partition value, and a value
    gets one task for every ``rows_per_file`` rows. So most days are one sorted
    file, and a day with a large share of the rows is still split.
    ``counted`` is a frame that is cheap to read and has as many rows per partition value, such as the
    stored rows that ``df`` adds columns to. The rows are then counted there, and ``df`` is not stored first.
    ``mode`` is ``overwrite`` (replace) or ``append``. Errors propagate: a
    failed write fails the job.
    """
    part = None
    if partition_col is not None:
        if grain == "day":
            part = partition_col
        elif grain in ("month", "year"):
            part = f"{partition_col}_{grain}"
        else:
            raise ValueError("grain must be day, month or year")
    cluster = list(cluster_cols or [])
    out = df
    if part:
        if counted is None:
            counted = out = materialize(df, "load")
        value = F.col(partition_col) if grain == "day" else F.date_trunc(grain, F.col(partition_col)).cast("date")
        files = F.ceil(F.count(F.lit(1)) / rows_per_file).cast("int").alias(_FILES)
        # One row per partition value, as many as the table has folders.
        days = counted.groupBy(value.alias(_DAY)).agg(files)
        out = out.withColumn(part, value)
        out = out.join(F.broadcast(days), out[part].eqNullSafe(days[_DAY]), "left")
        # Nearly every value has one file, and its rows need no number.
        file = F.when(F.col(_FILES) > 1, F.pmod(F.xxhash64(*df.columns), F.col(_FILES))).otherwise(F.lit(0))
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = (out.repartition(tasks, part, file)
               .drop(_DAY, _FILES).sortWithinPartitions(part, *cluster))
    elif cluster:
        out = out.repartitionByRange(*cluster).sortWithinPartitions(*cluster)
    w = out.write.mode(mode).format(fmt)
    if options:
        w = w.options(**options)
    if part:
        w = w.partitionBy(part)
    w.save(path)
    log.info("wrote %s (%s, partitioned by %s)", path, mode, part)

"""Reading stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..runtime import path_exists
from ..sinks.store import current_version


def read_existing_dimension(spark: SparkSession, path: str, schema=schemas.PATIENT_HISTORY) -> DataFrame:
    """Read a stored dimension; an empty table with ``schema`` when none was stored yet.

    ``path`` is a versioned table folder (its published version is read) or a
    plain Parquet folder. Only a missing location counts as "no history":
    unreadable or corrupt data raises instead of silently starting over.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    published = current_version(spark, path)
    target = published or path
    return spark.read.parquet(target)

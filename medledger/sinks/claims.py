"""Writing claim files into a drop folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F


def write_claim_files(claims: DataFrame, folder: str) -> list[str]:
    """Write claims as CSV files ``<source>_<month of service>_<run>.csv`` and return their names.

    ``claims`` has ``source``, ``ServiceDate`` and any claim fields; one task writes the
    file of a source and month, claims without a date have a file of their own. Spark writes
    to a hidden folder inside ``folder`` first. Finished files are then renamed into place, so a
    reader never sees half a file, and a name that is taken is never written over.
    """
    spark, run = claims.sparkSession, uuid.uuid4().hex[:12]
    staging = f"{folder.rstrip('/')}/_writing-{run}"
    month = F.coalesce(F.date_format("ServiceDate", "yyyy-MM"), F.lit("undated"))
    named = claims.withColumn("__ml_file", F.concat_ws("_", "source", month))
    # Every value is quoted, with quotes inside doubled and spaces kept, as the loader reads them back.
    (named.drop("source").repartition("__ml_file").write.partitionBy("__ml_file")
     .option("maxRecordsPerFile", 0).option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(staging))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for part in fs.globStatus(path(f"{staging}/__ml_file=*/*.csv")) or []:
        name = f"{part.getPath().getParent().getName().partition('=')[2]}_{run}.csv"
        if fs.exists(path(folder, name)) or not fs.rename(part.getPath(), path(folder, name)):
            raise RuntimeError(f"claim file {name} could not be put into {folder}")
        names.append(name)
    fs.delete(path(staging), True)
    return names

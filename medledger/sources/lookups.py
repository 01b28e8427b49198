"""Lookup files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.dimensions import procedure_lookup

# Headers of the procedure-code lookup file, mapped to the warehouse names.
PROCEDURE_FILE_HEADERS = {"CPT Codes": "cpt_code", "Procedure Code Descriptions": "description"}


def read_procedure_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the procedure-code lookup CSV: every value as text (codes keep leading
    zeros), doubled quotes inside quoted fields, descriptions untrimmed, headers
    renamed, codes stripped."""
    raw = spark.read.csv(path, header=True, escape='"', inferSchema=False, multiLine=True,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    renamed = raw.withColumnsRenamed({k: v for k, v in PROCEDURE_FILE_HEADERS.items() if k in raw.columns})
    missing = [v for v in PROCEDURE_FILE_HEADERS.values() if v not in renamed.columns]
    for c in missing:
        renamed = renamed.withColumn(c, F.lit(None).cast("string"))
    return procedure_lookup(renamed)

"""Extracts straight from the hospital databases over JDBC.

Each source is a named database: ``{"hospital_a": JdbcSource(...), ...}``.
Reads are parallel: either range-split on a numeric or date column
(``partition_column`` with bounds and a partition count) or split by a list
of ``predicates``, one task each. Filters given to the extract functions are
applied as DataFrame filters, which Spark pushes into the database query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..constants import HOSPITAL_B, TRANSACTION_COLUMNS
from ..functions import unified_id
from .landing import standardize_patient_schema, unify


@dataclass
class Split:
    """How one table is read in parallel: range-split on ``column`` between the bounds into
    ``num_partitions`` queries, or one query per entry of ``predicates``."""

    column: str | None = None
    lower_bound: object = None
    upper_bound: object = None
    num_partitions: int | None = None
    predicates: list[str] | None = None


@dataclass
class JdbcSource:
    """Connection, table names and read splits of one source database."""

    url: str
    properties: dict = field(default_factory=dict)
    patients_table: str = "patients"
    transactions_table: str = "transactions"
    patients_split: Split | None = None
    transactions_split: Split | None = None


def read_table(spark: SparkSession, src: JdbcSource, table: str, split: Split | None = None) -> DataFrame:
    """Read a whole table, in parallel when ``split`` is given."""
    props = dict(src.properties)
    if split is not None and split.predicates:
        return spark.read.jdbc(src.url, table, predicates=split.predicates, properties=props)
    if split is not None and split.column and split.num_partitions:
        return spark.read.jdbc(src.url, table, column=split.column, lowerBound=split.lower_bound,
                               upperBound=split.upper_bound, numPartitions=split.num_partitions, properties=props)
    return spark.read.jdbc(src.url, table, properties=props)


def _typed(df: DataFrame, schema) -> DataFrame:
    """Cast to the declared schema by column name (case-insensitive), so databases that
    report upper-case names or wider types still give the canonical layout."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            continue
        c = F.col(src)
        if f.dataType == schemas.DB:
            # Single-precision money widens exactly through its text form.
            c = c.cast("string")
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def extract_patients(spark: SparkSession, sources: dict[str, JdbcSource]) -> DataFrame:
    """Whole ``patients`` table of every source, conformed, with ``source`` and the patient key."""
    frames = []
    for name, src in sources.items():
        raw = read_table(spark, src, src.patients_table, src.patients_split)
        layout = schemas.PATIENTS_B if name == HOSPITAL_B else schemas.PATIENTS_A
        frames.append(standardize_patient_schema(_typed(raw, layout), name))
    return unify(*frames).withColumn("unified_patient_id", unified_id("source", "PatientID"))


def raw_transactions(spark: SparkSession, sources: dict[str, JdbcSource], where=None) -> DataFrame:
    """Every transaction row of every source, tagged with ``source``; ``where`` is pushed
    into each database query."""
    frames = []
    for name, src in sources.items():
        t = _typed(read_table(spark, src, src.transactions_table, src.transactions_split), schemas.TRANSACTIONS)
        if where is not None:
            t = t.where(where)
        frames.append(t.select(*TRANSACTION_COLUMNS, F.lit(name).alias("source")))
    return unify(*frames)


def extract_transactions(spark: SparkSession, sources: dict[str, JdbcSource], lo: dt.date | None = None,
                         hi: dt.date | None = None, date_col: str = "ServiceDate") -> DataFrame:
    """Current transactions of every source, optionally within an inclusive date range
    (applied only when both bounds are given)."""
    from ..plans.transactions import current_in_range
    return current_in_range(raw_transactions(spark, sources), lo, hi, date_col)

"""Upserting transaction versions into a stored current-transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..constants import TRANSACTION_COLUMNS
from ..functions import unified_id
from .versions import KEY, current_versions

CURRENT_COLUMNS = TRANSACTION_COLUMNS + ["source", "unified_patient_id"]


def merge_current(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The stored current versions with ``incoming`` rows merged in by (source, TransactionID),
    each key keeping the version the extract rule chooses.

    Only keys present in ``incoming`` are re-ranked: the stored rows of other
    keys pass through an anti join untouched. Merging the same rows twice
    changes nothing.
    """
    inc = incoming.select(*TRANSACTION_COLUMNS, "source")
    if stored is None:
        merged = current_versions(inc)
    else:
        st = stored.select(*TRANSACTION_COLUMNS, "source")
        touched = inc.select(*KEY).distinct()
        keep = st.join(touched, KEY, "left_anti")
        contest = st.join(touched, KEY, "left_semi").unionByName(inc)
        merged = keep.unionByName(current_versions(contest))
    return merged.withColumn("unified_patient_id", unified_id("source", "PatientID")).select(*CURRENT_COLUMNS)

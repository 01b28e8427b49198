"""Type 2 slowly changing dimension for patients.

The history keeps one row per patient version with a validity range
``[effective_date, expiry_date)``, a current flag, a version number and a
surrogate key. A batch is merged with one join of the batch against the
current rows, both sides partitioned by the patient key in comparison form,
instead of a lookup per incoming row.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, functions as F

from .. import schemas
from ..constants import FAR_FUTURE, HISTORY_COLUMNS, PATIENT_KEY, TRACKED_COLUMNS
from ..functions import comparison_form
from ..runtime import materialize
from .keys import dense_keys, max_key
from .patients import one_row_per_normalized_key

log = logging.getLogger("medledger")

_K = "__ml_key"


def prepare_history(existing: DataFrame, batch_columns: list[str] | None = None) -> DataFrame:
    """Give a stored history the five history columns, typed.

    Missing ``effective_date`` / ``expiry_date`` are null, ``is_current``
    false, ``version`` 1, ``patient_sk`` 0. Present values are converted; a
    value that does not convert becomes null for dates, 1 for ``version`` and
    0 for ``patient_sk``. Other columns are kept unchanged.
    """
    cols = existing.columns
    types = dict(existing.dtypes)

    def conv(name, target, default):
        if name not in cols:
            return F.lit(default).cast(target).alias(name)
        c = F.col(name)
        if target == "date":
            v = c if types[name] == "date" else (
                F.to_date(c) if types[name].startswith("timestamp") else c.cast("string").try_cast("date"))
        elif target == "boolean":
            v = c.cast("string").try_cast("boolean") if types[name] != "boolean" else c
        elif target == "int":
            v = c.cast("string").try_cast("double").try_cast("int") if types[name] != "int" else c
        else:
            v = c.cast("string").try_cast("double").try_cast("long") if types[name] != "bigint" else c
        return (F.coalesce(v, F.lit(default).cast(target)) if default is not None else v).alias(name)

    keep = [F.col(c) for c in cols if c not in HISTORY_COLUMNS]
    return existing.select(
        *keep,
        conv("effective_date", "date", None),
        conv("expiry_date", "date", None),
        conv("is_current", "boolean", False),
        conv("version", "int", 1),
        conv("patient_sk", "bigint", 0),
    )


def initial_history(batch: DataFrame, as_of: dt.date, key: str = PATIENT_KEY) -> DataFrame:
    """Start a history from one cleaned snapshot: every patient current, version 1,
    valid from ``as_of``, keyed densely in ``unified_patient_id`` order."""
    rows = one_row_per_normalized_key(batch, key)
    rows = rows.withColumns({
        "effective_date": F.lit(as_of).cast("date"),
        "expiry_date": F.lit(FAR_FUTURE).cast("date"),
        "is_current": F.lit(True),
        "version": F.lit(1).cast("int"),
    })
    out = dense_keys(rows, [key], "patient_sk")
    return out.select(*[f.name for f in schemas.PATIENT_HISTORY.fields if f.name in out.columns])


def _changed(b_cols, h_cols) -> F.Column:
    """True when any tracked column differs (comparison form; DOB as a date; null equals null)."""
    diffs = []
    for c in TRACKED_COLUMNS:
        if c == "DOB":
            left, right = b_cols[c].cast("date"), h_cols[c].cast("date")
        else:
            left, right = comparison_form(b_cols[c]), comparison_form(h_cols[c])
        diffs.append(~left.eqNullSafe(right))
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def merge_history(history: DataFrame | None, batch: DataFrame, as_of: dt.date,
                  key: str = PATIENT_KEY, store_normalized: bool = False) -> DataFrame:
    """Merge a cleaned patient snapshot into the history and return the full history.

    * A key with no current row gets version 1 from ``as_of``.
    * A key whose tracked columns differ gets its current rows closed
      (``expiry_date`` = ``as_of``, not current) and a new version + 1.
    * Unchanged keys, keys absent from the batch and closed rows are kept
      as stored (untracked columns are not refreshed).
    * New rows are keyed ``max(patient_sk) + rank`` in key order.

    Keys are matched in comparison form; the batch is first reduced to one
    row per such key, so a repeated key cannot produce two current rows.
    Applying the same batch twice changes nothing. The cleaned values are
    stored; ``store_normalized=True`` stores the key and tracked columns in
    comparison form instead (DOB stays a date).
    """
    batch = one_row_per_normalized_key(batch, key)
    if store_normalized:
        batch = batch.withColumns({c: comparison_form(c) for c in [key] + TRACKED_COLUMNS if c != "DOB"})
    if history is None:
        return initial_history(batch, as_of, key)
    history = prepare_history(history)
    return _merge(history, batch, as_of, max_key(history, "patient_sk"), key)


def merge_current(current: DataFrame | None, batch: DataFrame, as_of: dt.date, last_key: int,
                  key: str = PATIENT_KEY) -> DataFrame:
    """As :func:`merge_history`, for the ``current`` versions alone: returns them, the new ones, and those closed now.

    ``last_key`` is the largest key that any version of the history has.
    """
    batch = one_row_per_normalized_key(batch, key)
    return initial_history(batch, as_of, key) if current is None else _merge(current, batch, as_of, last_key, key)


def _merge(history: DataFrame, batch: DataFrame, as_of: dt.date, start: int, key: str) -> DataFrame:
    hist_cols = history.columns

    # One current row per key: a valid history has exactly one; should a stored
    # history hold several, the highest version is compared and all are closed.
    current = (history.where(F.col("is_current"))
               .groupBy(comparison_form(key).alias(_K))
               .agg(F.max_by(F.struct(*[F.col(c) for c in TRACKED_COLUMNS]), F.col("version")).alias("__ml_h"),
                    F.max("version").alias("__ml_ver")))
    b = batch.withColumn(_K, comparison_form(key))
    j = b.join(current, _K, "left")
    h_cols = {c: F.col("__ml_h")[c] for c in TRACKED_COLUMNS}
    b_cols = {c: F.col(c) for c in TRACKED_COLUMNS}
    has_current = F.col("__ml_ver").isNotNull()
    j = j.withColumn("__ml_changed", has_current & _changed(b_cols, h_cols))
    # New and changed rows feed three branches (keys to close, numbering, new
    # versions); checkpointing them once keeps the batch from being cleaned
    # three times and cuts the lineage at the merge.
    j = j.where(~has_current | F.col("__ml_changed")).drop("__ml_h")
    j = materialize(j, "history-changes")

    changed_keys = j.where(F.col("__ml_changed")).select(_K).distinct()
    new_rows = j.withColumns({
        "effective_date": F.lit(as_of).cast("date"),
        "expiry_date": F.lit(FAR_FUTURE).cast("date"),
        "is_current": F.lit(True),
        "version": F.when(F.col("__ml_changed"), F.col("__ml_ver") + 1).otherwise(F.lit(1)).cast("int"),
    })
    new_rows = dense_keys(new_rows, [key], "patient_sk", start=start, materialize=False)

    h = history.withColumn(_K, comparison_form(key))
    h = h.join(changed_keys.withColumn("__ml_close", F.lit(True)), _K, "left")
    close = F.coalesce(F.col("__ml_close"), F.lit(False)) & F.col("is_current")
    h = h.withColumns({
        "expiry_date": F.when(close, F.lit(as_of).cast("date")).otherwise(F.col("expiry_date")),
        "is_current": F.when(close, F.lit(False)).otherwise(F.col("is_current")),
    })
    out_cols = hist_cols
    new_sel = [F.col(c) if c in new_rows.columns else F.lit(None).alias(c) for c in out_cols]
    return h.select(*out_cols).unionByName(new_rows.select(*new_sel))

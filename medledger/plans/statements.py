"""Monthly account statements of patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..constants import PATIENT_KEY
from ..functions import comparison_form
from .history import full_history
from .transactions import transaction_extract

_CENTS = "decimal(28,2)"


def _addresses(history: DataFrame) -> DataFrame:
    """Per patient the dated addresses, oldest first: one entry per version of the patient."""
    version = F.struct("effective_date", "expiry_date", "Address")
    return history.groupBy(comparison_form(PATIENT_KEY).alias("patient_id")).agg(
        F.array_sort(F.collect_list(version)).alias("versions"))


def patient_statements(spark: SparkSession, data_dir: str, last_month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Opening balance, charges, payments and closing balance of every patient and month up to ``last_month``.

    A line charges its amount in the month of service and pays in the month of payment.
    Months without a movement are there while a balance is open. The address is that of the month's
    last day; for months before the patient was first recorded, the first one.

    Movements are summed per patient and month before anything else, so a patient
    with very many lines is no larger than any other in the steps that follow.
    """
    number = lambda d: F.year(d) * 12 + F.month(d) - 1
    end = last_month.year * 12 + last_month.month
    zero = F.lit(0).cast(_CENTS)
    cents = lambda c: F.round(F.col(c).try_cast("decimal(28,10)"), 2).cast(_CENTS)
    moves = transaction_extract(spark, data_dir).select(
        comparison_form(PATIENT_KEY).alias("patient_id"),
        F.explode(F.array(
            F.struct(number("ServiceDate").alias("month"), cents("Amount").alias("charged"), zero.alias("paid")),
            F.struct(number("PaidDate").alias("month"), zero.alias("charged"), cents("PaidAmount").alias("paid")))).alias("m"))
    moves = moves.where((F.col("m.month") < end) & F.col("m.charged").isNotNull() & F.col("m.paid").isNotNull()
                        & F.col("patient_id").isNotNull())
    months = moves.groupBy("patient_id", "m.month").agg(F.sum("m.charged").alias("charged"), F.sum("m.paid").alias("paid"))
    in_order = Window.partitionBy("patient_id").orderBy("month")
    months = months.select("*", F.sum(F.col("charged") - F.col("paid")).over(in_order).alias("closing"),
                           F.lead("month", 1, end).over(in_order).alias("until"))
    months = months.where("charged != 0 OR paid != 0 OR closing != 0").join(
        _addresses(full_history(spark, data_dir)), "patient_id", "left")
    # An open balance is carried through the quiet months up to the next movement.
    last = F.when(F.col("closing") == 0, F.col("month")).otherwise(F.col("until") - 1)
    months = months.withColumn("at", F.explode(F.sequence("month", last)))
    moved = F.col("at") == F.col("month")
    first_day = F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))
    months = months.select(
        "patient_id", first_day.alias("month"), F.last_day(first_day).alias("day"), "versions", "closing",
        *[F.when(moved, F.col(c)).otherwise(0).alias(c) for c in ("charged", "paid")])
    valid = F.filter("versions", lambda v: (v["effective_date"] <= F.col("day")) & (v["expiry_date"] > F.col("day")))
    first = F.get("versions", F.lit(0))
    address = F.when(F.col("day") < first["effective_date"], first["Address"]).otherwise(F.get(valid, F.lit(0))["Address"])
    return months.select(
        "patient_id", "month", (F.col("closing") - F.col("charged") + F.col("paid")).cast("double").alias("opening"),
        *[F.col(c).cast("double").alias(c) for c in ("charged", "paid", "closing")], address.alias("address"))

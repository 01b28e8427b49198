"""Payor payments against billing lines: differences, posting, and money still to come."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.versions import KEY, version_order
from ..runtime import materialize, workspace
from ..sources import landing
from .transactions import transaction_extract

log = logging.getLogger("medledger")

CLAIM = ["source", "ClaimID"]


def _money(c: str) -> F.Column:
    """A money column as a decimal, null as 0."""
    return F.coalesce(F.col(c).try_cast("decimal(28,10)"), F.lit(0).cast("decimal(28,10)"))


def _cents(c: str) -> F.Column:
    return F.round(_money(c), 2).cast("decimal(28,2)")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment: a payment that was sent again counts as in the latest file."""
    sent = landing.read_table(spark, data_dir, "claim_payments")
    last = F.max_by(F.struct("source", "ClaimID", "PayorID", "PaidAmount"), F.struct("received_on", "file_name"))
    return sent.groupBy("payment_id").agg(last.alias("p")).select("payment_id", "p.*")


def claims_payment_variance(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Claims and payors whose payments differ from the paid sum of the current lines by more than half a cent.

    The number of such claims and their summed difference per payor are written
    to ``summary_path``, by default a new folder under the checkpoint folder.
    """
    key = [*CLAIM, "PayorID"]
    zero = F.lit(0).cast("decimal(28,10)")
    sides = (payments(spark, data_dir).select(*key, _money("PaidAmount").alias("file"), zero.alias("line"))
             .unionByName(transaction_extract(spark, data_dir)
                          .select(*key, zero.alias("file"), _money("PaidAmount").alias("line"))))
    sums = sides.where("ClaimID IS NOT NULL AND PayorID IS NOT NULL").groupBy(*key).agg(
        F.sum("file").alias("file"), F.sum("line").alias("line"))
    differing = materialize(sums.where("abs(file - line) > 0.005").select(
        *key, F.col("file").cast("double").alias("file_paid"), F.col("line").cast("double").alias("lines_paid"),
        F.round(F.col("file") - F.col("line"), 2).cast("double").alias("difference")), "payment-variance")
    summary_path = summary_path or workspace(spark, "payment-variance-by-payor")
    differing.groupBy("PayorID").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(_cents("difference")).cast("double").alias("difference")
    ).write.mode("overwrite").parquet(summary_path)
    log.info("payment differences by payor written to %s", summary_path)
    return differing


def payment_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each claim's payments to its billed lines, oldest service first.

    A line takes its amount or what is left. What no line takes, and money
    taken back, is one more row of the claim without a transaction, so
    ``posted`` adds up to the claim's payments.
    """
    money = payments(spark, data_dir).where("ClaimID IS NOT NULL").groupBy(*CLAIM).agg(
        F.sum(_cents("PaidAmount")).alias("money"))
    lines = transaction_extract(spark, data_dir).where("Amount > 0 AND ClaimID IS NOT NULL").select(
        *CLAIM, "TransactionID", "ServiceDate", _cents("Amount").alias("billed"))
    # Payments and lines of a claim meet in one window, so both are shuffled once and nothing is joined.
    rows = lines.unionByName(money, allowMissingColumns=True)
    claim = Window.partitionBy(*CLAIM)
    earlier = claim.orderBy(F.col("ServiceDate").asc_nulls_last(), F.col("TransactionID").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,2)")
    rows = rows.select("*", F.max("money").over(claim).alias("paid"),
                       F.coalesce(F.sum("billed").over(claim), zero).alias("all_billed"),
                       F.coalesce(F.sum("billed").over(earlier), zero).alias("before")).where("paid IS NOT NULL")
    taken = F.greatest(zero, F.least("billed", F.col("paid") - F.col("before")))
    left = F.col("paid") - F.greatest(zero, F.least("paid", "all_billed"))
    rows = rows.withColumn("posted", F.when(F.col("money").isNull(), taken).otherwise(left))
    return rows.where("money IS NULL OR posted != 0").select(
        *CLAIM, "TransactionID", F.col("billed").cast("double").alias("Amount"), F.col("posted").cast("double"))


def expected_collections(spark: SparkSession, data_dir: str, close: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """What each service month will have brought in once all payors have paid, by the chain-ladder method.

    Payments up to the month end ``close`` are summed by service month and by the
    months that payment took. How much such sums grew from one month to the
    next in all service months old enough to show it gives the growth still to
    come for the younger ones.
    """
    month = lambda c: F.year(c) * 12 + F.month(c)
    paid = transaction_extract(spark, data_dir).where(
        (F.col("ServiceDate") <= F.lit(close)) & (F.col("PaidDate") <= F.lit(close)) & F.col("PaidAmount").isNotNull())
    # From here on there is one row per hospital, service month and step.
    steps = materialize(paid.groupBy(
        "source", F.trunc("ServiceDate", "month").alias("service_month"),
        F.greatest(F.lit(0), month("PaidDate") - month("ServiceDate")).alias("step"),
    ).agg(F.sum(_money("PaidAmount")).alias("paid")), "payment-steps")
    cohort = ["source", "service_month"]
    age = F.lit(close.year * 12 + close.month) - month("service_month")
    grid = steps.select(*cohort).distinct().withColumn("age", age).withColumn("step", F.explode(F.sequence(F.lit(0), "age")))
    by_step = Window.partitionBy(*cohort).orderBy("step")
    sums = grid.join(steps, [*cohort, "step"], "left").withColumn("total", F.sum(
        F.coalesce("paid", F.lit(0).cast("decimal(28,10)"))).over(by_step))
    sums = sums.withColumn("next", F.lead("total").over(by_step))
    growth = sums.where("next IS NOT NULL").groupBy("source", "step").agg(
        F.sum("total").cast("double").alias("now"), F.sum("next").cast("double").alias("then")).select(
        "source", F.col("step").alias("from_step"),
        F.when(F.col("now") == 0, 1.0).otherwise(F.try_divide("then", "now")).alias("factor"))
    today = sums.where("step = age").select(*cohort, "age", F.col("total").cast("double").alias("paid_to_date"))
    to_come = today.join(growth, (today["source"] == growth["source"]) & (F.col("from_step") >= F.col("age")), "left")
    return to_come.groupBy(today["source"], "service_month", "paid_to_date").agg(
        F.coalesce(F.product("factor"), F.lit(1.0)).alias("growth")).select(
        *cohort, "paid_to_date", (F.col("paid_to_date") * F.col("growth")).alias("expected_total"))


def revenue_as_known_at_close(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2022, 1, 31),
                              last: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """Lines, billed and paid money of every service month as they stood at each month-end close.

    A version of a line holds from the first close after it was modified until
    the close that sees the next version. It therefore adds to its service month
    at one close and is taken off at another; running sums of these few changes
    give every state without reading the extracts once per close.
    """
    number = lambda c: F.year(c) * 12 + F.month(c) - 1
    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    versions = landing.raw_transactions(spark, data_dir).withColumn(
        "close", F.greatest(F.lit(start), number("ModifiedDate"))).where(F.col("close") <= end)
    known = versions.withColumn("rank", F.row_number().over(Window.partitionBy(*KEY, "close").orderBy(*version_order())))
    known = known.where("rank = 1").withColumn("until", F.lead("close").over(Window.partitionBy(*KEY).orderBy("close")))
    known = known.where("ServiceDate IS NOT NULL").select(
        "source", F.trunc("ServiceDate", "month").alias("service_month"), _money("Amount").alias("billed"),
        _money("PaidAmount").alias("paid"),
        F.explode(F.array(F.struct(F.col("close"), F.lit(1).alias("sign")),
                          F.struct(F.col("until").alias("close"), F.lit(-1).alias("sign")))).alias("change"))
    month = ["source", "service_month"]
    changes = known.where("change.close IS NOT NULL").groupBy(*month, F.col("change.close").alias("close")).agg(
        F.sum("change.sign").alias("lines"),
        *[F.sum(F.when(F.col("change.sign") == 1, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("billed", "paid")])
    in_order = Window.partitionBy(*month).orderBy("close")
    states = changes.select(*month, "close", F.lead("close", 1, end + 1).over(in_order).alias("until"),
                            *[F.sum(c).over(in_order).alias(c) for c in ("lines", "billed", "paid")]).where("lines > 0")
    states = states.withColumn("close", F.explode(F.sequence("close", F.col("until") - 1)))
    close_date = F.last_day(F.make_date(F.floor(F.col("close") / 12).cast("int"), F.col("close") % 12 + 1, F.lit(1)))
    return states.select(close_date.alias("close_date"), *month, F.col("lines").cast("long").alias("lines"),
                         *[F.round(c, 2).cast("double").alias(c) for c in ("billed", "paid")])

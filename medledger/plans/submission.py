"""Following claims from service to the payor's answer, and submitting those that were forgotten."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..runtime import materialize, workspace
from ..sinks.claims import write_claim_files
from ..sources import claims as folder_claims
from ..sources import landing
from .transactions import transaction_extract

log = logging.getLogger("medledger")

CLAIM = ["source", "ClaimID"]
_MONEY = "decimal(28,10)"


def _total(amount: str) -> F.Column:
    """The exact sum of a group, rounded to cents; 0 if there is nothing to add."""
    return F.round(F.coalesce(F.sum(F.col(amount).try_cast(_MONEY)), F.lit(0)), 2)


def claim_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per claim: when it was serviced, submitted and answered, with its money.

    Billing lines, claim files and payments are put one below the other and
    grouped once, so a claim that is known at one stage only is kept
    without an outer join.
    """
    lines = transaction_extract(spark, data_dir).select(*CLAIM, F.col("ServiceDate").alias("serviced"),
                                                        F.col("Amount").alias("billed"))
    files = folder_claims.ingest(landing.read_table(spark, data_dir, "claim_lines"), keep_file_modified=True,
                                 required=False).select(
        *CLAIM, "file_name", F.col("file_modified").cast("date").alias("submitted"))
    # A payment that was sent again answers its claim each time, but only the last sending is money.
    sendings = Window.partitionBy("payment_id").orderBy(F.col("received_on").desc(), F.col("file_name").desc())
    answers = landing.read_table(spark, data_dir, "claim_payments").withColumn("sending", F.row_number().over(sendings)).select(
        *CLAIM, F.col("received_on").alias("answered"), F.when(F.col("sending") == 1, F.col("PaidAmount")).alias("paid"))
    stages = lines.unionByName(files, allowMissingColumns=True).unionByName(answers, allowMissingColumns=True)
    return stages.where("source IS NOT NULL AND ClaimID IS NOT NULL").groupBy(*CLAIM).agg(
        F.min("serviced").alias("serviced_on"), _total("billed").cast("double").alias("billed"),
        F.count_distinct("file_name").alias("submissions"), F.min("submitted").alias("submitted_on"),
        F.min("answered").alias("answered_on"), _total("paid").cast("double").alias("paid"))


def missing_claims(spark: SparkSession, data_dir: str, claim_lines: DataFrame | None = None) -> DataFrame:
    """Billed claims for a payor that no claim file and no payment names.

    The patient, day and payor are those of the claim's first service. ``claim_lines``
    are the lines of the drop folder, by default those of the landing table.
    """
    first = F.struct(F.col("ServiceDate").isNull(), "ServiceDate", "TransactionID")
    lines = transaction_extract(spark, data_dir).select(
        *CLAIM, F.col("Amount").alias("billed"), first.alias("place"), F.struct("PatientID", "ServiceDate", "PayorID").alias("line"))
    if claim_lines is None:
        claim_lines = landing.read_table(spark, data_dir, "claim_lines")
    known = folder_claims.ingest(claim_lines, required=False).select(*CLAIM).unionByName(
        landing.read_table(spark, data_dir, "claim_payments").select(*CLAIM)).withColumn("known", F.lit(True))
    claims = lines.unionByName(known, allowMissingColumns=True).where("source IS NOT NULL AND ClaimID IS NOT NULL").groupBy(
        *CLAIM).agg(F.max("known").alias("known"), _total("billed").alias("ClaimAmount"), F.min_by("line", "place").alias("line"))
    return claims.where("known IS NULL AND ClaimAmount > 0 AND line.PayorID IS NOT NULL").select(
        *CLAIM, "line.PatientID", "line.ServiceDate", F.col("ClaimAmount").cast("decimal(28,2)"), "line.PayorID")


def submit_missing_claims(spark: SparkSession, data_dir: str, folder: str | None = None,
                          claim_lines: DataFrame | None = None) -> DataFrame:
    """Write files for all :func:`missing_claims` into the drop folder ``folder`` and return the claims.

    ``folder`` is a new folder under the checkpoint folder by default. Once its files are
    among ``claim_lines``, a second run finds nothing to submit. Claims whose ID is empty or ``NA``
    are written too, but the loader reads these texts as no ID.
    """
    folder = folder or workspace(spark, "missing-claims")
    claims = materialize(missing_claims(spark, data_dir, claim_lines), "missing-claims")
    names = write_claim_files(claims, folder)
    log.info("%d claim files written to %s", len(names), folder)
    return claims.withColumn("ClaimAmount", F.col("ClaimAmount").cast("double"))

"""Claim jobs over the claims drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import iso_date, strip
from ..runtime import materialize, stage_scope, workspace
from ..sinks.tables import coerce_for_load as coerce_claims
from ..sources import claims as C
from ..sources import landing
from .transactions import transaction_extract

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _lines(spark, data_dir):
    return landing.read_table(spark, data_dir, "claim_lines")


def plain_number(c) -> F.Column:
    """Text read as a decimal number after trimming; null unless it is a plain number."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def claims_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim CSV file of the folder in one table, columns aligned by header name."""
    return C.ingest(_lines(spark, data_dir))


def source_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital of every file in the claims folder."""
    return (_lines(spark, data_dir).select("file_name").distinct()
            .select("file_name", C.source_from_filename("file_name").alias("source")))


def claims_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: loaded, ignored or skipped, and how many data lines it gave."""
    return C.report_files(_lines(spark, data_dir))


def broken_rules() -> F.Column:
    """The names of the claim rules that a claim line breaks."""
    rules = [
        F.when(F.col("ClaimID").isNull(), F.lit("missing_claim_id")),
        F.when(F.col("PatientID").isNull(), F.lit("missing_patient_id")),
        F.when(F.col("source").isNull(), F.lit("unknown_source")),
        F.when(F.col("ServiceDate").isNotNull() & iso_date("ServiceDate").isNull(), F.lit("bad_service_date")),
        F.when(F.col("ClaimAmount").isNotNull() & plain_number("ClaimAmount").isNull(), F.lit("bad_amount")),
    ]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def claim_rule_violations(claims: DataFrame) -> DataFrame:
    """One row per (claim line, broken rule): ``file_name, line_no, rule``."""
    return claims.select("file_name", "line_no", F.explode(broken_rules()).alias("rule"))


def split_clean_and_quarantine(claims: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write lines that break no rule to ``clean_path`` and the broken ones, with their
    rules, to ``quarantine_path`` (Parquet, replacing earlier content)."""
    checked = materialize(claims.withColumn("rules", broken_rules()), "checked-claims")
    checked.where(F.size("rules") == 0).drop("rules").write.mode("overwrite").parquet(clean_path)
    checked.where(F.size("rules") > 0).write.mode("overwrite").parquet(quarantine_path)


def claims_validation_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Loaded claim lines that break a claim rule, one row per broken rule.

    Writes the clean lines to ``root/clean`` and the others, with their rules, to
    ``root/quarantine``; ``root`` is a new folder under the checkpoint folder by default.
    """
    root = root or workspace(spark, "validated-claims")
    with stage_scope(spark):
        split_clean_and_quarantine(claims_folder_ingest(spark, data_dir), f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("file_name", "line_no", F.explode("rules").alias("rule"))


def claims_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines whose (source, ClaimID) matches no current transaction.

    Lines without a claim or source match nothing; a key of their own spreads them over the tasks.
    """
    claims = claims_folder_ingest(spark, data_dir).select("file_name", "line_no", "source", "ClaimID")
    claim = F.struct(F.col("source").alias("a"), F.col("ClaimID").alias("b"))
    alone = F.struct(F.col("file_name").alias("a"), F.concat(F.lit("line "), F.col("line_no")).alias("b"))
    missing = F.col("ClaimID").isNull() | F.col("source").isNull()
    tx = transaction_extract(spark, data_dir).where("ClaimID IS NOT NULL").select(claim.alias("claim")).distinct()
    return claims.withColumn("claim", F.when(missing, alone).otherwise(claim)).join(tx, "claim", "left_anti").drop("claim")


def latest_claim_lines(claims: DataFrame) -> DataFrame:
    """Per (source, ClaimID): the line of the latest file (file_modified, then name), last line."""
    w = Window.partitionBy("source", "ClaimID").orderBy(
        F.col("file_modified").desc_nulls_last(), F.col("file_name").desc(), F.col("line_no").desc())
    return claims.withColumn("__ml_rn", F.row_number().over(w)).where("__ml_rn = 1").drop("__ml_rn")


def claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amount in each claim's latest file against the sum of its current transaction lines."""
    claims = C.ingest(_lines(spark, data_dir), keep_file_modified=True)
    claims = claims.where(F.col("source").isNotNull() & F.col("ClaimID").isNotNull())
    latest = latest_claim_lines(claims).select("source", "ClaimID",
                                               plain_number("ClaimAmount").alias("claim_amount"))
    lines = (transaction_extract(spark, data_dir).groupBy("source", "ClaimID")
             .agg(F.sum(F.col("Amount").try_cast("decimal(38,10)")).cast("double").alias("lines_amount")))
    out = latest.join(lines, ["source", "ClaimID"])
    diff = F.col("claim_amount") - F.col("lines_amount")
    # Compared in decimal, so a difference of exactly one cent matches; amounts beyond its range are compared as they are.
    exact = F.col("claim_amount").try_cast("decimal(38,10)") - F.col("lines_amount").try_cast("decimal(38,10)")
    return out.select("source", "ClaimID", "claim_amount", "lines_amount", diff.alias("difference"),
                      F.coalesce(F.abs(exact) <= F.lit(0.01).cast("decimal(38,10)"), F.abs(diff) <= 0.01).alias("matches"))


def duplicate_claim_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that occur on two or more lines of the folder, with how often and when."""
    claims = C.ingest(_lines(spark, data_dir), keep_file_modified=True)
    claims = claims.where(F.col("source").isNotNull() & F.col("ClaimID").isNotNull())
    g = claims.groupBy("source", "ClaimID").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.countDistinct("file_name").alias("files"),
        F.min("file_modified").alias("first_seen"),
        F.max("file_modified").alias("last_seen"))
    return g.where(F.col("submissions") >= 2)


def coerce_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines typed for loading: the partition column ``ServiceDate`` as a date."""
    return coerce_claims(claims_folder_ingest(spark, data_dir), partition_col="ServiceDate")

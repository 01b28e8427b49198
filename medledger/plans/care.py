"""Jobs on patients and their care: readmissions, referrals, best records, research data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..constants import PATIENT_KEY
from ..functions import age_in_365_day_years, comparison_form, digits_only, strip, upper_stripped
from ..operators.joins import lookup_join
from ..runtime import materialize
from .history import full_history
from .transactions import transaction_extract, transaction_transform


def inpatient_readmissions(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """Inpatient stays and the days until the patient's next one.

    Encounters that overlap or share a day are one stay. Encounters that begin
    on the same day are combined first, so even an account with very many
    encounters brings no more rows to a task than there are days.
    """
    tx = transaction_extract(spark, data_dir)
    encounters = tx.groupBy(comparison_form(PATIENT_KEY).alias("patient_id"), "EncounterID").agg(
        F.max(comparison_form("VisitType") == "inpatient").alias("inpatient"), F.min("VisitDate").alias("first"),
        F.max("ServiceDate").alias("last")).where("inpatient")
    days = encounters.groupBy("patient_id", "first").agg(
        F.max(F.greatest("first", "last")).alias("last"), F.count(F.lit(1)).alias("encounters"))
    in_order = Window.partitionBy("patient_id").orderBy("first")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    stays = days.withColumn("stay", F.sum("new").over(in_order)).groupBy("patient_id", "stay").agg(
        F.min("first").alias("admitted"), F.max("last").alias("discharged"), F.sum("encounters").alias("encounters"))
    following = F.lead("admitted").over(Window.partitionBy("patient_id").orderBy("admitted"))
    stays = stays.withColumn("days_to_next", F.datediff(following, "discharged"))
    return stays.select("patient_id", "admitted", "discharged", "encounters", "days_to_next",
                        F.coalesce(F.col("days_to_next") <= within_days, F.lit(False)).alias("readmitted"))


def provider_referrals(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """For ordered pairs of providers, the patients who saw the second within ``within_days`` after the first.

    Time is cut into periods of ``within_days + 1`` days, so visits that count
    lie in the same period or in adjacent ones. There, the first and last
    visit of a patient to each provider decide, however many visits there were.
    """
    length = within_days + 1
    day = F.unix_date("ServiceDate")
    seen = transaction_extract(spark, data_dir).where("ProviderID IS NOT NULL AND ServiceDate IS NOT NULL").groupBy(
        comparison_form(PATIENT_KEY).alias("patient"), upper_stripped("ProviderID").alias("provider"),
        F.floor(day / length).alias("period")).agg(F.min(day).alias("first"), F.max(day).alias("last"))
    seen = materialize(seen, "provider-visits")
    later = seen.select("patient", F.col("provider").alias("to_provider"), F.col("first").alias("to_first"),
                        F.col("last").alias("to_last"),
                        F.explode(F.array(F.struct(F.col("period"), F.lit(False).alias("next")),
                                          F.struct((F.col("period") - 1).alias("period"), F.lit(True).alias("next")))).alias("p"))
    later = later.select("patient", "to_provider", "to_first", "to_last", "p.*")
    counts = F.when(F.col("next"), F.col("to_first") - F.col("last") <= within_days).otherwise(
        F.col("first") <= F.col("to_last"))
    pairs = seen.join(later, ["patient", "period"]).where((F.col("provider") != F.col("to_provider")) & counts)
    return pairs.groupBy(F.col("provider").alias("from_provider"), "to_provider").agg(
        F.countDistinct("patient").alias("patients"))


def patient_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One best record per person of both hospitals.

    Current patient rows with the same birth date and the same nine-digit social security
    number are one person. Every value comes from the row modified last that has it.
    """
    rows = full_history(spark, data_dir).where("is_current")
    ssn = digits_only("SSN")
    known = F.col("DOB").isNotNull() & (F.length(ssn) == 9)
    person = F.when(known, F.struct(F.col("DOB").cast("string").alias("a"), ssn.alias("b"))).otherwise(
        F.struct(F.lit("").alias("a"), F.col(PATIENT_KEY).alias("b")))
    newest_first = F.struct(F.coalesce(-F.unix_date(F.col("ModifiedDate")), F.lit(2**31 - 1)), F.col(PATIENT_KEY))
    best = [F.min_by(c, F.when(strip(c) != "", newest_first)).alias(c)
            for c in ("FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender")]
    return rows.groupBy(person.alias("person")).agg(
        F.min(PATIENT_KEY).alias("person_id"), F.sort_array(F.collect_set(PATIENT_KEY)).alias("patient_ids"),
        *best, F.min("DOB").alias("DOB"), F.min_by("Address", F.when(strip("Address") != "", newest_first)).alias("Address"),
    ).drop("person")


def deidentified_research_extract(spark: SparkSession, data_dir: str, secret: str | None = None,
                                  smallest_group: int = 11) -> DataFrame:
    """Billing lines for research, without identifying values.

    Patients appear under a code that depends on ``secret``; give the same secret to get the
    same codes again, by default it is random and forgotten. Lines are withheld where fewer than
    ``smallest_group`` patients share hospital, service year, age group and gender.
    """
    secret = secret or secrets.token_hex(32)
    patients = full_history(spark, data_dir).where("is_current").select(
        comparison_form(PATIENT_KEY).alias("key"), "DOB", "Gender")
    tx = transaction_transform(spark, data_dir).where("ServiceDate IS NOT NULL").withColumn(
        "patient", comparison_form(PATIENT_KEY))
    age = age_in_365_day_years("DOB", "ServiceDate")
    letter = F.upper(F.substring(strip("Gender"), 1, 1))
    code = F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), F.col("patient")), 256)), 256)
    group = ["source", "service_year", "age_from", "gender"]
    lines = materialize(lookup_join(tx, patients, "patient", "key", how="inner").select(
        code.alias("patient_code"), "source", F.year("ServiceDate").alias("service_year"),
        F.when(F.col("DOB") <= F.col("ServiceDate"), F.least(F.floor(age / 10) * 10, F.lit(90))).cast("int").alias("age_from"),
        F.when(letter.isin("F", "M"), letter).otherwise("U").alias("gender"),
        "ProcedureCode", "ICDCode", "LineOfBusiness", "Amount", "PaidAmount"), "research-lines")
    # At most a few dozen groups a year.
    small = lines.groupBy(*group).agg(F.countDistinct("patient_code").alias("n")).where(F.col("n") < smallest_group)
    small = small.select(*[F.col(c).alias(f"small_{c}") for c in group])
    same = [lines[c].eqNullSafe(small[f"small_{c}"]) for c in group]
    return lines.join(F.broadcast(small), same, "left_anti")

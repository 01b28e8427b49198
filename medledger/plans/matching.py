"""Patient identity jobs: exact cross-hospital pairs, identity clusters and a learned match score."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..constants import HOSPITAL_A, HOSPITAL_B, PATIENT_KEY
from ..functions import comparison_form, digits_only
from ..operators.graph import connected_components
from ..operators.joins import lookup_join
from ..operators.pairs import shared_value_pairs, sorted_neighbourhood
from ..operators.patients import transform_patients
from ..runtime import materialize
from ..sources import landing
from .history import full_history
from .patients import patient_transform


SIZES_BROADCAST = 100_000


def _ssn9(c="SSN"):
    d = digits_only(c)
    return F.when(F.length(d) == 9, d)


def cross_hospital_patient_match(spark: SparkSession, data_dir: str, batch: dt.date | None = None) -> DataFrame:
    """Pairs of hospital A and hospital B patients with the same birth date, last name and SSN."""
    pt = patient_transform(spark, data_dir, batch, log_removed=False)
    keyed = pt.select(PATIENT_KEY, "source", "DOB", comparison_form("LastName").alias("__ml_ln"),
                      _ssn9().alias("__ml_ssn")).where(F.col("DOB").isNotNull() & F.col("__ml_ssn").isNotNull())
    a = keyed.where(F.col("source") == HOSPITAL_A).withColumnRenamed(PATIENT_KEY, "a_patient_id")
    b = keyed.where(F.col("source") == HOSPITAL_B).withColumnRenamed(PATIENT_KEY, "b_patient_id")
    return a.join(b, ["DOB", "__ml_ln", "__ml_ssn"]).select("a_patient_id", "b_patient_id").distinct()


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of both hospitals grouped into clusters linked by shared SSNs or phone numbers."""
    nodes = full_history(spark, data_dir).where(F.col("is_current"))
    edges = nodes.select(F.col(PATIENT_KEY).alias("node"), F.concat(F.lit("S:"), _ssn9()).alias("attr")).unionByName(
        nodes.select(F.col(PATIENT_KEY).alias("node"), F.concat(F.lit("P:"), F.col("PhoneNumber")).alias("attr"))
    ).where(F.col("attr").isNotNull())
    labels = connected_components(nodes.select(F.col(PATIENT_KEY).alias("node")), edges)
    # read by the count, the frequent keys and the join
    labels = materialize(labels, "patient-clusters")
    # most patients are alone in their cluster; the sizes of the others are broadcast only while few
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).where("cluster_size > 1")
    out = lookup_join(labels, sizes, "label", "label", broadcast_rows=SIZES_BROADCAST)
    return out.select(F.col("node").alias(PATIENT_KEY), F.col("label").alias("cluster_id"),
                      F.coalesce("cluster_size", F.lit(1).cast("long")).alias("cluster_size"))


# ---------------------------------------------------------------------------
# Learned match score

def _name_sim(a, b) -> F.Column:
    """1 - normalized edit distance of two names in comparison form (null if either is null)."""
    x, y = comparison_form(a), comparison_form(b)
    longest = F.greatest(F.length(x), F.length(y))
    return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest)


MATCH_FEATURES = ["first_sim", "last_sim", "middle_sim", "address_sim", "phone_eq", "gender_eq",
                  "first_soundex_eq", "last_soundex_eq", "dob_year_eq", "same_source"]


def candidate_pairs(records: DataFrame, window: int = 5) -> DataFrame:
    """Candidate pairs: neighbours in the order of several keys, which also finds typing errors, and
    links among all records that share a phone number, SSN or address, however many they are."""
    shared = [F.col("PhoneNumber"), _ssn9(), comparison_form("Address")]
    sounds = [
        F.concat_ws("|", F.soundex(comparison_form("LastName")), F.col("DOB").cast("string")),
        F.concat_ws("|", F.soundex(comparison_form("FirstName")), F.soundex(comparison_form("LastName"))),
    ]
    found = [sorted_neighbourhood(records, PATIENT_KEY, k, window) for k in sounds + shared]
    found += [shared_value_pairs(records, PATIENT_KEY, k) for k in shared]
    return functools.reduce(DataFrame.unionByName, found).distinct()


def pair_features(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Similarity features of each pair, plus the weak label from strong identifiers:
    1 when SSN (nine digits) and birth date agree, 0 when both are known and both differ."""
    cols = ["FirstName", "LastName", "MiddleName", "Address", "PhoneNumber", "Gender", "DOB", "SSN", "source"]
    a = records.select(F.col(PATIENT_KEY).alias("id_a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    b = records.select(F.col(PATIENT_KEY).alias("id_b"), *[F.col(c).alias(f"b_{c}") for c in cols])
    j = pairs.join(a, "id_a").join(b, "id_b")
    ssn_a, ssn_b = _ssn9("a_SSN"), _ssn9("b_SSN")

    def eq(x, y):
        return F.coalesce((x == y).cast("double"), F.lit(0.0))

    j = j.select(
        "id_a", "id_b",
        F.coalesce(_name_sim("a_FirstName", "b_FirstName"), F.lit(0.0)).alias("first_sim"),
        F.coalesce(_name_sim("a_LastName", "b_LastName"), F.lit(0.0)).alias("last_sim"),
        F.coalesce(_name_sim("a_MiddleName", "b_MiddleName"), F.lit(0.5)).alias("middle_sim"),
        F.coalesce(_name_sim("a_Address", "b_Address"), F.lit(0.0)).alias("address_sim"),
        eq(F.col("a_PhoneNumber"), F.col("b_PhoneNumber")).alias("phone_eq"),
        eq(F.upper(F.substring(comparison_form("a_Gender"), 1, 1)),
           F.upper(F.substring(comparison_form("b_Gender"), 1, 1))).alias("gender_eq"),
        eq(F.soundex(comparison_form("a_FirstName")), F.soundex(comparison_form("b_FirstName"))).alias("first_soundex_eq"),
        eq(F.soundex(comparison_form("a_LastName")), F.soundex(comparison_form("b_LastName"))).alias("last_soundex_eq"),
        eq(F.year("a_DOB"), F.year("b_DOB")).alias("dob_year_eq"),
        eq(F.col("a_source"), F.col("b_source")).alias("same_source"),
        F.when((ssn_a == ssn_b) & (F.col("a_DOB") == F.col("b_DOB")), F.lit(1.0))
        .when((ssn_a != ssn_b) & (F.col("a_DOB") != F.col("b_DOB")), F.lit(0.0)).alias("label"),
    )
    return j


def learned_patient_match(spark: SparkSession, data_dir: str, batch: dt.date | None = None,
                          window: int = 5) -> DataFrame:
    """Score candidate pairs of patient records (within and across hospitals) for being the
    same person. Patients who left are matched by the last snapshot that has them; snapshots
    after ``batch`` are not read.

    A logistic regression learns, from pairs whose SSN and birth date settle
    the answer, how names, addresses, phones and gender of the same person
    differ (typos, formats); it sees none of the identifiers it was labelled
    with, so it also scores pairs whose SSN or birth date is missing or
    mistyped. Output: ``a_patient_id, b_patient_id, match_probability`` and
    ``label`` where the identifiers decide it.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    as_of = batch or landing.snapshot_dates(spark, data_dir)[-1]
    records = materialize(transform_patients(landing.latest_patients(spark, data_dir, batch), as_of), "match-records")
    pairs = candidate_pairs(records, window)
    feats = materialize(pair_features(records, pairs), "match-features")
    assembler = VectorAssembler(inputCols=MATCH_FEATURES, outputCol="features")
    labelled = assembler.transform(feats.where(F.col("label").isNotNull()))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(labelled)
    scored = model.transform(assembler.transform(feats))
    return scored.select(F.col("id_a").alias("a_patient_id"), F.col("id_b").alias("b_patient_id"),
                         vector_to_array("probability")[1].alias("match_probability"), "label")

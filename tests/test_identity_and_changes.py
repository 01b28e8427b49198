"""Patient change reports and identity clusters against independent computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from medledger.plans import history, matching
from medledger.sources import landing

from .test_graph_and_pairs import brute_components


def test_changes_agree_with_the_history_merge(spark, sf0001):
    dates = landing.snapshot_dates(spark, sf0001)
    changes = history.patient_changes_between_batches(spark, sf0001, dates[0], dates[1])
    by_kind = {}
    for r in changes.collect():
        by_kind.setdefault(r["change"], set()).add(r["unified_patient_id"].strip().lower())
        assert (len(r["changed_columns"]) > 0) == (r["change"] == "changed")
    merged = history.scd2_merge(spark, sf0001)
    second = merged.where(F.col("effective_date") == F.lit(dates[1]))
    opened = {r[0].strip().lower(): r[1] for r in second.select("unified_patient_id", "version").collect()}
    assert {k for k, v in opened.items() if v == 1} == by_kind.get("new", set())
    assert {k for k, v in opened.items() if v > 1} == by_kind.get("changed", set())


def test_clusters_match_union_find(spark, sf0001):
    cur = history.scd2_replay_batches(spark, sf0001).where("is_current").select(
        "unified_patient_id", "SSN", "PhoneNumber").collect()
    nodes = [r[0] for r in cur]
    edges = []
    for uid, ssn, phone in cur:
        digits = "".join(ch for ch in (ssn or "") if "0" <= ch <= "9")
        if len(digits) == 9:
            edges.append((uid, "S:" + digits))
        if phone is not None:
            edges.append((uid, "P:" + phone))
    want = brute_components(nodes, edges)
    got = {r["unified_patient_id"]: (r["cluster_id"], r["cluster_size"])
           for r in matching.patient_identity_clusters(spark, sf0001).collect()}
    sizes = {}
    for n, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in want.items()}

"""Fact key lookups and skew-safe joins against brute force."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from medledger.operators import dimensions as dims
from medledger.operators.joins import lookup_join
from medledger.plans import history, reports, transactions, warehouse


def test_salted_path_equals_plain_join(spark):
    rnd = random.Random(2)
    fact_rows = [("HOT", i) for i in range(3000)] + [(f"k{rnd.randrange(50)}", i) for i in range(3000, 4000)]
    fact_rows += [(None, 9000 + i) for i in range(600)]
    fact = spark.createDataFrame(fact_rows, "k string, v int")
    dim = spark.createDataFrame([("HOT", 1)] + [(f"k{i}", i + 2) for i in range(40)] + [(None, 0)], "dk string, sk int")
    for how in ("left", "inner"):
        for null_safe in (False, True):
            plain = fact.join(dim, fact["k"].eqNullSafe(dim["dk"]) if null_safe else fact["k"] == dim["dk"], how)
            want = sorted((r["v"], r["sk"]) for r in plain.collect())
            salted = lookup_join(fact, dim, "k", "dk", how=how, null_safe=null_safe, broadcast_rows=0, salt=8,
                                 hot_share=0.1)
            got = sorted((r["v"], r["sk"]) for r in salted.collect())
            assert got == want, (how, null_safe)


def test_fact_keys_match_brute_force_lookups(spark, sf0001):
    hist = history.scd2_replay_batches(spark, sf0001).toPandas()
    cur = hist[hist.is_current]
    pkey = {str(u).strip().lower(): sk for u, sk in zip(cur.unified_patient_id, cur.patient_sk)}
    tx = transactions.transaction_transform(spark, sf0001)
    providers = dims.dim_providers(tx).toPandas()
    procedures = warehouse.dim_procedures(spark, sf0001).toPandas()
    dates = dims.dim_date(tx).toPandas()
    prov = {p: sk for p, sk in zip(providers.ProviderID, providers.provider_sk)}
    proc = {p: sk for p, sk in zip(procedures.ProcedureCode, procedures.procedure_sk)}
    day = {d: sk for d, sk in zip(dates.date, dates.date_sk)}
    src = tx.select("source", "TransactionID", "unified_patient_id", "ProviderID", "ProcedureCode",
                    "ServiceDate").toPandas()
    fact = warehouse.fact_transactions(spark, sf0001).toPandas().set_index(["source", "TransactionID"])
    assert len(fact) == len(src)

    def nk(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) else v

    for r in src.itertuples(index=False):
        f = fact.loc[(r.source, r.TransactionID)]
        uid = nk(r.unified_patient_id)
        assert nk(f.patient_sk) == (pkey.get(uid.strip().lower()) if uid is not None else None)
        assert nk(f.provider_sk) == prov.get(nk(r.ProviderID))
        assert nk(f.procedure_sk) == proc.get(nk(r.ProcedureCode))
        assert nk(f.service_date_sk) == (day.get(r.ServiceDate) if nk(r.ServiceDate) is not None else None)


def test_claim_fact_keys_and_numbering(spark, sf0001):
    fc = warehouse.fact_claims(spark, sf0001).toPandas()
    assert sorted(fc.claim_sk) == list(range(1, len(fc) + 1))
    order = fc.sort_values("claim_sk")
    keys = list(zip(order.source.fillna("￿"), order.ClaimID.fillna("￿"), order.file_name, order.line_no))
    assert keys == sorted(keys)


def test_scorecard_matches_pandas(spark, sf0001):
    got = {(r["table_name"], r["column_name"]): (r["rows"], r["nulls"], r["blanks"], r["distinct_values"])
           for r in reports.data_quality_scorecard(spark, sf0001).collect()}
    for table in ("patients_a", "patients_b", "transactions_a", "transactions_b"):
        pdf = pd.read_parquet(f"{sf0001}/{table}.parquet")
        for c in pdf.columns:
            s = pdf[c]
            blanks = int(s.dropna().map(lambda v: isinstance(v, str) and v.strip() == "").sum()) \
                if s.dtype == object else 0
            want = (len(pdf), int(s.isna().sum()), blanks, int(s.dropna().nunique()))
            assert got[(table, c)] == want, (table, c)

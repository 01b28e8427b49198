"""JDBC extracts against an in-process Derby database."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from medledger.constants import TRANSACTION_COLUMNS
from medledger.plans import transactions
from medledger.sources import jdbc
from medledger.sources.landing import read_landing

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _load(spark, data_dir):
    # Spark creates the tables with quoted, case-kept column names.
    url = f"jdbc:derby:memory:ml{uuid.uuid4().hex[:8]};create=true"
    for table, name in (("transactions_a", "TX_A"), ("transactions_b", "TX_B"), ("patients_a", "PAT_A"),
                        ("patients_b", "PAT_B")):
        read_landing(spark, data_dir, table).write.jdbc(url, name, mode="overwrite", properties=DRIVER)
    return {
        "hospital_a": jdbc.JdbcSource(url, DRIVER, "PAT_A", "TX_A", transactions_split=jdbc.Split(predicates=[
            '"ProcedureCode" < 50000', '"ProcedureCode" >= 50000', '"ProcedureCode" IS NULL'])),
        "hospital_b": jdbc.JdbcSource(url, DRIVER, "PAT_B", "TX_B", transactions_split=jdbc.Split(
            '"ProcedureCode"', 0, 100000, 4)),
    }


def test_jdbc_extracts_equal_the_parquet_extracts(spark, sf0001):
    sources = _load(spark, sf0001)
    lo, hi = dt.date(2023, 1, 1), dt.date(2023, 6, 30)
    got = jdbc.extract_transactions(spark, sources, lo, hi)
    want = transactions.transaction_extract(spark, sf0001, lo, hi)
    key = lambda df: {(r["source"], r["TransactionID"]): tuple(r) for r in df.select(*want.columns).collect()}
    assert key(got) == key(want)
    pushed = jdbc.raw_transactions(spark, sources, F.col("ServiceDate").between(F.lit(lo), F.lit(hi)))
    plan = pushed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ServiceDate" in plan.split("PushedFilters")[1][:400]
    pats = jdbc.extract_patients(spark, sources)
    assert pats.count() == read_landing(spark, sf0001, "patients_a").count() + \
        read_landing(spark, sf0001, "patients_b").count()
    assert set(TRANSACTION_COLUMNS) <= set(got.columns)

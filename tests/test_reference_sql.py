"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from medledger.plans import (approximate, care, claims, history, incremental, matching, models, patients, payments, submission,
                             reports, transactions, warehouse)
from medledger.plans.sql import all_sql

from .compare import assert_same_rows, duck
from .conftest import data_root

JOBS = {}
for module in (approximate, care, claims, history, incremental, matching, models, patients, payments, reports, submission,
               transactions, warehouse):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            JOBS.setdefault(name, fn)

SQL = all_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data, name):
    path, con = data
    assert name in JOBS, f"no job named {name}"
    assert_same_rows(JOBS[name](spark, path), SQL[name], path, con)

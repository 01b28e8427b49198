"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file here is the reference for the job of that name,
written against the landing tables registered as views under their names.
Shared common table expressions live in ``_<name>.cte`` files; a line
``-- with: a, b`` at the top of a query pulls them in, in that order.
Tests run these with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(__file__)


def _cte(name: str) -> str:
    with open(os.path.join(_DIR, f"_{name}.cte"), encoding="utf-8") as f:
        return f.read().strip().rstrip(",")


def render(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- with:"):
        names = [n.strip() for n in lines[0][len("-- with:"):].split(",") if n.strip()]
        body = "\n".join(lines[1:]).strip()
        ctes = ",\n".join(_cte(n) for n in names)
        if body.upper().startswith("WITH "):
            return f"WITH {ctes},\n{body[5:]}"
        return f"WITH {ctes}\n{body}"
    return text.strip()


def query_sql(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return render(f.read())


def all_sql() -> dict[str, str]:
    """Every job with reference SQL, by job name."""
    out = {}
    for fn in sorted(os.listdir(_DIR)):
        if fn.endswith(".sql"):
            out[fn[:-4]] = query_sql(fn[:-4])
    return out

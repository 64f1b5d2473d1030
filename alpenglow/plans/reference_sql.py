"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes one query's result from the raw tables (registered
as views under their own names).  A file may read another query's result by that query's
name; :func:`reference_sql` inlines such dependencies as common table expressions, so
every returned statement reads raw tables only.  The statements are written for DuckDB
and serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _dependencies(name: str, names: list[str]) -> list[str]:
    body = "\n".join(line for line in _text(name).splitlines()
                     if not line.lstrip().startswith("--"))
    return [n for n in names if n != name and re.search(rf"\b{re.escape(n)}\b", body)]


def reference_sql(name: str) -> str:
    """The statement for ``name`` with its dependencies inlined, reading raw tables only."""
    names = available()
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _dependencies(n, names):
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    main = _text(name).strip().rstrip(";")
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{main}\n)"


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in available()}

"""Reference SQL (DuckDB dialect) stating what a query returns, one ``.sql`` file per query.

The files live in ``jobmart/plans/sql`` and read the delivered tables as views
under their own names.  Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    folder = resources.files("jobmart.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}

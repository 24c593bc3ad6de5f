"""Independent SQL statements of some queries' results.

Each ``.sql`` file beside a query's code computes that query's result from the
landed tables (registered as views under their table names) with DuckDB, by a
different method than the Spark job. The file name is the query name.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("ironledger.operators", "ironledger.plans")


def reference_queries() -> dict[str, str]:
    out = {}
    for package in SQL_PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return out

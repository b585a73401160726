"""The data products: warehouse marts, ID cards, the claim backfill, reports and the audit log.

Beside the modules lie ``<name>.sql`` files: the result of a query restated in plain SQL over
the stored tables (registered as views under their table names), written with straightforward
joins, correlated subqueries and window functions rather than following the Spark plan. They
serve as an independent statement of what the query returns and are used by the test suite.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries with a plain-SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )

"""Reference SQL definitions of the queries.

A query `f` is defined by the file `f.sql` next to its module, written in DuckDB SQL over a
snapshot's four tables. The SQL favours clarity over performance, and the tests validate the
Spark results against it. Approximate queries and models have no reference SQL.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# CTEs shared by several definitions, in dependency order: each may reference earlier ones.
_SHARED_CTES = ("parsed_messages", "first_users", "user_quotas", "handover_events")
_SHARED_CTE_DIR = Path(__file__).parent / "operators"


def with_shared_ctes(sql: str) -> str:
    """Make a statement self-contained by prepending the shared CTEs it references."""
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", sql):
            body = (_SHARED_CTE_DIR / f"{name}.sql").read_text(encoding="utf-8")
            sql = f"WITH {name} AS MATERIALIZED (\n{body})\nSELECT * FROM (\n{sql}\n)"
    return sql


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None

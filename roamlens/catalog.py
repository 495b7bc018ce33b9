"""Registry of the queries that run on a snapshot directory, and their reference SQL.

Each package defines its queries in `queries.py`. If a query can be expressed in SQL, the adjacent
`sql/<name>.sql` file holds a straightforward implementation that is not optimized for scale. These
files target DuckDB; they document the queries, and the tests compare both implementations.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "events",
    "plans",
    "visits",
    "mobility",
    "zones",
    "social",
    "streaming",
    "models",
)

# In the SQL files, km(a, b) expands to the distance between two rows that have `lat` and `lon`.
_HAVERSINE_KM_SQL = (
    r"(2 * 6371 * asin(sqrt(least(1, greatest(0, sin((radians(\2.lat) - radians(\1.lat)) / 2) ** 2"
    r" + cos(radians(\1.lat)) * cos(radians(\2.lat))"
    r" * sin((radians(\2.lon) - radians(\1.lon)) / 2) ** 2)))))"
)


def queries() -> dict[str, Query]:
    """Discover the query functions whose first parameters are (spark, folder), keyed by name."""
    modules = [
        import_module(f"roamlens.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the snapshot tables, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not (sql_file and sql_file.is_file()):
        return None
    return prepend_shared_definitions(sql_file.read_text(encoding="utf-8"))


def prepend_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions in `terms.sql` to a statement and expand `km(a, b)` macros."""
    shared_sql = (resources.files("roamlens") / "terms.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\bkm\((\w+), (\w+)\)",
        _HAVERSINE_KM_SQL,
        f"{shared_sql}\nSELECT * FROM (\n{statement}\n)",
    )

"""Registry of named queries over a directory of Parquet tables, and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_PACKAGES = ("spindlewatch.plans", "spindlewatch.streaming")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a ``(spark, data_dir)`` function under its own name and return it unchanged."""
    _queries[function.__name__] = function
    return function


def get_queries() -> dict[str, Query]:
    """Discover all queries in the library and return them keyed by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def load_reference_sql(function: Query) -> str | None:
    """Load the DuckDB SQL that independently computes a query's expected result.

    The SQL file is named after the query, is located next to its module, and may use the CTEs in
    ``plans/usable_rows.sql``. Returns None for queries that have no SQL equivalent.
    """
    package = inspect.getmodule(function).__package__
    sql_file = resources.files(package) / f"{function.__name__}.sql"
    if not sql_file.is_file():
        return None
    cte_file = resources.files("spindlewatch.plans") / "usable_rows.sql"
    return (
        f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
    )

"""Look up this package's queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobledger.queries import (
    documents,
    duplicates,
    estimates,
    history,
    ingest,
    listings,
    maintenance,
    messages,
    publish,
    reconcile,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    ingest,
    publish,
    reconcile,
    messages,
    streams,
    upkeep,
    maintenance,
    documents,
)
_REPORT_MODULES = (duplicates, history, listings, estimates)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES + _REPORT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and inspect.getmodule(member) is module
        if not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

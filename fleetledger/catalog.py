"""Look up the built-in queries by name and load their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from fleetledger.plans.drift import queries as drift
from fleetledger.plans.fleet import queries as fleet
from fleetledger.plans.inventory import queries as inventory
from fleetledger.plans.merge_requests import queries as merge_requests
from fleetledger.plans.mining import queries as mining
from fleetledger.plans.quality import queries as quality
from fleetledger.plans.relational import queries as relational
from fleetledger.plans.timeline import queries as timeline
from fleetledger.streaming import queries as streaming

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    inventory,
    relational,
    drift,
    quality,
    fleet,
    timeline,
    mining,
    merge_requests,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query, name: str | None = None) -> str | None:
    """Return the equivalent DuckDB SQL over the input tables, or None if the query has no SQL equivalent.

    The SQL favors readability over speed and serves as an independent check. ``{{name}}`` is a
    placeholder for the shared subquery ``plans/sql/name.sql``. If ``name`` is given, load that file
    from the query's ``sql`` directory instead; it covers the deterministic part of the result.
    """
    sql_file = (
        files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{name or query.__name__}.sql"
    )
    return (
        expand_subqueries(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its shared subquery."""

    def load_subquery(match: re.Match) -> str:
        sql_file = files("fleetledger.plans") / "sql" / f"{match[1]}.sql"
        return f"(\n{expand_subqueries(sql_file.read_text(encoding='utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)

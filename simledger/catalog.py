"""Job discovery and the reference SQL that defines each job's expected output."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from simledger import plans
from simledger.plans import (
    billing,
    costing,
    duplicates,
    end_to_end,
    estimates,
    history,
    inspection,
    loading,
    predictions,
    quality,
    streams,
    subscribers,
    usage,
)

Job = Callable[..., DataFrame]

_MODULES = (
    end_to_end,
    loading,
    usage,
    duplicates,
    costing,
    billing,
    quality,
    history,
    inspection,
    subscribers,
    streams,
    estimates,
    predictions,
)
_SQL = resources.files(plans) / "sql"


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in ``plans`` with a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and "spark" in inspect.signature(function).parameters
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default parameters, or None if there is none.

    The query reads raw feeds from views of the same name and favours clarity over scalability.
    """
    sql_file = _SQL / f"{job.__name__}.sql"
    return prepend_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def prepend_shared_ctes(query: str) -> str:
    """Prepend the CTEs in ``shared_steps.sql`` to a query that references them."""
    return f"{(_SQL / 'shared_steps.sql').read_text()}SELECT * FROM (\n{query}\n)"

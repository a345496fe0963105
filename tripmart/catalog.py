"""Query registry used by the CLI and the tests to look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmart.plans.audits import queries as audits
from tripmart.plans.disputes import queries as disputes
from tripmart.plans.fraud import queries as fraud
from tripmart.plans.history import queries as history
from tripmart.plans.ingest import queries as ingest
from tripmart.plans.mart import queries as mart
from tripmart.plans.models import queries as models
from tripmart.plans.network import queries as network
from tripmart.plans.sales import queries as sales
from tripmart.plans.steps import ingest as ingest_steps
from tripmart.plans.steps import mart as mart_steps
from tripmart.plans.steps import tables as table_steps
from tripmart.streaming import queries as streaming

_MODULES = (
    ingest,
    mart,
    history,
    audits,
    disputes,
    fraud,
    sales,
    network,
    models,
    streaming,
    table_steps,
    ingest_steps,
    mart_steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"].startswith("DataFrame")
    }

"""Every ready-made query by name. Each takes a session and a folder of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import fillgauge.audits.queries
import fillgauge.benchmarks.queries
import fillgauge.estimates.queries
import fillgauge.loads.queries
import fillgauge.market.queries
import fillgauge.models.queries
import fillgauge.plans.queries
import fillgauge.plans.stages
import fillgauge.scorecards.queries
import fillgauge.streaming.queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    fillgauge.plans.queries,
    fillgauge.loads.queries,
    fillgauge.audits.queries,
    fillgauge.scorecards.queries,
    fillgauge.benchmarks.queries,
    fillgauge.market.queries,
    fillgauge.estimates.queries,
    fillgauge.models.queries,
    fillgauge.streaming.queries,
    fillgauge.plans.stages,
)


def get_all_queries() -> dict[str, Query]:
    """The public functions of the query modules."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

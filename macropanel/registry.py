"""Every named query: a function of a session and a folder of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from macropanel.models import queries as models
from macropanel.plans.intake import queries as intake
from macropanel.plans.rates import queries as rates
from macropanel.plans.report import queries as report
from macropanel.plans.report import step_queries as report_steps
from macropanel.plans.revisions import queries as revisions
from macropanel.plans.runs import queries as runs
from macropanel.plans.series import queries as series
from macropanel.sources import queries as sources
from macropanel.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    report,
    report_steps,
    sources,
    intake,
    revisions,
    series,
    rates,
    runs,
    streaming,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

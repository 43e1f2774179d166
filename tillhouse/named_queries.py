"""Registry of predefined queries. Each takes a SparkSession and a source directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = [
    "plans.staging.queries",
    "plans.dimensional.queries",
    "plans.settlement.queries",
    "plans.extraction.queries",
    "plans.exports.queries",
    "plans.catalogue.queries",
    "plans.orders.queries",
    "plans.customers.queries",
    "plans.privacy.queries",
    "plans.bonuses.queries",
    "plans.audits.queries",
    "plans.reports.queries",
    "plans.models.queries",
    "plans.inspection.reading",
    "plans.inspection.parsing",
    "plans.inspection.resolving",
    "streaming.queries",
]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"tillhouse.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry of all queries that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import queries as audits
from tallyhouse.learning import queries as learning
from tallyhouse.linking import queries as linking
from tallyhouse.plans import queries as plans
from tallyhouse.reports import queries as reports
from tallyhouse.rules import queries as rules

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (reports, audits, rules, linking, learning, plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def parse_query_arguments(
    query_name: str, raw_args: Iterable[tuple[str, str]]
) -> dict[str, object]:
    """Parse (name, value) strings into a query's keyword arguments, rejecting unknown names."""
    _, _, *optional_params = inspect.signature(QUERIES[query_name]).parameters.values()
    type_parsers = {int: int, date: date.fromisoformat}
    parsers = {
        param.name: type_parsers.get(param.annotation, str) for param in optional_params
    }
    arguments = dict(raw_args)
    if unknown := arguments.keys() - parsers.keys():
        raise ValueError(
            f"{query_name} has no parameter {min(unknown)}; it takes {list(parsers)}"
        )
    return {name: parsers[name](value) for name, value in arguments.items()}

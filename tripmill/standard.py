"""Discover the standard queries of all subject areas and run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.analytics import queries as analytics
from tripmill.plans.movies import queries as movies
from tripmill.plans.operational import queries as operational
from tripmill.plans.rides import queries as rides
from tripmill.plans.warehouse import queries as warehouse
from tripmill.streaming import queries as streams


def _flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, got {text!r}")
    return text == "true"


# String parsers, keyed by the type of a parameter's default. Other parameters are passed as strings.
_PARAMETER_PARSERS = {
    bool: _flag,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda days: timedelta(days=float(days)),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (rides, operational, analytics, warehouse, movies, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_parameter_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    _spark, _data_dir, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def describe_queries() -> str:
    """Return help text listing each query's name, parameters and docstring summary."""
    lines = []
    for name, query in discover_queries().items():
        lines.append(
            " ".join(
                [
                    name,
                    *(f"[{parameter}]" for parameter in _get_parameter_defaults(query)),
                ]
            )
        )
        lines.append(f"    {query.__doc__.splitlines()[0]}")
    return "\n".join(lines)


def run_query(
    spark: SparkSession, data_dir: str, name: str, parameters: Mapping[str, str]
) -> DataFrame:
    """Run a query with string parameters. Dates and timestamps use ISO format; durations are in days."""
    query = discover_queries()[name]
    defaults = _get_parameter_defaults(query)
    if unknown := sorted(parameters.keys() - defaults.keys()):
        raise ValueError(f"{name} has no parameter {', '.join(unknown)}")
    kwargs = {
        key: _PARAMETER_PARSERS.get(type(defaults[key]), str)(text)
        for key, text in parameters.items()
    }
    return query(spark, data_dir, **kwargs)

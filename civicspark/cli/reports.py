"""Read-only query and reporting commands."""

from __future__ import annotations

import inspect
import typing
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from civicspark.cli.options import (
    DAYS,
    OUTPUT,
    WAREHOUSE,
    day_range,
    write_or_show,
    option,
)
from civicspark.days import DayRange
from civicspark.plans import dashboards
from civicspark.queries.catalog import all_queries
from civicspark.warehouse import Warehouse

# Converters from CLI strings to query parameter values, keyed by type annotation.
_CONVERTERS = {
    int: int,
    DayRange | None: day_range,
    Sequence[str]: lambda text: text.split(","),
}


def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the predefined queries with their parameters."""
    for name, query in sorted(all_queries().items()):
        parameters = ", ".join(_parameters(query))
        print(f"{name}({parameters})\n    {inspect.getdoc(query).splitlines()[0]}")


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a warehouse or a directory of input tables."""
    query = all_queries()[args.name]
    converters = _parameters(query)
    kwargs = {"now": args.now} if "now" in inspect.signature(query).parameters else {}
    for setting in args.settings:
        name, _, text = setting.partition("=")
        if name not in converters:
            raise ValueError(
                f"{args.name} has no parameter {name!r}, only {list(converters)}"
            )
        kwargs[name] = converters[name](text)
    write_or_show(query(spark, args.folder, **kwargs), args.output)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build all incident dashboard panels from a single scan of the published fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    panels = dashboards.build_incident_dashboard(
        warehouse, args.now.date(), args.days, args.borough
    )
    for name, panel in panels.items():
        print(name)
        write_or_show(panel, args.output and f"{args.output}/{name}")


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement with each warehouse table registered as a view of the same name."""
    Warehouse(spark, args.warehouse).create_views()
    write_or_show(spark.sql(args.statement), args.output)


def _parameters(query: Callable[..., object]) -> dict[str, Callable[[str], object]]:
    return {
        name: _CONVERTERS.get(type_hint, str)
        for name, type_hint in typing.get_type_hints(query).items()
        if name not in ("spark", "folder", "now", "return")
    }


COMMANDS = {
    "queries": (list_queries,),
    "query": (
        run_query,
        option(
            "name",
            "one of those that 'queries' lists",
            choices=all_queries(),
            metavar="name",
        ),
        option("folder", "a warehouse, or a folder of input tables"),
        option("settings", "the query's parameters", nargs="*", metavar="NAME=VALUE"),
        OUTPUT,
    ),
    "dashboard": (
        dashboard,
        WAREHOUSE,
        DAYS,
        option("--borough", "only this borough"),
        OUTPUT,
    ),
    "sql": (run_sql, WAREHOUSE, option("statement", "the SQL to run"), OUTPUT),
}

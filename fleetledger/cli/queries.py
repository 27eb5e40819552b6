"""CLI commands for running the built-in queries and inspecting the tables in a store."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetledger.catalog import Query, all_queries
from fleetledger.cli.common import (
    AddParser,
    add_command,
    add_key_value_option,
    print_json,
)
from fleetledger.sinks.store import Store


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "query", query)
    parser.add_argument("name", nargs="?", choices=all_queries(), metavar="NAME")
    parser.add_argument("--data", help="the folder of input tables")
    add_key_value_option(
        parser, "--set", "OPTION=VALUE", "one of the query's own options"
    )
    _add_output_options(parser)

    parser = add_command(add_parser, "table", table)
    parser.add_argument("name", nargs="?", metavar="NAME")
    parser.add_argument("--store", required=True)
    _add_output_options(parser)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a folder of input tables, or list the queries if no name is given."""
    queries = all_queries()
    if not args.name:
        for name, query_fn in queries.items():
            options = " ".join(
                f"{option}={default}"
                for option, default in _get_parameter_defaults(query_fn).items()
            )
            print(f"{name} {options}\n    {query_fn.__doc__.splitlines()[0]}")
        return
    if not args.data:
        raise ValueError("a query needs --data")
    query_fn = queries[args.name]
    _write_or_show(
        query_fn(
            spark,
            args.data,
            **{
                name: _parse_option_value(query_fn, name, text)
                for name, text in args.set
            },
        ),
        args,
    )


def table(spark: SparkSession, args: Namespace) -> None:
    """Show or export a table from a store, or list the tables and unused folders if no name is given."""
    store = Store(spark, args.store)
    if not args.name:
        print_json(
            {"tables": store.tables(), "retired_folders": store.retired_folders()}
        )
    elif args.name in store.tables():
        _write_or_show(store.read(args.name), args)
    else:
        raise ValueError(f"no table {args.name}; the store has {store.tables()}")


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", metavar="FOLDER", help="write all rows as Parquet to this new folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print otherwise",
    )


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(args.show, truncate=60)


def _get_parameter_defaults(query_fn: Query) -> dict[str, Any]:
    parameters = signature(query_fn).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_option_value(query_fn: Query, name: str, text: str) -> Any:
    """Parse numeric and boolean options as JSON. Other options stay strings, with an empty string meaning None."""
    defaults = _get_parameter_defaults(query_fn)
    if name not in defaults:
        raise ValueError(
            f"{query_fn.__name__} has no option {name}; it has {list(defaults)}"
        )
    return (
        json.loads(text.lower())
        if isinstance(defaults[name], int | float)
        else text or None
    )

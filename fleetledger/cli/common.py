"""Helpers shared by the CLI commands."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Mapping

AddParser = Callable[..., argparse.ArgumentParser]


def add_command(
    add_parser: AddParser, name: str, handler: Callable
) -> argparse.ArgumentParser:
    """Register a subcommand that calls ``handler(spark, args)``, using the handler's docstring as help text."""
    parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
    parser.set_defaults(run=handler)
    return parser


def add_key_value_option(
    parser: argparse.ArgumentParser, option: str, metavar: str, help_text: str
) -> None:
    """Add a repeatable ``NAME=VALUE`` option."""
    parser.add_argument(
        option,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def print_json(report: Mapping) -> None:
    print(json.dumps(report, indent=2, ensure_ascii=False))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value

"""Expose each job function as a CLI subcommand with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_type_hints

from wiresift.cli import documents, logs, metrics
from wiresift.session import build_session

COMMANDS = (*logs.COMMANDS, *documents.COMMANDS, *metrics.COMMANDS)

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wiresift").setLevel(logging.INFO)
    command(build_session(f"wiresift {command.__name__}"), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "wiresift", description="Network-telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), command
        )
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``1h`` or ``7d``."""
    if not re.fullmatch(r"\d+[smhd]", text):
        raise ValueError(text)
    return timedelta(**{_UNITS[text[-1]]: int(text[:-1])})


def pair(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


_OPTION_STYLES: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": instant, "metavar": "TIME"},
    timedelta: {"type": duration, "metavar": "SPAN"},
    Sequence[str]: {"nargs": "+", "metavar": "NAME"},
    Sequence[tuple[str, str]]: {"type": pair, "nargs": "+", "metavar": "NAME=VALUE"},
}


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    """Add required parameters as positional arguments and those with defaults as options."""
    parser.set_defaults(command=command)
    type_hints = get_type_hints(command)
    _spark, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        arg_type = type_hints[parameter.name]
        default = parameter.default
        arg_type = (
            get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
        )
        kwargs = _OPTION_STYLES.get(arg_type, {"type": arg_type})
        if default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )

"""Argument definitions and parsers shared by the CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date, datetime

from tallyspark.cli.inputs import add_input_override_args
from tallyspark.functions.dates import REPORT_DATE_STRFTIME
from tallyspark.scope import DateRange, utc_today
from tallyspark.sinks.folder import Folder
from tallyspark.sources.tables import Tables

Command = Callable[[Namespace, Tables, Folder], int]


class InvalidArgumentsError(Exception):
    """Raised when arguments parse successfully but cannot be used to run a job."""


def iso_date(text: str) -> date:
    return _parse_strict_date(text, "%Y-%m-%d", "yyyy-MM-dd")


def us_date(text: str) -> date:
    return _parse_strict_date(text, REPORT_DATE_STRFTIME, "MM/dd/yyyy")


def tenant_ids(text: str) -> tuple[int, ...]:
    return tuple(int(part) for part in text.split(",") if part.strip())


def int_at_least(minimum: int) -> Callable[[str], int]:
    def whole_number(text: str) -> int:
        if int(text) < minimum:
            raise ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return whole_number


def share(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError("must lie from 0 to 1")
    return float(text)


def add_command(
    subparsers, name: str, run: Command, other_inputs: bool = True
) -> ArgumentParser:
    """Add a subcommand with the common arguments, using the docstring of `run` as help text."""
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="folder for results; keep it from run to run"
    )
    parser.add_argument(
        "--report-day",
        type=iso_date,
        default=utc_today(),
        help="the day to treat as today, yyyy-MM-dd (default: today in UTC)",
    )
    if other_inputs:
        add_input_override_args(parser)
    return parser


def add_date_range_args(
    parser: ArgumentParser, parse_date: Callable[[str], date], required: bool = False
) -> None:
    display_format = "MM/dd/yyyy" if parse_date is us_date else "yyyy-MM-dd"
    parser.add_argument(
        "--start-date",
        type=parse_date,
        required=required,
        help=f"first day, {display_format}",
    )
    parser.add_argument(
        "--end-date",
        type=parse_date,
        required=required,
        help=f"last day, {display_format}",
    )


def get_date_range(args: Namespace) -> DateRange | None:
    if args.start_date is None and args.end_date is None:
        return None
    if args.start_date is None or args.end_date is None:
        raise InvalidArgumentsError("give both --start-date and --end-date, or neither")
    try:
        return DateRange(args.start_date, args.end_date)
    except ValueError as exc:
        raise InvalidArgumentsError(exc) from None


def _parse_strict_date(text: str, pattern: str, display_format: str) -> date:
    try:
        parsed_date = datetime.strptime(text, pattern).date()
    except ValueError:
        parsed_date = None
    if parsed_date is None or parsed_date.strftime(pattern) != text:
        raise ArgumentTypeError(f"{text!r} is not a date written {display_format}")
    return parsed_date

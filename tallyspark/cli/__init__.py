"""CLI with one subcommand per job. Each returns a code from `tallyspark.exit_codes`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyspark.cli import data_commands, report_commands, verify_commands
from tallyspark.cli.arguments import InvalidArgumentsError
from tallyspark.cli.inputs import load_input_tables
from tallyspark.exit_codes import CRASHED, INVALID_ARGUMENTS
from tallyspark.session import build_session
from tallyspark.sinks.folder import Folder

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyspark",
        description="Reconcile tenants' orders, watch their feeds and bill them by revenue.",
        epilog="Exit codes: 0 all in order, 1 findings, 2 rejected arguments, 3 crashed.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command_module in (verify_commands, report_commands, data_commands):
        command_module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyspark").setLevel(logging.INFO)
    try:
        spark = spark or build_session()
        return args.run(args, load_input_tables(spark, args), Folder(spark, args.out))
    except InvalidArgumentsError as exc:
        print(f"tallyspark {args.command}: {exc}", file=sys.stderr)
        return INVALID_ARGUMENTS
    except Exception:
        # An uncaught exception exits with 1, which a scheduler would interpret as FINDINGS.
        log.exception("tallyspark %s crashed", args.command)
        return CRASHED

"""Resolve input tables and source overrides from CLI arguments."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace

from pyspark.sql import SparkSession

from tallyspark.sinks.folder import Folder
from tallyspark.sources.drop_files import read_drop_files
from tallyspark.sources.schemas import INITIAL, SCHEMAS, UPDATED
from tallyspark.sources.tables import Tables, read_catalog_table
from tallyspark.sources.tenant_tables import mark_missing_tables, read_tenant_tables


def add_input_override_args(parser: ArgumentParser) -> None:
    """Add options for reading input tables from sources other than `--data`.

    A command can limit drop file reads to a date range by setting its `snapshot_days` default.
    """
    parser.set_defaults(snapshot_days=lambda _args, _out: None)
    group = parser.add_argument_group("inputs from elsewhere than --data")
    group.add_argument(
        "--table",
        type=_parse_named_source,
        action="append",
        metavar="NAME=TABLE",
        help="read an input from a table of any catalog that Spark knows; may be repeated",
    )
    group.add_argument(
        "--tenant-tables",
        type=_parse_named_source,
        action="append",
        metavar="NAME=PREFIX",
        help="read an input from one folder per tenant, named PREFIX<client_id>; may be repeated",
    )
    for feed in (INITIAL, UPDATED):
        group.add_argument(
            f"--{feed}",
            metavar="ROOT",
            help=f"read the {feed} drops from ROOT/tenant/yyyy/MM/dd",
        )


def get_drop_roots(args: Namespace) -> dict[str, str]:
    return {feed: root for feed in (INITIAL, UPDATED) if (root := vars(args).get(feed))}


def load_input_tables(spark: SparkSession, args: Namespace) -> Tables:
    options = vars(args)
    overrides = {
        name: read_catalog_table(spark, name, table)
        for name, table in options.get("table") or ()
    }
    if roots := get_drop_roots(args):
        date_range = args.snapshot_days(args, Folder(spark, args.out))
        overrides["order_drops"] = read_drop_files(
            spark, roots, date_range, options.get("tenant")
        )

    tables = Tables(spark, args.data, overrides)
    for name, prefix in options.get("tenant_tables") or ():
        tenant_overrides = {
            name: read_tenant_tables(spark, name, prefix),
            "tenants": mark_missing_tables(tables["tenants"], name, prefix),
        }
        tables = tables.with_overrides(**tenant_overrides)
    return tables


def _parse_named_source(text: str) -> tuple[str, str]:
    name, _, source = text.partition("=")
    if name not in SCHEMAS or not source:
        raise ArgumentTypeError(
            f"write NAME=SOURCE, where NAME is one of {', '.join(SCHEMAS)}"
        )
    return name, source

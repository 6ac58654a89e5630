"""CLI commands for feed freshness, billing, models and ad hoc queries."""

import inspect
from argparse import ArgumentTypeError, Namespace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from tallyspark import plans
from tallyspark.cli.arguments import (
    InvalidArgumentsError,
    add_command,
    add_date_range_args,
    int_at_least,
    get_date_range,
    iso_date,
    us_date,
)
from tallyspark.exit_codes import FINDINGS, OK
from tallyspark.functions.tiers import DEFAULT_PRICES, PriceList
from tallyspark.jobs import estimates
from tallyspark.jobs.billing import run_billing
from tallyspark.jobs.freshness import run_feed_check
from tallyspark.operators.billing import DEFAULT_DAYS_AHEAD, report_totals
from tallyspark.operators.freshness import (
    FEEDS,
    NO_DATA,
    SHORT_WINDOW_DAYS,
    summary_column,
)
from tallyspark.operators.sketches import MAX_SPAN_DAYS
from tallyspark.plans.period import DEFAULT_PERIOD, MIN_PERIOD_DAYS, Period
from tallyspark.scope import DateRange
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.tables import Tables


def register(subparsers) -> None:
    parser = add_command(subparsers, "freshness", freshness)
    parser.add_argument("feed", choices=FEEDS)
    parser.add_argument(
        "--date", type=us_date, help="last day, MM/dd/yyyy (default: yesterday)"
    )

    parser = add_command(subparsers, "billing", billing)
    parser.add_argument(
        "--days-ahead",
        type=int_at_least(1),
        default=DEFAULT_DAYS_AHEAD,
        help="reprice subscriptions that renew within this many days (default: %(default)s)",
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="mark tier changes as not to apply"
    )
    parser.add_argument(
        "--prices",
        type=_load_price_list,
        default=DEFAULT_PRICES,
        metavar="FILE",
        help="JSON with tiers, bounds, special_bounds and price_ids (default: the built-in list)",
    )

    parser = add_command(subparsers, "fit", fit)
    parser.add_argument("model", choices=["volume", "risk", "tolerance"])
    add_date_range_args(parser, iso_date, required=True)

    add_date_range_args(add_command(subparsers, "sketch", sketch), iso_date)

    parser = add_command(subparsers, "query", query, other_inputs=False)
    parser.add_argument(
        "name", choices=sorted(plans.catalog()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--days",
        type=int_at_least(MIN_PERIOD_DAYS),
        default=DEFAULT_PERIOD.length,
        help="days of history up to the report day (default: %(default)s)",
    )
    parser.add_argument(
        "--stored",
        action="store_true",
        help="answer from what trailing or sketch has written under --out, and read no input",
    )


def freshness(args: Namespace, tables: Tables, out: Folder) -> int:
    """Check a feed's freshness for every active tenant and write the reports."""
    end_date = args.date or args.report_day - timedelta(days=1)
    report_df = run_feed_check(tables, args.feed, end_date, out)
    is_stale = F.col(summary_column(args.feed, SHORT_WINDOW_DAYS)) == NO_DATA
    tenant_count, stale_count = report_df.agg(
        F.count("*"), F.count_if(is_stale)
    ).first()
    print(
        f"{stale_count} of {tenant_count} active tenant(s) had no {args.feed} for {SHORT_WINDOW_DAYS} days"
    )
    return FINDINGS if stale_count else OK


def billing(args: Namespace, tables: Tables, out: Folder) -> int:
    """Write the revenue report, board updates and tier changes."""
    report_df = run_billing(
        tables, args.report_day, out, args.days_ahead, args.dry_run, args.prices
    )
    totals = report_totals(report_df).first()
    print(
        f"{totals.subscriptions} subscription(s), total revenue ${totals.total_revenue:,.2f}"
    )
    return OK


def fit(args: Namespace, tables: Tables, out: Folder) -> int:
    """Train a model on data up to the end date, save it and apply it to later dates."""
    training_range = get_date_range(args)
    if args.model == "volume":
        result_df = estimates.forecast_volumes(tables, training_range, out)
    elif args.model == "risk":
        result_df = estimates.score_chargeback_risk(tables, training_range.end, out)
    else:
        date_range = DateRange(
            training_range.start, max(training_range.end, args.report_day)
        )
        result_df = estimates.calibrate_tolerances(
            tables, date_range, training_range.end, out
        )
    print(
        *StoredTable(out / f"{args.model}_results").replace(result_df).current_folders()
    )
    return OK


def sketch(args: Namespace, tables: Tables, out: Folder) -> int:
    """Refresh the distinct-order sketches for a date range (default: the last 60 days)."""
    date_range = get_date_range(args) or DateRange.ending(
        args.report_day, MAX_SPAN_DAYS
    )
    estimates.write_order_sketches(tables, date_range, out)
    return OK


def query(args: Namespace, tables: Tables, out: Folder) -> int:
    """Run a predefined query as of the report day and store the result."""
    query_fn = plans.catalog()[args.name]
    query_params = inspect.signature(query_fn).parameters
    options = (
        {"period": Period(args.report_day, args.days)}
        if "period" in query_params
        else {}
    )
    if args.stored:
        if "kept" not in query_params:
            raise InvalidArgumentsError(
                f"{args.name} cannot be answered from stored results"
            )
        options["kept"] = out
    try:
        result_df = query_fn(tables.spark, tables.folder, **options)
    except FileNotFoundError as exc:
        raise InvalidArgumentsError(exc) from None
    print(*StoredTable(out / args.name).replace(result_df).current_folders())
    return OK


def _load_price_list(path: str) -> PriceList:
    try:
        return PriceList.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as exc:
        raise ArgumentTypeError(f"{path} is no price list: {exc}") from None

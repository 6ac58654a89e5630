"""CLI commands that run reconciliation checks and produce a verdict per tenant and day."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.cli.arguments import (
    InvalidArgumentsError,
    add_command,
    add_date_range_args,
    int_at_least,
    get_date_range,
    iso_date,
    share,
    tenant_ids,
    us_date,
)
from tallyspark.exit_codes import FINDINGS, OK, INVALID_ARGUMENTS
from tallyspark.functions.tolerance import DEFAULT_TOLERANCE, Tolerance
from tallyspark.jobs import verification
from tallyspark.operators.checks import PASS
from tallyspark.operators.ratio_checks import RATIO_CHECKS
from tallyspark.operators.roster import get_tenants_to_check
from tallyspark.operators.sheets import CONSOLE_DECIMALS, format_for_console
from tallyspark.operators.verdict_reports import build_stage_report
from tallyspark.operators.verdict_summaries import status_counts
from tallyspark.scope import (
    DEFAULT_RETRIES,
    DEFAULT_TRAILING_DAYS,
    DEMO_TENANTS,
    SYSTEMS,
    TOTALS,
    DateRange,
    Scope,
)
from tallyspark.sinks.folder import Folder
from tallyspark.sources.schemas import TENANT_DAY_KEY
from tallyspark.sources.tables import Tables
from tallyspark.streaming.pages import with_stored_page_facts

ALL_SYSTEMS = "all"


def register(subparsers) -> None:
    for name, run in (
        ("trailing", trailing),
        ("scheduled", scheduled),
        ("report", report),
    ):
        parser = _add_reporting_command(subparsers, name, run)
        parser.add_argument(
            "--days",
            type=int_at_least(1),
            default=DEFAULT_TRAILING_DAYS,
            help="days up to yesterday, unless a range is given (default: %(default)s)",
        )
        add_date_range_args(parser, iso_date)
        if run is trailing:
            parser.add_argument(
                "--export", action="store_true", help="also write CSV sheets"
            )

    parser = _add_reporting_command(subparsers, "backfill", backfill)
    add_date_range_args(parser, iso_date, required=True)
    parser.add_argument(
        "--run-no", type=int, default=1, help="label for the rows of this run"
    )

    parser = _add_flag_update_command(subparsers, "daily", daily)
    parser.add_argument(
        "--system", default=ALL_SYSTEMS, help="a commerce system (default: all)"
    )
    _add_tolerance_args(parser)

    parser = _add_flag_update_command(subparsers, "ratio", ratio)
    parser.add_argument("--system", required=True, choices=list(RATIO_CHECKS))


def trailing(args: Namespace, tables: Tables, out: Folder) -> int:
    """Verify recent days and write results and digests without updating tenant flags."""
    scope = _require_tenants(tables, _build_reporting_scope(args))
    verdicts_df = verification.run_trailing(
        _resolve_incremental_tables(args, tables, out), scope, out, args.export
    )
    return _summarise_stage_verdicts(verdicts_df, args.show)


def scheduled(args: Namespace, tables: Tables, out: Folder) -> int:
    """Run the trailing check with exports, continuing with the other systems if one crashes."""
    scope = _require_tenants(tables, _build_reporting_scope(args))
    outcomes_df = verification.run_scheduled(
        _resolve_incremental_tables(args, tables, out), scope, out
    )
    if args.tenant is not None:
        # A single tenant is not expected to use every system.
        outcomes_df = outcomes_df.filter(F.col("exit_code") != INVALID_ARGUMENTS)
    outcomes_df.orderBy("crm_name").show()
    return outcomes_df.agg(F.max("exit_code")).first()[0]


def report(args: Namespace, tables: Tables, out: Folder) -> int:
    """Run the trailing check for one or all tenants and archive it as a numbered report."""
    scope = _require_tenants(tables, _build_reporting_scope(args))
    verdicts_df = verification.run_report(
        _resolve_incremental_tables(args, tables, out), scope, out
    )
    return _summarise_stage_verdicts(verdicts_df, args.show)


def backfill(args: Namespace, tables: Tables, out: Folder) -> int:
    """Backfill the verdict history for a date range, keeping one verdict per tenant and day."""
    scope = _require_tenants(tables, _build_reporting_scope(args))
    history_df = verification.run_backfill(
        _resolve_incremental_tables(args, tables, out), scope, out, args.run_no
    )
    is_current_run = scope.covers_verdicts() & (F.col("run_no") == args.run_no)
    return _summarise_verdicts(history_df.filter(is_current_run), args.show)


def daily(args: Namespace, tables: Tables, out: Folder) -> int:
    """Verify yesterday's data without retries and update each tenant's flag."""
    systems = None if args.system == ALL_SYSTEMS else (args.system,)
    scope = _require_tenants(tables, _build_flag_update_scope(args, systems))
    scope = replace(scope, tolerance=_build_tolerance(args))
    verdicts_df = verification.run_daily(tables, scope, out, args.dry_run, args.export)
    return _summarise_stage_verdicts(verdicts_df, args.show)


def ratio(args: Namespace, tables: Tables, out: Folder) -> int:
    """Check that a system's warehouse-to-source ratio is at least 0.9 and update tenant flags."""
    scope = _require_tenants(tables, _build_flag_update_scope(args, (args.system,)))
    now = None
    if args.system == TOTALS and not (args.date or args.start_date):
        # Depending on the time zone, local yesterday can be a day before or after UTC yesterday.
        scope = replace(scope, days=DateRange.ending(args.report_day, 3))
        now = datetime.combine(args.report_day, datetime.now(timezone.utc).timetz())
    verdicts_df = verification.run_ratio_check(
        tables, args.system, scope, out, args.dry_run, args.export, now
    )
    return _summarise_verdicts(verdicts_df, args.show)


def _add_verdict_command(subparsers, name: str, run) -> ArgumentParser:
    parser = add_command(subparsers, name, run)
    parser.add_argument(
        "--tenant", type=int, help="check only this tenant, even if it is inactive"
    )
    parser.add_argument(
        "--crm-id", type=int, help="only go by logins with this system id"
    )
    parser.add_argument(
        "--show",
        type=int_at_least(0),
        default=20,
        help="how many bad days to print; the results hold them all (default: %(default)s)",
    )
    return parser


def _add_reporting_command(subparsers, name: str, run) -> ArgumentParser:
    parser = _add_verdict_command(subparsers, name, run)
    parser.set_defaults(
        snapshot_days=lambda args, _out: _build_reporting_scope(args).snapshot_days
    )
    parser.add_argument(
        "--system", choices=[*SYSTEMS, ALL_SYSTEMS], default=ALL_SYSTEMS
    )
    parser.add_argument(
        "--exclude",
        type=tenant_ids,
        default=DEMO_TENANTS,
        help="tenants to skip, separated by commas (default: the demo accounts)",
    )
    parser.add_argument(
        "--retries",
        type=int_at_least(0),
        default=DEFAULT_RETRIES,
        help="further API attempts to accept for a day (default: %(default)s)",
    )
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="parse only the API calls that have landed since the last such run",
    )
    _add_tolerance_args(parser)
    return parser


def _add_tolerance_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mismatch-rate",
        type=share,
        default=DEFAULT_TOLERANCE.rate,
        help="the share of mismatched orders that is normal (default: %(default)s)",
    )
    parser.add_argument(
        "--mismatch-floor",
        type=int_at_least(0),
        default=DEFAULT_TOLERANCE.floor,
        help="the number of mismatched orders that always passes (default: %(default)d)",
    )


def _add_flag_update_command(subparsers, name: str, run) -> ArgumentParser:
    parser = _add_verdict_command(subparsers, name, run)
    parser.set_defaults(
        snapshot_days=lambda args, _out: _build_flag_update_scope(args).snapshot_days
    )
    parser.add_argument(
        "--date", type=us_date, help="one day, MM/dd/yyyy (default: yesterday)"
    )
    add_date_range_args(parser, us_date)
    parser.add_argument(
        "--dry-run", action="store_true", help="leave the flags as they are"
    )
    parser.add_argument("--export", action="store_true", help="also write CSV sheets")
    return parser


def _build_reporting_scope(args: Namespace) -> Scope:
    return Scope(
        days=get_date_range(args) or DateRange.before(args.report_day, args.days),
        report_day=args.report_day,
        systems=SYSTEMS if args.system == ALL_SYSTEMS else (args.system,),
        tenant=args.tenant,
        excluded=args.exclude,
        crm_id=args.crm_id,
        retries=args.retries,
        tolerance=_build_tolerance(args),
    )


def _build_tolerance(args: Namespace) -> Tolerance:
    return Tolerance(rate=args.mismatch_rate, floor=args.mismatch_floor)


def _build_flag_update_scope(
    args: Namespace, systems: tuple[str, ...] | None = None
) -> Scope:
    scope = replace(Scope.daily(args.report_day), systems=systems, tenant=args.tenant)
    date_range = get_date_range(args)
    if date_range and args.date:
        raise InvalidArgumentsError("give either --date or a range")
    if args.date:
        date_range = DateRange(args.date, args.date)
    return replace(scope, days=date_range or scope.days, crm_id=args.crm_id)


def _resolve_incremental_tables(args: Namespace, tables: Tables, out: Folder) -> Tables:
    if args.incremental and "api_pages" in tables.overrides:
        raise InvalidArgumentsError(
            "--incremental needs the API calls as files under --data"
        )
    return with_stored_page_facts(tables, out) if args.incremental else tables


def _require_tenants(tables: Tables, scope: Scope) -> Scope:
    """Fail fast if the scope matches no tenants, before any large table is read."""
    if not get_tenants_to_check(
        tables["tenants"], tables["crm_credentials"], scope
    ).isEmpty():
        return scope
    if scope.tenant in scope.excluded:
        raise InvalidArgumentsError(
            f"tenant {scope.tenant} is excluded; pass --exclude '' to check it"
        )
    default_prefix = "no active tenant that is not excluded has a"
    error_prefix = (
        default_prefix if scope.tenant is None else f"tenant {scope.tenant} has no"
    )
    raise InvalidArgumentsError(
        f"{error_prefix} login for {', '.join(scope.systems or ['any system'])}"
    )


def _summarise_stage_verdicts(verdicts_df: DataFrame, rows_to_show: int) -> int:
    stage_report_df = build_stage_report(
        verdicts_df, with_staging=True, decimals=CONSOLE_DECIMALS
    )
    return _summarise_verdicts(stage_report_df, rows_to_show)


def _summarise_verdicts(verdicts_df: DataFrame, rows_to_show: int) -> int:
    totals = verdicts_df.agg(
        F.count_distinct("client_id").alias("tenants"), *status_counts()
    ).first()
    has_findings = totals.failed + totals.errors > 0
    if has_findings and rows_to_show:
        findings_df = verdicts_df.filter(F.col("status") != PASS).orderBy(
            *TENANT_DAY_KEY
        )
        format_for_console(findings_df.drop("report_date")).show(
            rows_to_show, truncate=False
        )
    print(
        f"{totals.tenants} tenant(s): "
        f"{totals.passed} PASS, {totals.failed} FAIL, {totals.errors} ERROR"
    )
    return FINDINGS if has_findings else OK

"""Verification jobs. Each returns its verdicts as read back from storage.

Runs for a subset of tenants write under `spot_checks` to avoid overwriting the all-tenant reports.
"""

from __future__ import annotations

import logging
import re
from dataclasses import replace
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import flags, sheets, verdict_reports
from tallyspark.operators.checks import ERROR, PASS, compute_full_verdicts
from tallyspark.operators.frames import union_by_name
from tallyspark.operators.ratio_checks import RATIO_CHECKS
from tallyspark.operators.roster import (
    get_tenants_to_check,
    get_enrolled_tenants,
    filter_local_yesterday,
)
from tallyspark.operators.verdict_summaries import summarize_system_outcomes
from tallyspark.scope import Scope
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.reports import csv_report, text_report, write_concurrently
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.schemas import SYSTEM_DAY_KEY
from tallyspark.sources.tables import Tables

log = logging.getLogger(__name__)

# Marker file added once all outputs of a numbered report are written. Contains the run's scope.
COMPLETION_MARKER = "_SCOPE"


def get_report_folder(out: Folder, scope: Scope, *extra_labels: str) -> Folder:
    """Return `out`, or a subfolder such as `spot_checks/tenant-7` for a filtered run."""
    filters = {"tenant": scope.tenant, "crm-id": scope.crm_id}
    labels = [f"{name}-{value}" for name, value in filters.items() if value is not None]
    name = "_".join(
        [*labels, *(re.sub(r"[^\w-]", "-", label) for label in extra_labels)]
    )
    return out / "spot_checks" / name if name else out


def run_trailing(
    tables: Tables, scope: Scope, out: Folder, export: bool = False
) -> DataFrame:
    """Verify a date range for reporting, without updating tenant flags.

    Writes `results`, `digest` and optionally `export` under `trailing`. Each is partitioned by
    system, and only the partitions in scope are overwritten.
    """
    return _write_report(
        tables, scope, get_report_folder(out, scope) / "trailing", export
    )


def run_report(
    tables: Tables, scope: Scope, out: Folder, run_no: int | None = None
) -> DataFrame | None:
    """Verify a date range and write an immutable report to `reports/<run_no>`.

    Writes `results`, `digest` and `export` without updating tenant flags. `run_no` defaults to the
    next number, and reusing one fails. If no tenants are in scope, writes nothing and returns None.
    """
    tables = tables.of_tenant(scope.tenant)
    if get_tenants_to_check(
        tables["tenants"], tables["crm_credentials"], scope
    ).isEmpty():
        return None
    if run_no is None:
        run_no = max(_list_report_folders(out), default=0) + 1
    folder = out / "reports" / str(run_no)
    # Reserve the run number. A second run with the same number fails here.
    folder.add_text("_BEGUN", "")
    verdicts = _write_report(tables, scope, folder, export=True)
    folder.add_text(COMPLETION_MARKER, f"{scope}\n")
    return verdicts


def read_reports(out: Folder) -> list[DataFrame]:
    """Read the verdicts of every completed `run_report`, adding a `run_no` column."""
    return [
        StoredTable(folder / "results")
        .read()
        .select(F.lit(run_no).alias("run_no"), "*")
        for run_no, folder in sorted(_list_report_folders(out).items())
        if folder.has_file(COMPLETION_MARKER)
    ]


def read_verdicts(out: Folder, scope: Scope) -> DataFrame:
    """Read the latest `run_trailing` verdicts in scope. Each stored system must cover every day."""
    results = StoredTable(get_report_folder(out, scope) / "trailing" / "results")
    verdicts = results.read().filter(scope.covers_verdicts())
    day_counts = verdicts.groupBy("crm_name").agg(
        F.count_distinct("sale_date").alias("days")
    )
    if day_counts.agg(F.min("days")).first()[0] != len(scope.days):
        date_range = f"{scope.days.start} to {scope.days.end}"
        raise FileNotFoundError(
            f"{results.folder.path} does not cover all of {date_range}"
        )
    return verdicts


def run_scheduled(tables: Tables, scope: Scope, out: Folder) -> DataFrame:
    """Call `run_trailing` with exports for the systems in scope; write and return their `outcomes`.

    All systems share one pass over the tables. If that pass fails, each system is retried
    separately so that a bad input for one system does not block the others.
    """
    systems = scope.supported_systems
    results: list[DataFrame] = []

    def try_run(*names: str) -> bool:
        try:
            results.append(
                run_trailing(tables, replace(scope, systems=names), out, export=True)
            )
        except (PySparkException, Py4JJavaError):
            log.exception("could not verify %s", ", ".join(names))
            return False
        return True

    batch_succeeded = len(systems) > 1 and try_run(*systems)
    failed_systems = (
        [] if batch_succeeded else [name for name in systems if not try_run(name)]
    )
    if not results:
        raise RuntimeError(
            f"none of {', '.join(systems)} could be verified; see the log"
        )
    enrolled = get_enrolled_tenants(tables["tenants"], tables["crm_credentials"], scope)
    outcomes = summarize_system_outcomes(
        union_by_name(*results), enrolled, systems, failed_systems
    )
    return (
        StoredTable(get_report_folder(out, scope) / "trailing/outcomes")
        .replace(outcomes)
        .read()
    )


def run_daily(
    tables: Tables,
    scope: Scope,
    out: Folder,
    dry_run: bool = False,
    export: bool = False,
) -> DataFrame:
    """Verify the days in scope and update tenant flags unless `dry_run` is set.

    Writes `results` and optionally `export` under `daily`, plus the `update_flags` outputs.
    """
    results = compute_full_verdicts(tables, scope).withColumn(
        "is_verified", F.col("status") == PASS
    )
    report_folder = get_report_folder(
        out, scope, *(f"system-{name}" for name in scope.systems or ())
    )
    verdicts = StoredTable(report_folder / "daily" / "results").replace(results).read()
    if export:
        write_stage_export(verdicts, scope, report_folder / "daily")
    if not dry_run:
        update_flags(tables, verdicts, out, report_folder)
    return verdicts


def run_backfill(tables: Tables, scope: Scope, out: Folder, run_no: int) -> DataFrame:
    """Verify a date range and upsert the verdicts into `history`, keyed by tenant, system and day.

    Returns the full table. Only partitions within the date range are rewritten.
    """
    verdicts = compute_full_verdicts(tables, scope).select(
        *SYSTEM_DAY_KEY,
        F.lit(run_no).alias("run_no"),
        "status",
        "error",
        "api_count",
        "db_count",
    )
    return (
        StoredTable(out / "history", ["sale_date"])
        .upsert(verdicts, SYSTEM_DAY_KEY)
        .read()
    )


def run_ratio_check(
    tables: Tables,
    system: str,
    scope: Scope,
    out: Folder,
    dry_run: bool = False,
    export: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Run one system's ratio check and set each tenant's flag from its latest PASS or FAIL.

    Writes `results` and optionally `export` under `<system>_ratio`, plus `update_flags` outputs.

    Args:
        now: If given, restrict the days in scope to each tenant's previous local day at this time.
    """
    results = RATIO_CHECKS[system](tables, scope)
    if now is not None:
        results = filter_local_yesterday(results, tables["tenant_status"], now)
    report_folder = get_report_folder(out, scope)
    ratio_folder = report_folder / f"{system}_ratio"
    verdicts = StoredTable(ratio_folder / "results").replace(results).read()
    if export:
        csv_report(ratio_folder / "export").replace(sheets.build_ratio_sheet(verdicts))
    if not dry_run:
        update_flags(
            tables, verdicts.filter(F.col("status") != ERROR), out, report_folder
        )
    return verdicts


def update_flags(
    tables: Tables,
    verdicts: DataFrame,
    out: Folder,
    report_folder: Folder | None = None,
) -> DataFrame:
    """Apply verdicts to a stored copy of the `tenant_status` input table.

    Rows are refreshed from the input, while flags persist across runs. Tenants without a status
    row are written to `unmatched_verdicts`, under `report_folder` if given. Returns every row
    with its previous and updated flag.
    """
    status_table = StoredTable(out / "tenant_status")
    current_status = tables["tenant_status"]
    if status_table.exists():
        current_status = flags.with_previous_flags(current_status, status_table.read())
    new_flags = flags.get_latest_flags(verdicts)
    updated_status = flags.apply_flags(current_status, new_flags)
    unmatched = new_flags.join(current_status, "client_id", "left_anti")
    write_concurrently(
        tables.spark,
        partial(status_table.replace, updated_status.select(current_status.columns)),
        partial(
            csv_report((report_folder or out) / "unmatched_verdicts").replace, unmatched
        ),
    )
    return updated_status


def write_digests(digests: DataFrame, scope: Scope, out: Folder) -> None:
    report = text_report(out / "digest", ["crm_name"])
    report.replace_partitions(
        digests.select("crm_name", "message"), also=scope.supported_systems
    )


def write_stage_export(verdicts: DataFrame, scope: Scope, out: Folder) -> None:
    export = csv_report(out / "export", ["crm_name"])
    export.replace_partitions(
        sheets.build_stage_sheet(verdicts), also=scope.supported_systems
    )


def _write_report(tables: Tables, scope: Scope, out: Folder, export: bool) -> DataFrame:
    results = StoredTable(out / "results", ["crm_name"])
    results.replace_partitions(
        compute_full_verdicts(tables, scope), also=scope.supported_systems
    )
    verdicts = results.read_last_write()
    digest_task = partial(
        write_digests, verdict_reports.build_digests(verdicts, scope.days), scope, out
    )
    export_tasks = [partial(write_stage_export, verdicts, scope, out)] if export else []
    write_concurrently(tables.spark, digest_task, *export_tasks)
    return verdicts


def _list_report_folders(out: Folder) -> dict[int, Folder]:
    root = out / "reports"
    return {int(name): root / name for name in root.subfolders() if name.isdecimal()}

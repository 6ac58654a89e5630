"""End-to-end CLI tests that run jobs as a scheduler would and check outputs and exit codes."""

import json
from datetime import date
from pathlib import Path

import pytest

from tallyspark.cli import main
from tallyspark.exit_codes import CRASHED, FINDINGS, OK, INVALID_ARGUMENTS
from tallyspark.sinks.table import StoredTable
from tests.compare import collect_column, collect_rows
from tests.made_up import (
    DAY,
    make_api_responses,
    board_record,
    days_ago,
    drop,
    enriched,
    append_to_tables,
    login,
    many,
    notice,
    staged,
    stored,
    subscription,
    tenant,
)
from tests.outputs import (
    read_output_csv,
    inject_commit_failure,
    read_output_table,
    read_output_texts,
)

SPECIAL_CHARS_NAME = 'Zoë, "the" 商店 '


@pytest.fixture
def tables(make_tables):
    """For yesterday, tenant 1 passes, 2 needs a retry, 3 fails, and 4 has no status row."""
    return make_tables(
        tenants=[
            tenant(1, client_name=SPECIAL_CHARS_NAME),
            *map(tenant, (2, 3, 4, 10000)),
        ],
        crm_credentials=[
            login("nested", 1),
            login("nested", 2),
            login("nested", 3),
            login("totals", 4),
            login("idlist", 10000),
        ],
        tenant_status=[
            {"client_id": client_id, "data_verified": flag}
            for client_id, flag in {1: None, 2: True, 3: True, 9: None}.items()
        ],
        api_pages=[
            *make_api_responses("nested", 0, client_id=1),
            *make_api_responses("nested", 0, client_id=2, attempt=1),
            *make_api_responses("nested", 9, client_id=3),
            *make_api_responses("nested", 0, client_id=3, sale_date=days_ago(2)),
            *make_api_responses("totals", 0, client_id=4),
        ],
    )


@pytest.fixture
def run(spark, tables, out):
    def run_command(command: str, data_dir: str = tables.folder) -> int:
        name, *options = command.split()
        common_args = [
            "--data",
            data_dir,
            "--out",
            out.path,
            "--report-day",
            "2025-04-01",
        ]
        try:
            return main([name, *common_args, *options], spark)
        except SystemExit as exc:
            return exc.code

    return run_command


def read_verified_flags(out) -> dict[int, bool]:
    return dict(
        collect_rows(
            read_output_table(out / "tenant_status"), "client_id", "data_verified"
        )
    )


@pytest.mark.parametrize(
    "command",
    [
        "trailing --start-date 2025-03-01",
        "trailing --start-date 2025-03-02 --end-date 2025-03-01",
        "trailing --days 0",
        "trailing --retries -1",
        "trailing --system flagged",
        "trailing --tenant 77",
        "trailing --tenant 10000",
        "scheduled --tenant 10000",
        "scheduled --exclude 1,2,3,4,10000",
        "backfill",
        "daily --date 2025-03-31",
        "daily --date 3/31/2025",
        "daily --date 03/31/2025 --start-date 03/30/2025 --end-date 03/31/2025",
        "ratio --system idlist",
        "freshness alert --date 31/03/2025",
        "trailing --mismatch-rate 5",
        "snapshot --table orders=sales.orders",
        "billing --prices nowhere.json",
        "query dispute_feed_gaps --days 3",
        "query dispute_feed_gaps --stored",
        "folders trailing/digest",
    ],
)
def test_invalid_arguments_are_rejected_before_writing_output(run, out, command):
    assert run(command) == INVALID_ARGUMENTS
    assert not out.exists()


def test_crash_exit_code_is_distinct_from_findings(run, tmp_path):
    assert run("snapshot", data_dir=str(tmp_path / "nowhere")) == CRASHED


def test_trailing_run_writes_reports_without_setting_flags(run, out, capsys):
    assert run("trailing --days 1") == FINDINGS
    assert "4 tenant(s): 3 PASS, 1 FAIL, 0 ERROR" in capsys.readouterr().out
    nested_digest, totals_digest = read_output_texts(out / "trailing" / "digest")
    assert nested_digest.endswith(
        "<b>Shop 3</b> (3):\n  • 03/31/2025 — API 9 vs DB 0 (Δ9, 0.0%)\n"
    )
    assert "All clear" in totals_digest
    assert out.names() == ["trailing"]

    assert run("trailing --days 1 --system nested --exclude 3") == OK
    assert collect_column(
        read_output_table(out / "trailing" / "results"), "client_id"
    ) == [1, 2, 4]


def test_export_is_sorted_by_date_across_year_boundary(run, out):
    run(
        "trailing --system nested --start-date 2024-12-31 --end-date 2025-01-01 --export"
    )
    export_rows = read_output_csv(out / "trailing" / "export")
    assert [(row["Client ID"], row["Date"]) for row in export_rows] == [
        (client_id, day) for client_id in "123" for day in ("12/31/2024", "01/01/2025")
    ]
    assert export_rows[0]["Client Name"] == SPECIAL_CHARS_NAME


def test_stored_queries_read_only_stored_results(run, tables, out, tmp_path):
    missing_dir = str(tmp_path / "nowhere")
    assert run("query verdict_tally --stored", missing_dir) == INVALID_ARGUMENTS
    assert run("trailing --system totals --days 1") == OK
    assert run("query verdict_tally --stored", missing_dir) == INVALID_ARGUMENTS
    assert run("trailing --system totals") == FINDINGS
    assert run("query verdict_tally --stored", missing_dir) == OK
    assert set(
        collect_rows(read_output_table(out / "verdict_tally"), "passed", "errors")
    ) == {(1, 29)}

    append_to_tables(
        tables.folder, wh_orders=[stored("old", date_of_sale=days_ago(20))]
    )
    assert run("sketch") == OK
    append_to_tables(
        tables.folder,
        wh_orders=[stored("new"), stored("unread", date_of_sale=days_ago(20))],
    )
    assert run("sketch --start-date 2025-03-31 --end-date 2025-03-31") == OK
    assert run("query approx_distinct_orders --stored", missing_dir) == OK
    estimates = collect_rows(
        read_output_table(out / "approx_distinct_orders"),
        "window_days",
        "order_estimate",
    )
    assert estimates == [(7, 1), (30, 2), (60, 2)]


def test_flagged_ratio_check_exports_both_ratios_and_sets_flags(run, make_tables, out):
    def make_staged_rows(client_id, count):
        return many(staged, count, client_id=client_id, crm_name="flagged")

    tables = make_tables(
        tenants=[tenant(1), tenant(2), tenant(3)],
        crm_credentials=[login("flagged", client_id) for client_id in (1, 2, 3)],
        tenant_status=[
            {"client_id": client_id, "data_verified": None} for client_id in (1, 2, 3)
        ],
        api_pages=[
            *make_api_responses("flagged", 10),
            *make_api_responses("flagged", 3, client_id=2),
        ],
        wh_transactions=make_staged_rows(1, 9) + make_staged_rows(2, 2),
        wh_orders=many(stored, 11) + many(stored, 3, client_id=2),
    )
    assert run("ratio --system flagged --export", tables.folder) == FINDINGS
    assert read_verified_flags(out) == {1: True, 2: False, 3: None}
    export_rows = read_output_csv(out / "flagged_ratio" / "export")
    assert list(export_rows[0])[3:] == [
        *("API Total", "API Count", "Staged Count", "DB Count"),
        *("Staged Match %", "Orders Match %", "Status"),
    ]
    assert [list(row.values()) for row in export_rows] == [
        ["1", "Shop 1", "03/31/2025", "10", "10", "9", "11", "90.00", "110.00", "PASS"],
        ["2", "Shop 2", "03/31/2025", "3", "3", "2", "3", "66.67", "100.00", "FAIL"],
        ["3", "Shop 3", "03/31/2025", "", "", "", "", "", "", "ERROR"],
    ]


def test_mismatch_floor_widens_tolerance(run):
    assert run("daily --dry-run --tenant 3 --mismatch-floor 8") == FINDINGS
    assert run("trailing --days 1 --tenant 3 --mismatch-floor 9") == OK


def test_crm_id_filters_credentials(run, tables, out):
    append_to_tables(
        tables.folder, crm_credentials=[login("nested", 1) | {"crm_id": 2}]
    )
    assert run("ratio --system nested --crm-id 2 --dry-run") == OK
    results_df = read_output_table(out / "spot_checks/crm-id-2/nested_ratio/results")
    assert collect_column(results_df, "client_id") == [1]


@pytest.mark.parametrize(
    "command, narrowing, results",
    [
        ("trailing --days 1 --export", "--tenant 1", "tenant-1/trailing"),
        ("scheduled --days 1", "--tenant 4", "tenant-4/trailing"),
        ("daily --export", "--system totals", "system-totals/daily"),
        ("ratio --system nested --export", "--tenant 1", "tenant-1/nested_ratio"),
    ],
)
def test_filtered_run_does_not_overwrite_full_reports(
    run, out, command, narrowing, results
):
    def list_full_report_files():
        reports = set(out.names()) - {"spot_checks", "tenant_status"}
        return {file for name in reports for file in Path(out.path, name).rglob("*")}

    run(command)
    files_before = list_full_report_files()
    assert any(file.suffix == ".csv" for file in files_before)
    assert run(f"{command} {narrowing}") == OK
    assert list_full_report_files() == files_before
    assert read_output_table(out / "spot_checks" / results / "results").count() == 1


def test_reports_are_numbered_sequentially_and_set_no_flags(run, out):
    tenant_options = ("", "--tenant 10000", "--tenant 1")
    assert [run(f"report --days 1 {option}") for option in tenant_options] == [
        FINDINGS,
        INVALID_ARGUMENTS,
        OK,
    ]
    assert out.names() == ["reports"] and (out / "reports").names() == ["1", "2"]
    assert [
        len(read_output_csv(out / f"reports/{number}/export")) for number in (1, 2)
    ] == [4, 1]


def test_gather_reports_missing_exports_and_fails_on_missing_folder(run, out, tmp_path):
    (tmp_path / "empty").mkdir()
    assert run(f"gather-drops {tmp_path}/empty") == OK
    assert run(f"gather-exports {tmp_path}/empty") == FINDINGS
    assert len(read_output_csv(out / "missing_exports")) == 5
    assert {
        run(f"gather-{source} {tmp_path}/absent") for source in ("drops", "exports")
    } == {CRASHED}


def test_incremental_run_reads_only_new_api_pages(run, tables):
    assert run("trailing --days 1 --incremental") == FINDINGS
    for processed_file in (Path(tables.folder) / "api_pages.parquet").iterdir():
        # Corrupt the file so the job fails if it is read again.
        processed_file.write_text("not parquet")
    append_to_tables(
        tables.folder, api_pages=make_api_responses("nested", 0, client_id=3)
    )
    assert run("trailing --days 1 --incremental") == OK


def test_warehouse_can_be_catalog_table_with_different_column_types(
    run, make_tables, out
):
    orders_df = make_tables(wh_orders=many(stored, 10, client_id=3))["wh_orders"]
    string_df = orders_df.select(
        [orders_df[name].cast("string") for name in reversed(orders_df.columns)]
    )
    string_df.createOrReplaceTempView("orders_as_text")
    assert (
        run(
            "ratio --system nested --tenant 3 --export --table wh_orders=orders_as_text"
        )
        == OK
    )
    assert (
        read_output_csv(out / "spot_checks/tenant-3/nested_ratio/export")[0]["DB Count"]
        == "10"
    )


def test_missing_tenant_table_gives_error_status(run, make_tables, out, tmp_path):
    orders_df = make_tables(wh_orders=many(stored, 10))["wh_orders"].drop("client_id")
    orders_df.write.parquet(str(tmp_path / "orders_3"))
    run(f"ratio --system nested --export --tenant-tables wh_orders={tmp_path}/orders_")
    first_row, _, third_row = read_output_csv(out / "nested_ratio" / "export")
    assert first_row["Status"] == "ERROR"
    assert third_row == {
        "Client ID": "3",
        "Client Name": "Shop 3",
        "Date": "03/31/2025",
        "API Count": "9",
        "DB Count": "10",
        "Match %": "111.11",
        "Status": "PASS",
    }


def test_billing_loads_prices_from_file(run, make_tables, out, tmp_path):
    prices = {
        "tiers": [20, 70],
        "bounds": [5],
        "special_bounds": {"2": [10]},
        "price_ids": {"20": "small", "70": "large"},
    }
    (tmp_path / "prices.json").write_text(json.dumps(prices))
    billing_tables = make_tables(
        tenants=[tenant(1), tenant(2)],
        billing_objects=[subscription(1), subscription(2)],
        an_enriched=[enriched("a"), enriched("a", client_id=2)],
        board_records=[board_record(1), board_record(2)],
    )
    assert run(f"billing --prices {tmp_path}/prices.json", billing_tables.folder) == OK
    changes_df = read_output_table(out / "tier_changes")
    assert collect_rows(changes_df, "client_id", "new_price_id") == [
        (1, "large"),
        (2, "small"),
    ]


def test_interrupted_merge_still_reports_changed_days_on_retry(
    run, tables, out, monkeypatch
):
    append_to_tables(tables.folder, order_drops=[drop("a"), drop("a", client_id=2)])
    assert run("merge-drops --report-day 2025-03-31") == OK
    append_to_tables(
        tables.folder,
        order_drops=[drop("late", feed="updated", snapshot_date=days_ago(0))],
    )
    inject_commit_failure(monkeypatch, 1, after=True)
    assert [run("merge-drops"), run("merge-drops")] == [CRASHED, OK]
    totals_df = read_output_table(out / "drop_totals")
    assert collect_rows(
        totals_df, "client_id", "total_before", "drop_total", "needs_recheck"
    ) == [
        (1, 1, 2, True),
        (2, 1, 1, False),
    ]


def test_folders_command_lists_current_or_unused_folders(run, capsys):
    def capture_stdout(command):
        assert run(command) == OK
        return capsys.readouterr().out

    first = capture_stdout("query tenant_crm_roster")
    second = capture_stdout("query tenant_crm_roster")
    assert capture_stdout("folders tenant_crm_roster") == second
    assert capture_stdout("folders tenant_crm_roster --unused") == first != second


def test_query_covers_requested_period(run, out):
    assert run("query dispute_feed_gaps --report-day 2026-01-31 --days 31") == OK
    gaps = set(
        collect_rows(
            read_output_table(out / "dispute_feed_gaps"), "first_date", "last_date"
        )
    )
    assert gaps == {(date(2026, 1, 1), date(2026, 1, 30))}


def test_daily_run_sets_flags_from_latest_day_per_tenant(run, out):
    assert run("daily --dry-run --tenant 1") == OK
    assert not StoredTable(out / "tenant_status").exists()

    assert (
        run("daily --start-date 03/30/2025 --end-date 03/31/2025 --export") == FINDINGS
    )
    assert read_verified_flags(out) == {1: True, 2: False, 3: False, 9: None}
    assert {
        row["client_id"] for row in read_output_csv(out / "unmatched_verdicts")
    } == {"4", "10000"}
    assert len(read_output_csv(out / "daily" / "export")) == 10

    assert run("daily --tenant 3 --date 03/30/2025") == OK
    assert read_verified_flags(out) == {1: True, 2: False, 3: True, 9: None}


def test_status_copy_adds_new_tenants_and_preserves_existing_flags(run, tables, out):
    assert run("ratio --system nested") == FINDINGS
    append_to_tables(tables.folder, tenant_status=[{"client_id": 4}])
    assert run("ratio --system totals --date 03/31/2025") == OK
    assert read_verified_flags(out) == {1: True, 2: True, 3: False, 4: True, 9: None}


def test_ratio_check_preserves_flag_on_error(run, out):
    assert run("ratio --system nested --export") == FINDINGS
    assert read_verified_flags(out) == {1: True, 2: True, 3: False, 9: None}
    assert [
        row["Status"] for row in read_output_csv(out / "nested_ratio" / "export")
    ] == [
        "PASS",
        "ERROR",
        "FAIL",
    ]


def test_totals_ratio_check_defaults_to_one_local_day(run, out):
    assert run("ratio --system totals --dry-run") == OK
    results_df = read_output_table(out / "totals_ratio" / "results")
    assert collect_rows(results_df, "client_id", "sale_date") == [(4, DAY)]


def test_overlapping_and_retried_backfills_keep_one_result_per_tenant_day(
    run, out, monkeypatch
):
    first_backfill = "backfill --system nested --start-date 2025-03-30 --end-date 2025-03-31 --retries 0"
    second_backfill = (
        "backfill --tenant 2 --start-date 2025-03-31 --end-date 2025-03-31 --run-no 2"
    )
    assert run(first_backfill) == FINDINGS
    inject_commit_failure(monkeypatch, 1)
    assert [run(second_backfill) for _ in range(3)] == [CRASHED, OK, OK]
    assert collect_rows(
        read_output_table(out / "history"), "sale_date", "client_id", "run_no", "status"
    ) == [
        (days_ago(2), 1, 1, "ERROR"),
        (days_ago(2), 2, 1, "ERROR"),
        (days_ago(2), 3, 1, "PASS"),
        (DAY, 1, 1, "PASS"),
        (DAY, 2, 2, "PASS"),
        (DAY, 3, 1, "FAIL"),
    ]


def test_restarted_scheduled_run_does_not_duplicate_results(run, out, monkeypatch):
    inject_commit_failure(monkeypatch, 2)
    assert run("scheduled --days 1") == CRASHED
    assert run("scheduled --days 1") == INVALID_ARGUMENTS
    assert collect_column(
        read_output_table(out / "trailing" / "results"), "client_id"
    ) == [1, 2, 3, 4]
    assert len(read_output_csv(out / "trailing" / "export")) == 4
    outcomes_df = read_output_table(out / "trailing" / "outcomes")
    assert dict(collect_rows(outcomes_df, "crm_name", "exit_code")) == {
        "flagged": INVALID_ARGUMENTS,
        "idlist": OK,
        "nested": FINDINGS,
        "totals": OK,
    }


def test_corrupt_input_for_one_system_does_not_stop_others(run, tables, out):
    # Add an invalid Parquet file. Only the idlist system reads order_drops.
    (Path(tables.folder) / "order_drops.parquet" / "broken.parquet").write_text(
        "not parquet"
    )
    append_to_tables(tables.folder, crm_credentials=[login("idlist", 1)])
    assert run("scheduled --days 1") == CRASHED
    outcomes_df = read_output_table(out / "trailing" / "outcomes")
    assert collect_rows(outcomes_df, "crm_name", "tenant_count", "exit_code") == [
        ("flagged", 0, INVALID_ARGUMENTS),
        ("idlist", 0, CRASHED),
        ("nested", 3, FINDINGS),
        ("totals", 1, OK),
    ]


def test_freshness_requires_data_for_every_active_tenant_within_three_days(
    run, make_tables, out
):
    feed_tables = make_tables(
        tenants=[tenant(1), tenant(2), tenant(3, is_active=False)],
        dispute_events=[
            notice(client_id=1, event_date=date(2025, 3, 30)),
            notice(client_id=2, event_date=date(2025, 3, 28), source="Watch"),
            notice(client_id=3),
        ],
    )
    assert run("freshness alert --date 03/30/2025", feed_tables.folder) == OK
    assert run("freshness alert", feed_tables.folder) == FINDINGS
    assert [
        list(row.values()) for row in read_output_csv(out / "alert" / "report_3d")
    ] == [
        ["1", "Shop 1", "—", "1", "—", "None"],
        ["2", "Shop 2", "—", "—", "—", "NO DATA"],
    ]
    assert [
        row["sources_7d"] for row in read_output_csv(out / "alert" / "report_7d")
    ] == ["None", "Watch"]
    (stale_tenant,) = read_output_csv(out / "silent_tenants")
    assert list(stale_tenant.values()) == ["3", "2", "Shop 2"]

    assert run("freshness chargeback", feed_tables.folder) == FINDINGS
    alert_message, chargeback_message = read_output_texts(out / "notice")
    assert "Clients with Data: 1/2\nMissing: 1 | Alerts: 2\n" in alert_message
    assert chargeback_message.endswith(
        "<b>Missing (all 7 days):</b>\n  - 1: Shop 1\n  - 2: Shop 2\n"
    )


@pytest.mark.parametrize(
    "command, table",
    [
        ("billing --dry-run", "tier_changes"),
        (
            "load-pages --start-date 2025-03-30 --end-date 2025-03-31",
            "nested_line_items",
        ),
        ("load-drops --start-date 2025-03-30 --end-date 2025-03-31", "drop_report"),
        ("merge-drops", "drop_orders"),
        ("snapshot", "current_orders"),
        ("repair", "repair_log"),
        ("stream api-health --files-per-batch 1", "api_health"),
        ("stream feed-states", "feed_states"),
        ("fit volume --start-date 2025-02-17 --end-date 2025-03-20", "volume_results"),
        ("fit risk --start-date 2025-02-17 --end-date 2025-03-20", "risk_results"),
        (
            "fit tolerance --start-date 2025-02-17 --end-date 2025-03-20",
            "tolerance_results",
        ),
    ],
)
def test_remaining_commands_write_output_tables(run, sample, out, command, table):
    assert run(command, sample.folder) == OK
    assert not read_output_table(out / table).isEmpty()

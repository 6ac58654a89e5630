"""Test daily verdicts with one synthetic tenant per pass, fail or error scenario."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timezone

import pytest

from tallyspark import DateRange, Scope
from tallyspark.models import failure_causes
from tallyspark.operators import (
    checks,
    ratio_checks,
    roster,
    sheets,
    steps,
    verdict_reports,
)
from tallyspark.operators.verdict_summaries import summarize_daily_health
from tallyspark.sinks.folder import materialize
from tests import made_up
from tests.compare import collect_rows
from tests.made_up import DAY, TODAY, call, days_ago, login, many, stored, tenant

YESTERDAY_SCOPE = Scope.daily(TODAY)

# Each stage has 20 orders unless the case overrides it; None means the API did not respond.
CASES = {
    "healthy": ("idlist", {}),
    "quiet day": ("nested", {"api": 0, "stored": 0, "copied": 0, "enriched": 0}),
    "more drops than the API lists": ("idlist", {"api": 2}),
    "drops short": ("idlist", {"dropped": 14}),
    "drops short, warehouse offline": (
        "idlist",
        {"dropped": 14, "offline": ["wh_orders"]},
    ),
    "no drops": ("idlist", {"dropped": 0}),
    "no answer": ("totals", {"api": None}),
    "staging offline": ("totals", {"offline": ["wh_transactions"]}),
    "staged twice": ("totals", {"staged": 40}),
    "analytics offline": ("nested", {"offline": ["an_orders"]}),
    "not enriched": ("nested", {"enriched": 0}),
    "also not enriched": ("idlist", {"enriched": 1}),
    "ninety percent staged": ("flagged", {"staged": 18}),
    "less staged": ("flagged", {"staged": 17}),
    "unsupported": ("legacy", {"api": None}),
}


@pytest.fixture(scope="module")
def verdicts(make_tables):
    rows = defaultdict(list)
    for client_id, (name, (system, case)) in enumerate(CASES.items()):
        tenant_key = {"client_id": client_id}
        rows["tenants"] += [
            tenant(client_id, client_name=name, offline_tables=case.get("offline"))
        ]
        rows["crm_credentials"] += [login(system, client_id), login(system, client_id)]
        if case.get("api", 20) is not None:
            rows["api_pages"] += made_up.make_api_responses(
                system, case.get("api", 20), **tenant_key
            )
        rows["order_drops"] += many(made_up.drop, case.get("dropped", 20), **tenant_key)
        rows["wh_transactions"] += many(
            made_up.staged, case.get("staged", 20), crm_name=system, **tenant_key
        )
        rows["wh_orders"] += many(stored, case.get("stored", 20), **tenant_key)
        rows["an_orders"] += many(made_up.copied, case.get("copied", 20), **tenant_key)
        rows["an_enriched"] += many(
            made_up.enriched, case.get("enriched", 20), **tenant_key
        )
    return materialize(
        checks.compute_full_verdicts(make_tables(**rows), YESTERDAY_SCOPE)
    )


def collect_by_case(df, *columns):
    return {
        list(CASES)[row[0]]: row[1:] for row in collect_rows(df, "client_id", *columns)
    }


def test_each_case_gets_expected_verdict(verdicts):
    assert collect_by_case(verdicts, "status", "core_status", "error") == {
        "healthy": ("PASS", "PASS", None),
        "quiet day": ("PASS", "PASS", None),
        "more drops than the API lists": ("PASS", "PASS", None),
        "drops short": ("FAIL", "FAIL", None),
        "drops short, warehouse offline": ("FAIL", "FAIL", None),
        "no drops": ("ERROR", "ERROR", "Failed to fetch blob data"),
        "no answer": ("ERROR", "ERROR", "Failed to fetch CRM order count"),
        "staging offline": ("ERROR", "ERROR", "Failed to fetch database order count"),
        "staged twice": ("FAIL", "FAIL", None),
        "analytics offline": ("FAIL", "PASS", None),
        "not enriched": ("FAIL", "PASS", None),
        "also not enriched": ("FAIL", "PASS", None),
        "ninety percent staged": ("PASS", "PASS", None),
        "less staged": ("FAIL", "FAIL", None),
        "unsupported": ("ERROR", "ERROR", "Failed to fetch CRM order count"),
    }
    assert verdicts.count() == len(CASES)


def test_counts_are_zero_when_empty_and_null_when_unavailable_or_skipped(verdicts):
    counts = collect_by_case(
        verdicts, "api_count", "drop_total", "db_count", "wh_count", "an_count"
    )
    assert counts["quiet day"] == (0, None, 0, 0, 0)
    assert counts["analytics offline"] == (20, None, 20, 20, None)
    assert counts["drops short"] == (20, 14, None, 20, 20)
    assert counts["staging offline"] == (None,) * 5


def test_failure_lines_use_check_specific_format(verdicts):
    lines = collect_by_case(verdict_reports.format_failure_lines(verdicts), "line")
    messages = {
        name: line.removeprefix("03/31/2025 — ") for name, (line,) in lines.items()
    }
    assert messages["drops short"] == "API 20 — FAIL"
    assert messages["no drops"] == "ERROR: Failed to fetch blob data"
    assert messages["staged twice"] == "API 20 vs DB 40 (Δ20, 50.0%)"
    assert messages["also not enriched"] == "API 20, blob 20 (non-test 20), DB 20 (Δ0)"
    assert messages["less staged"] == (
        "API total 20 → staged 17 (85.0%), API orders 20 → orders 20 (100.0%)"
    )


def test_stage_sheet_shows_staging_only_failure(verdicts):
    (row,) = sheets.build_stage_sheet(
        verdicts.filter("client_name = 'less staged'")
    ).collect()
    assert (row["Status"], row["API→DB %"], row["Staged Match %"]) == ("FAIL", 100, 85)


def test_step_trace_lists_each_executed_comparison(verdicts):
    def collect_trace(case):
        trace_df = steps.build_step_trace(
            verdicts.filter(verdicts["client_name"] == case)
        )
        return collect_rows(
            trace_df,
            "step_no",
            "stage",
            "difference",
            "allowed",
            "allowed_pct",
            "passed",
        )

    replication_steps = [
        (4, "analytics", 0, 5.0, 25.0, True),
        (5, "enriched", 0, 5.0, 25.0, True),
    ]
    assert collect_trace("drops short") == [
        (1, "drops", 6, 5.0, 25.0, False),
        *replication_steps,
    ]
    assert collect_trace("less staged") == [
        (2, "staging", 3, 2.0, 10.0, False),
        (3, "warehouse", 0, 2.0, 10.0, True),
        *replication_steps,
    ]
    assert collect_trace("no answer") == []


def test_day_fails_if_and_only_if_any_comparison_fails(sample):
    verdicts = materialize(checks.compute_full_verdicts(sample, Scope.trailing(TODAY)))
    key_columns = ["client_id", "crm_name", "sale_date"]
    failed_days_df = (
        steps.build_step_trace(verdicts)
        .filter("NOT passed")
        .select(key_columns)
        .distinct()
    )
    assert (
        collect_rows(failed_days_df)
        == collect_rows(verdicts.filter("status = 'FAIL'"), *key_columns)
        != []
    )


def test_daily_health_flags_error_spike_across_tenants(spark):
    errors_by_day = {
        days_ago(offset): 12 if offset == 4 else offset % 4 for offset in range(1, 15)
    }
    rows = [
        ("nested", day, "ERROR" if client_id < error_count else "PASS")
        for day, error_count in errors_by_day.items()
        for client_id in range(20)
    ]
    verdicts = spark.createDataFrame(
        rows, "crm_name string, sale_date date, status string"
    )
    shared_incidents_df = summarize_daily_health(verdicts).filter("is_shared")
    assert collect_rows(shared_incidents_df, "sale_date", "errors") == [
        (days_ago(4), 12)
    ]


@pytest.mark.parametrize("system", ["idlist", "totals"])
def test_single_system_verdicts_match_full_run(hostile, system):
    expected_df = checks.compute_full_verdicts(hostile, YESTERDAY_SCOPE).filter(
        f"crm_name = '{system}'"
    )
    single_system_df = checks.compute_full_verdicts(
        hostile, replace(YESTERDAY_SCOPE, systems=(system,))
    )
    assert collect_rows(single_system_df) == collect_rows(expected_df) != []


def test_unsupported_system_returns_only_errors(hostile):
    verdicts = checks.compute_full_verdicts(
        hostile, replace(YESTERDAY_SCOPE, systems=("legacy",))
    )
    assert set(collect_rows(verdicts, "status", "error")) == {
        ("ERROR", checks.NO_API_ORDERS)
    }


def test_digest_is_truncated_to_max_length(verdicts):
    def collect_digest(max_length):
        digests_df = verdict_reports.build_digests(
            verdicts, YESTERDAY_SCOPE.days, max_length
        )
        return collect_rows(
            digests_df.filter("crm_name = 'idlist'"), "message", "was_cut"
        )[0]

    full_text, _ = collect_digest(4000)
    assert (
        "Failures: 3 | Errors: 1 | Clients affected: 4\n\n<b>drops short</b> (3):\n  • "
        in full_text
    )
    assert collect_digest(len(full_text)) == (full_text, False)
    assert collect_digest(len(full_text) - 1) == (full_text[:-1], True)
    assert collect_digest(20) == (full_text[:20], True)


def test_digest_reports_no_failures_or_errors_for_healthy_system(verdicts):
    digests_df = verdict_reports.build_digests(
        verdicts.filter("client_id = 0"), YESTERDAY_SCOPE.days
    )
    assert digests_df.first().message.endswith(
        "— 1 client(s) × 1 day(s), 0 failures, 0 errors"
    )


def test_days_with_same_failure_pattern_share_cluster(verdicts):
    clusters_df = failure_causes.with_cluster_sizes(failure_causes.diagnose(verdicts))
    assert collect_by_case(clusters_df, "pattern", "first_gap", "cluster_days") == {
        "drops short": ("drops short", -6, 1),
        "drops short, warehouse offline": ("drops short + analytics offline", -6, 1),
        "staged twice": ("warehouse doubled", 20, 1),
        "analytics offline": ("analytics offline + enriched offline", None, 1),
        "not enriched": ("enriched empty", -20, 2),
        "also not enriched": ("enriched empty", -19, 2),
        "less staged": ("staging short", -3, 1),
    }


def test_every_failed_day_is_diagnosed_on_adversarial_data(hostile):
    verdicts = materialize(checks.compute_full_verdicts(hostile, Scope.trailing(TODAY)))
    has_cause = "pattern != '' AND likely_cause IS NOT NULL"
    diagnosed_df = failure_causes.diagnose(verdicts).filter(has_cause)
    assert diagnosed_df.count() == verdicts.filter("status = 'FAIL'").count() > 0


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({}, [1, 3]),
        ({"excluded": (3,)}, [1]),
        ({"tenant": 2}, [2]),
        ({"systems": ("totals",)}, []),
    ],
)
def test_inactive_tenant_is_checked_only_when_explicitly_selected(
    make_tables, changes, expected
):
    tables = make_tables(
        tenants=[
            tenant(1),
            tenant(2, is_deleted=True),
            tenant(3),
            tenant(4, is_active=None),
        ],
        crm_credentials=[login("nested", client_id) for client_id in range(1, 6)],
    )
    scope = replace(YESTERDAY_SCOPE, **changes)
    tenant_days_df = roster.tenant_days(
        tables["tenants"], tables["crm_credentials"], scope
    )
    assert collect_rows(tenant_days_df, "client_id") == [
        (client_id,) for client_id in expected
    ]


def test_local_day_counts_transactions_across_request_dates(make_tables):
    def make_page(sale_date, *timestamps):
        message = {
            "totalResults": 999,
            "data": [{"dateCreated": ts} for ts in timestamps],
        }
        return call("totals", "SALE", {"message": message}, sale_date=sale_date)

    # The 31st in Bangkok runs from 13:00 on the 30th to 12:59:59 on the 31st in New York.
    tables = make_tables(
        tenants=[tenant()],
        crm_credentials=[login("totals")],
        tenant_status=[{"client_id": 1, "timezone": "ICT"}],
        api_pages=[
            make_page(days_ago(2), "2025-03-30 12:59:59", "2025-03-30 13:00:00"),
            make_page(
                DAY,
                "2025-03-31 12:59:59",
                "2025-03-31 12:59:59",
                "2025-03-31 13:00:00",
                "soon",
            ),
        ],
        wh_orders=many(stored, 2),
    )
    verdicts = ratio_checks.local_day_ratio(tables, YESTERDAY_SCOPE)
    assert collect_rows(verdicts, "api_count", "db_count", "status") == [(3, 2, "FAIL")]


def test_local_yesterday_uses_tenant_timezone(make_tables):
    timezones = {1: "PST", 2: "Nowhere/Atoll"}
    tables = make_tables(
        tenants=[tenant(client_id) for client_id in timezones],
        crm_credentials=[login("totals", client_id) for client_id in timezones],
        tenant_status=[
            {"client_id": client_id, "timezone": tz}
            for client_id, tz in timezones.items()
        ],
    )
    scope = replace(YESTERDAY_SCOPE, days=DateRange.ending(TODAY, 3))
    tenant_days_df = roster.tenant_days(
        tables["tenants"], tables["crm_credentials"], scope
    )
    now = datetime(2025, 4, 1, 3, tzinfo=timezone.utc)
    yesterday_df = roster.filter_local_yesterday(
        tenant_days_df, tables["tenant_status"], now
    )
    assert collect_rows(yesterday_df, "client_id", "sale_date") == [
        (1, days_ago(2)),
        (2, DAY),
    ]

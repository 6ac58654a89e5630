"""Tests for numbered report runs that share one output location."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyspark import Scope
from tallyspark.jobs.verification import run_report, read_reports
from tallyspark.plans.verification import spot_check_tenants
from tests.compare import collect_rows
from tests.made_up import DAY, TODAY, make_api_responses, login, tenant
from tests.outputs import Stopped, inject_commit_failure


@pytest.fixture(scope="module")
def tables(make_tables):
    """Create tables where tenants 2 to 4 are inactive and tenant 2 uses an unsupported CRM."""
    inactive = [
        tenant(2, is_active=False),
        tenant(3, is_deleted=None),
        tenant(4, is_deleted=True),
    ]
    return make_tables(
        tenants=[tenant(1), *inactive, tenant(10000)],
        crm_credentials=[
            login("legacy", 2),
            *(login("nested", client_id) for client_id in (1, 3, 4, 10000)),
        ],
        api_pages=[
            *make_api_responses("nested", 0, client_id=1),
            *make_api_responses("nested", 9, client_id=3),
        ],
    )


def test_spot_checks_are_stored_alongside_all_tenants_report(spark, tables):
    reports_df = spot_check_tenants(spark, tables.folder, tenant=1)
    runs_df = reports_df.groupBy("run_no", "client_id").agg(
        F.min("sale_date"), F.count("*")
    )
    assert collect_rows(runs_df) == [
        (1, 1, date(2025, 3, 2), 30),
        (2, 1, date(2025, 2, 24), 14),
        (3, 3, date(2025, 3, 2), 30),
    ]
    verdicts = collect_rows(
        reports_df.filter("error IS NULL"), "run_no", "sale_date", "status", "api_count"
    )
    assert verdicts == [(1, DAY, "PASS", 0), (3, DAY, "FAIL", 9)]


def test_interrupted_run_publishes_no_report_and_reserves_its_run_number(
    tables, out, monkeypatch
):
    scope = Scope.trailing(TODAY, days=1)
    inject_commit_failure(monkeypatch, 2, after=True)
    with pytest.raises(Stopped):
        run_report(tables, scope, out)
    assert read_reports(out) == []
    with pytest.raises(FileExistsError):
        run_report(tables, scope, out, run_no=1)

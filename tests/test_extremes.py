"""Check that a few extreme values do not fail a job for all tenants.

The data is synthetic: adversarial tables with some values set to the limits of their data types.
"""

import json
import random
from concurrent.futures import Future
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyspark import plans
from tests import made_up
from tests.compare import run_selected
from tests.hostile import generate_adversarial_tables

QUERIES = plans.catalog()

EXTREME_INTS = [-(2**31), -1, 2**31 - 1]
EXTREME_BIGINTS = [-(2**63), 2**63 - 1]
MAX_MONEY = Decimal("9999999999999999.99")

# 1582-10-10 falls in the gap between the Julian and Gregorian calendars.
EXTREMES_BY_TYPE = {
    date: [date.min, date(1582, 10, 10), date.max],
    datetime: [datetime.min, datetime(1582, 10, 10), datetime.max],
    Decimal: [-MAX_MONEY, MAX_MONEY],
}
EXTREMES_BY_COLUMN = {
    "client_id": EXTREME_BIGINTS,
    "view_position": EXTREME_BIGINTS,
    **dict.fromkeys(["attempt", "page_no", "http_status", "line_no"], EXTREME_INTS),
    **dict.fromkeys(["order_id", "bill_email", "source"], ["\0", "x" * 70_000]),
    **dict.fromkeys(
        ["feed", "crm_name"], ["..", "x" * 300, "__HIVE_DEFAULT_PARTITION__"]
    ),
}
JSON_VALUES = [
    *map(str, EXTREME_BIGINTS),
    "9" * 40,
    f'"{"9" * 40}"',
    "1e400",
    '"\\ud800"',
    '{"a": 1, "a": 2}',
    "[" * 1100 + "]" * 1100,
]


def make_extreme_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    tables = generate_adversarial_tables(seed=3)

    def inject_extreme_values(row: dict) -> dict:
        options = {
            name: EXTREMES_BY_COLUMN.get(name) or EXTREMES_BY_TYPE.get(type(value))
            for name, value in row.items()
        }
        return row | {
            col: rng.choice(values)
            for col, values in options.items()
            if values and rng.random() < 0.02
        }

    for name in sorted(set(tables) - {"tenants", "tenant_status"}):
        tables[name] = [inject_extreme_values(row) for row in tables[name]]

    for client_id, value in enumerate(JSON_VALUES, start=100):
        for name, rows in _make_tenant_with_value_in_every_field(
            client_id, value
        ).items():
            tables[name] += rows
    tables["api_pages"][-1] |= {"fetch_id": EXTREME_BIGINTS[0], "http_status": 500}
    return tables


def _make_tenant_with_value_in_every_field(
    client_id: int, value: str
) -> dict[str, list[dict]]:
    def with_placeholders(*fields: str, **extra_fields) -> dict:
        return dict.fromkeys(fields, "?") | extra_fields

    entry = with_placeholders(
        "transactionId",
        "originalTransactionId",
        "totalAmount",
        "current_period_end",
        line_items=[with_placeholders("price", "is_test")],
        price=with_placeholders("unit_amount"),
    )
    body = with_placeholders(
        "total",
        message=with_placeholders("totalResults", data=[entry]),
        success=True,
        transactions=[entry],
        order_id=["?"],
        status="active",
        items={"data": [entry]},
    )
    body_json = json.dumps(body).replace('"?"', value)
    systems = ["idlist", "nested", "totals", "flagged"]
    pages = [
        page
        for system in systems
        for page in made_up.make_api_responses(system, 1, client_id=client_id)
    ]
    empty_day_pages = made_up.make_api_responses(
        "totals", 0, client_id=client_id, sale_date=made_up.days_ago(2)
    )
    return {
        "tenants": [made_up.tenant(client_id)],
        "crm_credentials": [made_up.login(system, client_id) for system in systems],
        "api_pages": [
            empty_day_pages[1],
            *[page | {"body": body_json} for page in (empty_day_pages[0], *pages)],
        ],
        "billing_objects": [made_up.subscription(client_id) | {"body": body_json}],
    }


@pytest.fixture(scope="module")
def runs(request, spark, make_tables) -> dict[str, Future]:
    data_dir = make_tables(**make_extreme_tables()).folder

    def run_query(name: str) -> None:
        QUERIES[name](spark, data_dir).write.format("noop").mode("append").save()

    return run_selected(request, run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_completes_on_extreme_values(runs, name):
    runs[name].result()

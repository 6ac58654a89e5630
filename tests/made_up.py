"""Factories for small test input tables. All names, addresses and API responses are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspark.functions.rules import OPEN_END_DATE
from tallyspark.sources.schemas import SCHEMAS

TODAY = date(2025, 4, 1)
DAY = date(2025, 3, 31)
NOON = datetime.combine(DAY, time(12))

_id_counter = itertools.count(1)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def append_to_tables(base_dir: Path | str, **rows_by_table: list[dict]) -> None:
    """Append one Parquet file to each named table. Columns omitted from a row default to null."""
    for table_name, rows in rows_by_table.items():
        table_dir = Path(base_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        assert all(set(row) <= set(schema.names) for row in rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"{next(_id_counter):09d}.parquet",
        )


def tenant(client_id: int = 1, **values) -> dict:
    defaults = {
        "client_name": f"Shop {client_id}",
        "is_active": True,
        "is_deleted": False,
    }
    return {"client_id": client_id, **defaults, **values}


def login(system: str, client_id: int = 1) -> dict:
    return {
        "credential_id": next(_id_counter),
        "client_id": client_id,
        "crm_id": 1,
        "crm_name": system,
    }


def call(system: str, request: str, body: dict | list | str | None, **values) -> dict:
    """Build an api_pages row. Fetch IDs increase, so rows built later count as later fetches."""
    return {
        "fetch_id": next(_id_counter),
        "client_id": 1,
        "crm_name": system,
        "sale_date": DAY,
        "attempt": 0,
        "request": request,
        "page_no": 1,
        "http_status": 200,
        "fetched_at": NOON,
        "body": json.dumps(body) if isinstance(body, (dict, list)) else body,
        **values,
    }


def make_api_responses(system: str, orders: int, **values) -> list[dict]:
    """Build one day of API responses reporting the given number of regular orders."""
    if system == "idlist":
        return [call(system, "FULL", {"order_id": ids(orders)}, **values)]
    if system == "flagged":
        return [
            call(
                system,
                "ALL",
                {"success": True, "transactions": [{}] * orders},
                **values,
            )
        ]
    if system == "totals":
        counts = {"SALE": orders, "AUTHORIZE": 0}
        bodies = {
            request: {"message": {"totalResults": n}} for request, n in counts.items()
        }
    else:
        counts = {"1": orders, "6": 0, "7": 0, "8": 0}
        bodies = {
            request: {"total": 0, "transactions": [{}] * n}
            for request, n in counts.items()
        }
    return [call(system, request, body, **values) for request, body in bodies.items()]


def ids(count: int) -> list[str]:
    return [f"o{i}" for i in range(count)]


def many(row_factory, count: int, **values) -> list[dict]:
    return [row_factory(order_id, **values) for order_id in ids(count)]


def drop(order_id: str | None, **values) -> dict:
    return {
        "client_id": 1,
        "feed": "initial",
        "snapshot_date": DAY,
        "file_name": "orders_1.parquet",
        "row_no": next(_id_counter),
        "order_id": order_id,
        "transaction_id": "t1",
        "date_of_sale": DAY.isoformat(),
        **values,
    }


def _line(order_id: str | None) -> dict:
    return {
        "client_id": 1,
        "order_id": order_id,
        "date_of_sale": DAY,
        "order_total": Decimal(10),
    }


def stored(order_id: str | None, **values) -> dict:
    """Build a wh_orders row."""
    version = {
        "line_no": 1,
        "start_date": DAY,
        "end_date": OPEN_END_DATE,
        "loaded_at": NOON,
    }
    return {
        **_line(order_id),
        **version,
        "is_approved": True,
        "is_test_actual": "No",
        **values,
    }


def copied(order_id: str | None, **values) -> dict:
    """Build an an_orders row."""
    version = {
        "line_no": 1,
        "start_date": DAY,
        "end_date": OPEN_END_DATE,
        "synced_at": NOON,
    }
    return {**_line(order_id), **version, **values}


def enriched(order_id: str | None, **values) -> dict:
    defaults = {
        "report_date": DAY,
        "kind": "sale",
        "row_kind": "order",
        "is_approved": True,
    }
    return {**_line(order_id), **defaults, **values}


def staged(transaction_id: str | None, **values) -> dict:
    defaults = {
        "crm_name": "totals",
        "txn_type": "SALE",
        "date_created": NOON,
        "end_date": OPEN_END_DATE,
    }
    return {"client_id": 1, "transaction_id": transaction_id, **defaults, **values}


def notice(feed: str = "alert", **values) -> dict:
    return {
        "dispute_id": next(_id_counter),
        "feed": feed,
        "client_id": 1,
        "event_date": DAY,
        **values,
    }


def to_epoch_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 86_400


def subscription(
    client_id: int,
    cents: int | None = 9_900,
    renews: date = TODAY + timedelta(days=2),
    item_id: str | None = "item",
    **fields,
) -> dict:
    item = {
        "id": item_id,
        "current_period_end": to_epoch_seconds(renews),
        "price": {"unit_amount": cents},
    }
    body = {"status": "active", "items": {"data": [item]}, **fields}
    return billing_object(f"sub_{client_id}", "subscription", body, client_id)


def billing_object(
    object_id: str, object_type: str, body: dict | str | None, client_id: int = 1
) -> dict:
    raw_body = json.dumps(body) if isinstance(body, dict) else body
    return {
        "object_id": object_id,
        "object_type": object_type,
        "client_id": client_id,
        "body": raw_body,
    }


def board_record(client_id: int | None, **values) -> dict:
    position = next(_id_counter)
    defaults = {
        "record_id": f"rec{position}",
        "view_position": position,
        "new_pricing_model": True,
    }
    return {"client_id": client_id, **defaults, **values}

"""Synthetic tables full of edge cases: nulls, duplicates, wrong types and boundary values.

Values are drawn from small domains so that keys collide and every combination of faults occurs.
The malformed JSON is intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tallyspark.functions.rules import OPEN_END_DATE
from tests import made_up

TENANTS = [0, 1, 2, 3, 4, 5, 6, 10000, 10039, 30000]
DAYS = [
    date(2025, *day)
    for day in [(2, 16), (3, 2), (3, 9), (3, 24), (3, 29), (3, 31), (4, 1)]
]
ORDER_IDS = [
    *map(str, range(1, 30)),
    None,
    "",
    " 7",
    "nan",
    "None",
    "NONE",
    "é",
    "𝒳",
    "1#2",
]
EMAILS = [
    None,
    "",
    "a@x.example",
    " A@X.example\t",
    "TeSt@x.example",
    "É@x.example",
    "é@x.example",
]
AMOUNTS = [
    None,
    Decimal("0.01"),
    Decimal("-5.50"),
    Decimal("2500.00"),
    Decimal("10000.00"),
]
REQUESTS = {
    "idlist": ["FULL", "AM", "PM"],
    "nested": ["1", "2", "6", "7", "8"],
    "totals": ["SALE", "AUTHORIZE", "VOID"],
    "flagged": ["ALL", "SOME"],
    "legacy": ["ALL"],
}


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    return _RandomTableGenerator(seed).tables()


class _RandomTableGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def tables(self) -> dict[str, list[dict]]:
        row_factories = {
            "order_drops": self.drop,
            "wh_orders": self.stored,
            "wh_transactions": self.staged,
            "an_orders": self.copied,
            "an_enriched": self.enriched,
        }
        tables = {
            name: [make_row() for _ in range(1500)]
            for name, make_row in row_factories.items()
        }
        timezones = [
            "ICT",
            "est",
            None,
            "",
            "Mars/Base",
            "Pacific/Kiritimati",
            "GMT",
            "Asia/Kathmandu",
        ]
        return {
            **{name: rows + self.sample(rows, 100) for name, rows in tables.items()},
            "tenants": [
                self.tenant(client_id) for client_id in TENANTS if client_id != 6
            ],
            "crm_credentials": [
                made_up.login(self.one(*REQUESTS), self.one(None, *TENANTS))
                for _ in range(90)
            ],
            "tenant_status": [
                {
                    "client_id": client_id,
                    "timezone": timezone,
                    "data_verified": self.flag(),
                }
                for client_id, timezone in zip(
                    self.sample(TENANTS, len(timezones)), timezones
                )
            ],
            "api_pages": list(self.calls()),
            "dispute_events": [self.notice() for _ in range(600)],
            "billing_objects": [self.billing_object(index) for index in range(300)],
            "board_records": [self.board_record() for _ in range(20)],
        }

    def flag(self):
        return self.one(None, False, False, False, True)

    def day(self):
        return self.one(None, *DAYS)

    def moment(self):
        time_of_day = self.one(
            time(0), time(2, 30), time(2, 30, 0, 1), time(23, 59, 59)
        )
        timestamp = datetime.combine(self.one(*DAYS[2:6]), time_of_day)
        return self.one(None, timestamp, timestamp, timestamp + timedelta(days=1))

    def line(self) -> dict:
        return {
            "client_id": self.one(1, 1, 2, *TENANTS),
            "order_id": self.one(*ORDER_IDS),
            "date_of_sale": self.day(),
            "order_total": self.one(*AMOUNTS),
        }

    def version(self) -> dict:
        return {
            "line_no": self.one(None, 1, 1, 1, 2),
            "start_date": self.one(None, *DAYS[1:4]),
            "end_date": self.one(self.day(), OPEN_END_DATE, OPEN_END_DATE),
        }

    def integer_flags(self) -> dict:
        return {
            name: self.one(None, 0, 0, 0, 0, 1, 2) for name in ("is_test", "is_exclude")
        }

    def tenant(self, client_id: int) -> dict:
        table_names = ["wh_orders", "wh_transactions", "an_orders", "an_enriched"]
        return made_up.tenant(
            client_id,
            client_name=self.one(None, "", 'A "b", <c>', "店 𝒳", "100% %s", "Plain"),
            is_deleted=None if client_id == 5 else False,
            offline_tables=self.one(None, [], [None], [self.one(*table_names)]),
        )

    def drop(self) -> dict:
        day = self.one(*DAYS)
        malformed_dates = [
            None,
            "2025-02-30",
            "2025-3-9",
            f"{day} ",
            f"{day}\n",
            f"{day}T00",
        ]
        return made_up.drop(
            self.one(*ORDER_IDS),
            client_id=self.one(1, 1, 2, *TENANTS),
            feed=self.one(
                "initial", "initial", "updated", "updated", "Initial", "", "a/b=c"
            ),
            snapshot_date=day + timedelta(days=self.one(-1, 0, 0, 0, 1, 4)),
            file_name=self.one("f9", "f10"),
            transaction_id=self.one(None, "", "0", " NaN\t", "00", "t1", "t2"),
            date_of_sale=self.one(self.one(*malformed_dates), *[day.isoformat()] * 6),
            is_test=self.one(None, "False", "False", "1", "TRUE", "True "),
            bill_email=self.one(self.one(*EMAILS), f"{self.randrange(2000)}@y.example"),
        )

    def stored(self) -> dict:
        return {
            **self.line(),
            **self.version(),
            "ancestor_order_id": self.one(
                self.one("gone", *ORDER_IDS), None, None, None, ""
            ),
            "is_approved": self.one(None, False, True, True),
            "is_test": self.flag(),
            "is_exclude": self.flag(),
            "is_test_actual": self.one(None, "Yes", "yes", "", "No"),
            "loaded_at": self.moment(),
        }

    def copied(self) -> dict:
        return {
            **self.line(),
            **self.version(),
            **self.integer_flags(),
            "synced_at": self.moment(),
        }

    def enriched(self) -> dict:
        return {
            **self.line(),
            **self.integer_flags(),
            "report_date": self.one(
                date(2025, 3, 1), date(2025, 4, 2), self.day(), self.day()
            ),
            "kind": self.one(None, "Sale", "refund", "sale", "sale", "sale"),
            "row_kind": self.one(
                None, "tc40", "alert_event", "alert_orphan", "order", "order"
            ),
            "is_approved": self.one(None, False, True, True),
        }

    def staged(self) -> dict:
        return made_up.staged(
            self.one(*ORDER_IDS),
            client_id=self.one(*TENANTS),
            crm_name=self.one("totals", "totals", "flagged", "legacy"),
            order_id=self.one("unknown", *ORDER_IDS),
            txn_type=self.one(None, "sale", "SALE", "AUTHORIZE"),
            amount=self.one(*AMOUNTS),
            date_created=self.moment(),
            end_date=self.one(None, OPEN_END_DATE, OPEN_END_DATE),
        )

    def notice(self) -> dict:
        return made_up.notice(
            self.one("alert", "alert", "chargeback", "Alert"),
            client_id=self.one(None, 1, 1, 1, 1, 2, 2, self.one(*TENANTS)),
            order_id=self.one(*ORDER_IDS),
            event_date=self.day(),
            received_at=self.moment(),
            source=self.one(None, None, self.one("", " B", "b", "B", "É", "𝒳", "Ａ")),
        )

    def board_record(self) -> dict:
        return made_up.board_record(
            self.one(None, *TENANTS),
            view_position=self.one(1, 2),
            new_pricing_model=self.one(None, False, True),
            revenue=self.one(*AMOUNTS),
            last_payment_date=self.day(),
        )

    def billing_object(self, index: int) -> dict:
        epoch_seconds = self.one(
            None,
            0,
            made_up.to_epoch_seconds(made_up.TODAY) + self.randrange(5) * 86_400 - 1,
        )
        amounts_cents = [None, 0, 9_900, 9_950, 49_850, 49_900, 129_850, 129_900]
        item = {
            "id": self.one(None, "", "item", "item"),
            "current_period_end": epoch_seconds,
            "price": self.one(
                None, {"id": "p", "unit_amount": self.one(*amounts_cents)}
            ),
            "plan": self.one(None, {"amount": self.one(*amounts_cents)}),
        }
        body = {
            "status": self.one(None, "Active", "active", "active"),
            "latest_invoice": self.one(None, f"x{self.randrange(320)}"),
            "items": self.one(
                None, {"data": []}, *[{"data": [item, {"id": "second"}]}] * 5
            ),
            "status_transitions": self.one(None, {"paid_at": epoch_seconds}),
        }
        object_type = self.one("subscription", "subscription", "invoice")
        return made_up.billing_object(
            f"x{index}", object_type, self.text(body), self.one(*TENANTS)
        )

    def text(self, body: dict) -> str | None:
        text = json.dumps(
            body, ensure_ascii=self.one(True, False), indent=self.one(None, 1)
        )
        truncated = text[: self.randrange(len(text))]
        malformed = [
            None,
            "",
            "null",
            truncated,
            truncated,
            text[:-1],
            f"[{text}]",
            f"{text} x",
            text + text,
        ]
        return self.one(*malformed) if self.random() < 0.05 else text

    def calls(self):
        for client_id in TENANTS:
            for system, requests in REQUESTS.items():
                for day in DAYS:
                    for attempt in self.one([], [0], [0], [0, 1], [1, 2], [0, 3]):
                        for request in self.one(
                            requests[-1:], requests[1:2], *[requests] * 8
                        ):
                            for page_no in self.one(
                                [1], [1], [1, 1], [1, 2], [1, 2, 3], [0, 1, 3]
                            ):
                                yield made_up.call(
                                    system,
                                    request,
                                    self.text(self.body(system, day)),
                                    client_id=client_id,
                                    sale_date=day,
                                    attempt=attempt,
                                    page_no=page_no,
                                    http_status=self.one(
                                        self.one(None, 429, 503), *[200] * 30
                                    ),
                                    fetched_at=self.moment() or made_up.NOON,
                                )

    def body(self, system: str, day: date) -> dict:
        total = self.one(
            self.one(None, "x", " 201", 201.5, True, "401"), 201, "3", 0, 9, 200
        )
        result = self.one("ERROR", *["SUCCESS"] * 12)
        entries = self.one(
            None, *[[self.entry(system, day) for _ in range(n)] for n in (0, 2, 5)]
        )
        if system == "totals":
            message = {"totalResults": total, "data": entries}
            return {
                "message": self.one("EMPTY", "Busy", *[message] * 8),
                "result": result,
            }
        if system == "nested":
            page = {"total": total, "transactions": entries}
            return {"result": result} if result == "ERROR" else page
        if system == "flagged":
            return {
                "success": self.one(self.one(None, False, "true"), *[True] * 5),
                "moreResults": self.one(None, False, False, True, 1),
                "transactions": entries,
            }
        return {"order_id": entries}

    def entry(self, system: str, day: date):
        if system == "totals":
            time_of_day = self.one(
                "00:00:00", "02:30:00", "13:00:00", "23:59:59", "24:00:00", "1:00:00"
            )
            return {
                "transactionId": self.one(7, *ORDER_IDS),
                "orderId": self.one(*ORDER_IDS),
                "dateCreated": self.one(None, *[f"{day} {time_of_day}"] * 5),
                "totalAmount": self.one(None, "", "n/a", "0.01", "-5.50", 2500),
                "responseType": self.one(None, "SUCCESS", "success"),
            }
        if system == "nested":
            is_test_values = [
                None,
                False,
                0,
                "0",
                "TRUE",
                "1.0",
                2,
                self.one(True, 1, 1.0, "1", "True"),
            ]
            line_items = [
                {
                    "price": self.one(None, "x", "1.25", 3),
                    "is_test": self.one(*is_test_values),
                }
                for _ in range(self.randrange(3))
            ]
            return {
                "order_id": self.one(*ORDER_IDS),
                "customer": self.one(None, {}, {"email": self.one(*EMAILS)}),
                "line_items": self.one(None, line_items, line_items),
            }
        if system == "flagged":
            return {
                "transactionId": self.one(*ORDER_IDS),
                "originalTransactionId": self.one(None, "", 0, "0", 12, "t"),
                "application": self.one(
                    None, "Shop", "Shop", "Shop", "Visa Fraud (TC40)"
                ),
                "alertSource": self.one(None, None, "Unassigned", "Unassigned", ""),
                "refundSource": self.one(None, "Unassigned", "Unassigned", ""),
                **{
                    name: self.flag() for name in ("success", "refunded", "chargedBack")
                },
            }
        return self.one(7, *ORDER_IDS)

"""Small edge-case tables with frequent nulls, duplicates, ties, cycles and skewed keys.

All names, addresses and malformed values are synthetic.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import make_response

PRICES = [
    "12.90",
    " 7 ",
    "1290e-2",
    "-3",
    "0",
    "2500",
    ".5",
    "inf",
    "NaN",
    "1,5",
    "12d",
    "",
    None,
]
DATES = [
    "2024-03-10 02:30:00 UTC",
    "2024-03-10T02:30:00Z",
    "2024-03-09T23:30:00-03:00",
    "2024-06-01T00:15:00.250+05:30",
    " 2024-07-04 ",
    "2024-02-30 00:00:00 UTC",
    "01/03/2024",
    "12:30:45",
    "",
    None,
]
NAMES = ["Taza", "taza ", "", 'Té "verde"\t🍵', None]
BRANDS = ["Ñandú", "ñandú", " ÑANDÚ ", "Nandu", "*", "", "  ", "No especificado", None]
TYPES = ["physical", "Physical", "digital", "*", None]
STATUSES = ["Paid"] * 6 + ["paid", "Canceled", None]
LAST_PAGES = [
    *[
        (200, body)
        for body in ("[]", "[]", "[]", " [ ]\n", "{}", "null", '""', "0", "false")
    ],
    *[
        (200, body)
        for body in (None, "", "<html>", '{"message":"x"}', '[{"product":{"id":1}}')
    ],
    (500, None),
    (206, '[{"product":{"id":1}}]'),
    (None, None),
]

# Daylight saving time starts on this date in the session time zone that the tests set.
START = datetime(2024, 3, 10)


class EdgeCaseTableGenerator:
    """Generates all six input tables from a single seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def build(self) -> dict[str, list[dict]]:
        orders = [self._order(record_no) for record_no in range(1, 900, 2)]
        updates = [
            {
                "update_no": update_no,
                **self._product(),
                "received_at": self._moment(days=5),
            }
            for update_no in range(300)
        ]
        return {
            "api_pages": self._with_copies(self._responses()),
            "product_records": [
                {"record_no": 3 * n, **self._product()} for n in range(200)
            ],
            "product_updates": self._with_copies(updates),
            "customer_records": [self._customer(record_no) for record_no in range(160)],
            "order_records": orders,
            "order_lines": self._with_copies(self._lines(orders)),
        }

    def _id(self, max_id: int) -> int | None:
        """Return a skewed random ID: 1 a third of the time, and occasionally null."""
        draw = self.random.random()
        return (
            1
            if draw < 1 / 3
            else None if draw > 0.95 else self.random.randint(2, max_id)
        )

    def _maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def _moment(self, days: int) -> datetime:
        return START + timedelta(minutes=30 * self.random.randrange(48 * days))

    def _money(self) -> Decimal | None:
        return self._maybe(
            Decimal(self.random.choice([-550, 0, 10, 1000, 1000, 2599])) / 100
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        all_rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[0]] * (len(rows) // 2)
        )
        return self.random.sample(all_rows, len(all_rows))

    def _product(self) -> dict:
        choice = self.random.choice
        categories = [
            {
                "id": self._maybe(category),
                "name": choice(NAMES),
                "parent_id": choice(
                    [category - 1] * 8 + [category, category + 2, None]
                ),
            }
            for category in (
                self.random.randint(1, 40) for _ in range(self.random.randint(0, 4))
            )
        ]
        return {
            "id": self._id(90),
            "name": choice(NAMES),
            "brand": choice(BRANDS),
            "type": choice(TYPES),
            "price": choice(PRICES),
            "created_at": choice(DATES),
            "updated_at": choice([choice(DATES), str(self._moment(days=200))]),
            "stock": choice([None, -2, 0, 1, 30, 500]),
            "stock_notification": choice([True, True, False, None]),
            "categories": self._maybe(
                categories + categories[:1] + choice([[], [], [None]])
            ),
        }

    def _customer(self, record_no: int) -> dict:
        """Generate a customer. IDs 2 to 41 form a chain, linked alternately by email and phone."""
        choice = self.random.choice
        region = {"id": self._maybe(record_no % 3), "name": choice(["Sur", "*", None])}
        address = {"nation": choice(["A", "B", None]), "region": self._maybe(region)}
        chained_identity = {
            "id": record_no - 118,
            "email": f" Chain{record_no // 2}@shop.example",
            "phone": f"(+999) {(record_no + 1) // 2}",
        }
        random_identity = {
            "id": self._id(400),
            "email": choice(
                ["none@shop.example"] * 4
                + [f"U{record_no % 40}@shop.example", " ", None]
            ),
            "phone": choice([f"+999-0{record_no % 50}", "n/a", None]),
        }
        return {
            "record_no": record_no,
            **(chained_identity if record_no >= 120 else random_identity),
            "segment": choice(["retail", "staff", None]),
            "address": self._maybe(address),
        }

    def _order(self, record_no: int) -> dict:
        return {
            "record_no": record_no,
            "id": self._id(400),
            "customer_id": self._id(60),
            "status": self.random.choice(STATUSES),
            "created_at": self._maybe(self._moment(days=self.random.choice([1, 400]))),
            "shipping": self._money(),
            "total": self._money(),
            "received_at": self._moment(days=2),
        }

    def _lines(self, orders: list[dict]) -> list[dict]:
        """Generate order lines. Some orders contain a fixed bundle, some most of the catalog."""
        lines = []
        for order in orders:
            draw = self.random.random()
            product_ids = [self._id(100) for _ in range(self.random.randint(0, 3))]
            if draw < 0.2:
                product_ids += [11, 12, 13, 14, 15]
            elif draw > 0.975:
                product_ids += self.random.sample(range(1, 100), 70)
            for product_id in product_ids:
                delay_seconds = self.random.choice([-3600, -0.5, 3600, 3600.5, 90_000])
                lines.append(
                    {
                        "line_id": len(lines),
                        "order_id": self.random.choice([order["id"]] * 20 + [9999]),
                        "product_id": product_id,
                        "qty": self.random.choice([1] * 9 + [3, 0, -1, None]),
                        "price": self._money(),
                        "received_at": order["received_at"]
                        + timedelta(seconds=delay_seconds),
                    }
                )
        return lines

    def _responses(self) -> list[dict]:
        return [
            row
            for shop_id in range(1, 6)
            for run_no in (1, 2, 4, 5)
            for endpoint in ("products", "customers", "orders")
            if (shop_id, endpoint) != (5, "orders")
            for row in self._scan(
                {"shop_id": shop_id, "run_no": run_no, "endpoint": endpoint}
            )
        ]

    def _scan(self, scan: dict) -> list[dict]:
        num_pages = (
            20 if scan["shop_id"] == scan["run_no"] == 1 else self.random.randint(0, 3)
        )
        status, body = self.random.choice(LAST_PAGES)
        rows = [
            make_response(n, self._body(scan), attempt=2, **scan)
            for n in range(1, num_pages + 1)
        ]
        rows.append(make_response(num_pages + 1, body, status, attempt=3, **scan))
        rows.append(make_response(num_pages + 1, self._body(scan), attempt=1, **scan))
        rows.append(
            make_response(
                num_pages + self.random.randint(2, 3), self._body(scan), **scan
            )
        )
        if num_pages:
            rows.append(make_response(1, '{"message":"slow down"}', 429, **scan))
        if num_pages == 3 and self.random.random() < 0.3:
            del rows[1]
        return [{**row, "fetched_at": self._moment(days=3)} for row in rows]

    def _body(self, scan: dict) -> str:
        records = [
            self._record(scan["endpoint"]) for _ in range(self.random.randint(1, 4))
        ]
        records += self.random.choice(
            [[], [], records[:1], [7], [None], ["text"], [{}], [[1]]]
        )
        json_options = self.random.choice(
            [{}, {"indent": 1}, {"sort_keys": True, "ensure_ascii": False}]
        )
        return json.dumps(records, **json_options)

    def _record(self, endpoint: str) -> dict:
        choice = self.random.choice
        if endpoint == "products":
            fields = {**self._product(), "price": choice([*PRICES, 12.5, 3, 40.0])}
        elif endpoint == "customers":
            fields = self._customer(self.random.randrange(100))
        else:
            line_item = {
                "id": self._id(6),
                "qty": self._maybe(2),
                "price": choice([3, 4.5, None]),
            }
            fields = {
                "status": choice(STATUSES),
                "created_at": choice(DATES),
                "total": choice([10, 12.5, None]),
                "customer": self._maybe({"id": self._id(6)}),
                "products": self._maybe(
                    [line_item] * self.random.randint(0, 2) + choice([[], [{}]])
                ),
            }
        fields |= {
            "id": self._id(6),
            "extra": choice([None, {}, 1, "1", [], {"deep": {"er": True}}]),
        }
        sampled_fields = {
            key: value for key, value in fields.items() if self.random.random() < 0.9
        }
        return {endpoint.removesuffix("s"): sampled_fields}

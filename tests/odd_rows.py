"""Random source tables with nulls, duplicates and invalid values. All names and malformed strings are synthetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

# These span the cutoff between incremental loads and a daylight saving time gap in New York.
BOUNDARY_TIMES = [
    start + timedelta(minutes=minutes)
    for start in (
        datetime(2024, 1, 31, 23),
        datetime(2024, 2, 29, 23),
        datetime(2024, 3, 10, 1),
    )
    for minutes in (0, 15, 60, 90, 120, 120.01, 210)
]
EARLY_TIMES = [None, datetime(2022, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 500)]
FAR_FUTURE = [datetime(2099, 12, 31), datetime(2100, 6, 1), datetime(2101, 1, 1)]

# Keep key cardinality low to force collisions.
RESTAURANTS = ["r1", "R1", "r2 ", "ｒ", "🍜", ""]
USERS = [*(f"u{n}" for n in range(10)), ""]
ORDERS = [*(f"o{n}" for n in range(120)), ""]
PRODUCTS = ["p1", "p2", "p3", "P1", "7", "", "ü"]
NAMES = ["Soup", "soup", " Soup ", "Щи", "", None]


def generate_edge_case_tables(seed):
    """Generate rows for every source table. Odd seeds add update timestamps at and beyond the SCD2 sentinel end date."""
    return _RowGenerator(seed).tables()


class _RowGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.strange_times = (
            EARLY_TIMES + (FAR_FUTURE if seed % 2 else []) + BOUNDARY_TIMES[::4]
        )

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.85 else self.choice(edge_cases)

    def some(self, make_item, max_items):
        return self.mostly(
            [
                self.mostly(make_item(), None)
                for _ in range(self.randrange(max_items + 1))
            ],
            None,
        )

    def sparse(self, **fields):
        return {name: value for name, value in fields.items() if self.random() < 0.93}

    def tables(self):
        collections = ["restaurants", "users", "orders"]
        return {
            "restaurant_docs": self.feed(RESTAURANTS, 14, self.restaurant),
            "user_docs": self.feed(USERS, 5, self.user),
            "order_docs": self.feed(ORDERS, 3, self.order),
            "outbox": [self.event(event_id) for event_id in range(-6, 1200, 2)],
            "doc_export": [
                (line_number, self.choice(collections), self.exported())
                for line_number in range(150)
            ],
            "bonus_users": [
                (account_id, self.pick(None, "gone", *USERS))
                for account_id in range(20)
            ],
            "bonus_ranks": [self.rank(rank_id) for rank_id in range(1, 6)],
            "staged_ranks": [
                (1, "Old", Decimal(1), Decimal(0)),
                (9, "Deleted", Decimal(2), Decimal(5)),
            ],
            "wf_settings": [
                (
                    1,
                    "outbox",
                    self.pick('{"last_loaded_id": 300}', '{"last_loaded_id": 99999}'),
                ),
                (
                    2,
                    "product_sales",
                    self.pick(
                        '{"last_loaded_id": "300"}', '{"last_loaded_id": 3.5}', "{"
                    ),
                ),
                (
                    3,
                    "order_docs",
                    json.dumps(
                        {"last_loaded_ts": self.pick("2024-03-10T02:30:00", "never")}
                    ),
                ),
                (4, "bonus_ranks", self.pick('{"last_loaded_id": 2}', "[]")),
            ],
        }

    def feed(self, keys, max_versions, make_fields):
        rows = []
        for key in keys:
            for polled_ts in self.sample(BOUNDARY_TIMES, self.randint(1, max_versions)):
                update_ts = self.mostly(
                    polled_ts - timedelta(seconds=self.pick(0, 0.5, 900, 901)),
                    *self.strange_times,
                )
                rows.append(
                    {
                        "_id": key,
                        "update_ts": update_ts,
                        "polled_ts": polled_ts,
                        **make_fields(),
                    }
                )
        rows += self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))

    def money(self):
        typical = Decimal(self.pick("10", "10.5", "0.00001", "250"))
        return self.mostly(typical, None, Decimal(-3), Decimal(0), Decimal(90000))

    def restaurant(self):
        return {"name": self.choice(NAMES), "menu": self.some(self.dish, 6)}

    def dish(self):
        product_id = self.mostly(self.choice(PRODUCTS), None)
        return {
            "_id": product_id,
            "name": self.choice(NAMES),
            "price": self.money(),
            "category": self.pick("soup", "", None),
        }

    def user(self):
        return {
            "login": self.pick(
                f"l{self.randrange(60)}", f" L{self.randrange(60)}", "", None
            ),
            "name": self.pick("A", "", None),
            "phone": self.pick(f"l{self.randrange(40)}", "+999000000000", None),
        }

    def order(self):
        order_ts = datetime(2024, 2, 20, 2, 30) + timedelta(days=self.randrange(22))
        valid_dates = [f"{order_ts:%FT%T}.1234567+05:30", f"{order_ts:%F}"]
        invalid_dates = [
            "soon",
            "2024-02-30",
            f"{order_ts:%F} 24:00:00",
            f" {order_ts}",
            f"{order_ts}\n",
            f"{order_ts:%F %R}",
        ]
        invalid_refs = [None, {"id": None}, {"id": "gone"}]
        return {
            "date": self.mostly(str(order_ts), None, "", *valid_dates, *invalid_dates),
            "final_status": self.mostly(
                self.pick(*["CLOSED"] * 3, "CANCELLED", "OPEN"),
                None,
                "closed",
                "CLOSED ",
            ),
            "restaurant": self.mostly(
                {"id": self.pick("r1", self.choice(RESTAURANTS))}, *invalid_refs
            ),
            "user": self.mostly({"id": self.choice(USERS)}, *invalid_refs),
            "cost": self.money(),
            "order_items": self.some(lambda: {"id": self.pick(None, *PRODUCTS)}, 9),
            "statuses": self.some(self.status, 4),
            "note": self.pick(None, 'line\nbreak "quoted" 🙂'),
        }

    def status(self):
        status = self.pick("OPEN", "CLOSED", "CANCELLED", "open", None)
        return {"status": status, "status_ts": self.pick(None, *BOUNDARY_TIMES)}

    def rank(self, rank_id):
        return (
            rank_id,
            f"Rank {rank_id}",
            self.mostly(Decimal("3.33333"), None),
            Decimal(self.pick(0, 100, 100, 5000)),
        )

    def amount(self):
        return self.mostly(
            self.pick(10, 10.5, 250, "12.50"),
            None,
            -2.000005,
            1.999996,
            "n/a",
            True,
            [1],
            1e15,
            4000,
        )

    def paid_item(self):
        numeric_fields = (
            "quantity",
            "price",
            "product_cost",
            "bonus_payment",
            "bonus_grant",
        )
        product_id = self.mostly(self.choice(PRODUCTS), None, 7, "gone")
        return self.mostly(
            self.sparse(
                product_id=product_id,
                **{name: self.amount() for name in numeric_fields},
            ),
            5,
            [],
            "{}",
        )

    def text(self, value):
        valid_json = json.dumps(
            value, ensure_ascii=self.pick(True, False), sort_keys=self.pick(True, False)
        )
        return self.mostly(
            valid_json,
            valid_json[:-1],
            f"{valid_json} x",
            f"[{valid_json}]",
            f" {valid_json} ",
            f"{valid_json},{valid_json}",
            "",
            "null",
        )

    def event(self, event_id):
        payload = self.sparse(
            user_id=self.mostly(self.pick(1, 2, 3), None, "2", 2.5),
            order_id=self.mostly(self.choice(ORDERS), None, "gone", 7),
            product_payments=self.mostly(self.some(self.paid_item, 7), {}, "none"),
            rank_id=self.mostly(self.pick(1, 2, 3, 9), None, "1"),
            amount=self.amount(),
        )
        event_type = self.pick(
            *["bonus_transaction"] * 6, "rank_change", "bonus_adjustment"
        )
        event_ts = self.mostly(
            BOUNDARY_TIMES[max(event_id, 0) // 60], None, BOUNDARY_TIMES[0]
        )
        return (
            event_id,
            event_ts,
            self.mostly(event_type, None, event_type.upper()),
            self.mostly(self.text(payload), None, "{}"),
        )

    def wrapped(self, keys):
        return self.mostly(
            {"$oid": self.choice(keys)},
            None,
            "bare",
            {"$oid": 5},
            {"$oid": "x", "more": 1},
        )

    def exported(self):
        update_ts = self.mostly(
            self.choice(BOUNDARY_TIMES).isoformat() + "Z",
            "2024-02-30T00:00:00Z",
            "2024-02-03T00:00:00",
            1,
        )
        fields = self.sparse(
            _id=self.wrapped(RESTAURANTS + USERS),
            update_ts=self.mostly({"$date": update_ts}, "unknown"),
            restaurant={"id": self.wrapped(RESTAURANTS)},
            user={"id": self.wrapped(USERS)},
            name=self.choice(NAMES),
            cost=self.amount(),
            final_status=self.pick("OPEN", None),
            tags=[[{"a": None}], True],
        )
        return self.text(fields)

"""Small randomized datasets covering the schema's edge cases. All test data is synthetic.

Timestamps fall on or next to day, period and month boundaries and often tie. Keys are skewed: one
customer, one subscription and one invoice each account for about a third of the rows referencing
their table. Orphaned foreign keys, negative amounts, and malformed payloads and metadata are
included on purpose.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from subtally import schema

PLANS = [
    ("free", "Community", "0.00", "0.00", 1),
    ("basic", "Basic", "10.01", "100.03", 2),
    ("twin", "Overall", "10.01", "99.99", 3),
    ("near", "Basic ", "10.02", "110.00", 3),
    ("business", "Business", "615.25", "6280.00", 20),
    ("unheld", "pro", "2450.00", "24995.00", 300),
]
AMOUNTS = [
    "10.01",
    "10.01",
    "5.00",
    "5.01",
    "615.25",
    "0.00",
    "-10.01",
    "0.01",
    "99999999.99",
]
METADATA = [
    *(None, "", "null", "[]", "{}", '"reason"', '{"reason": ', '{"reason": "cut"} off'),
    *('{"reason": "voluntary"}', '{"reason": ""}', '{"reason": 7}', '{"reason": null}'),
    *(
        '{"Reason": "x"}',
        '{"a": {"reason": "deep"}}',
        '[{"reason": "x"}]',
        "{'reason': 'x'}",
    ),
    *(
        '{"proration": 605.24}',
        '{"proration": -0.005}',
        '{"proration": "1"}',
        '{"proration": 0}',
    ),
    *(
        '{"proration": 1e30}',
        '{"proration": true}',
        '{"proration": 1.5e1, "reason": "ü\\n"}',
    ),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "null",
    "7",
    '{"id": "x"',
    '{"id": "x"} {}',
    "{'id': 'x'}",
]
VALID_TEXT_VALUES = {
    schema.MONEY: ["12", "-0.005", "007.125", "99999999.994"],
    schema.INT: ["5", "-2147483648", "007"],
    schema.DATE: ["2024-02-29", "2025-12-31"],
    schema.TIMESTAMP: [
        "2025-12-01T00:30:00+02:00",
        "2024-02-29T23:59:59.999999Z",
        "2025-10-31T20:00:00.5-05:30",
    ],
}
INVALID_TEXT_VALUES = {
    schema.MONEY: [
        "",
        "1,50",
        "1e3",
        ".5",
        "5.",
        "+5",
        " 5",
        "5\n",
        "99999999.995",
        "9" * 50,
        "٥",
    ],
    schema.INT: ["", "1.0", "2147483648", "many", "9" * 30],
    schema.DATE: ["", "2025-02-29", "2025-1-5", "0000-01-01", "2025-01-05T00:00:00Z"],
    schema.TIMESTAMP: [
        "2025-12-01",
        "2025-12-01T10:00:00",
        "2025-12-01 10:00:00Z",
        "2025-02-30T10:00:00Z",
        "2025-12-01T24:00:00Z",
        "2025-12-01T10:00:00.1234567Z",
    ],
    schema.TEXT: ["", " active", "CARD", "🌱🌱", "🌱🌱🌱", "x" * 256, '{"cut": '],
}
_DURATIONS = [timedelta(days=days) for days in (0, 0, 1, 12, 30, 31, 60, 90, 180, 365)]
_TIMESTAMP_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, 0, 0, 1, -1, 600_000_000, 600_000_001)
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table and feed, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list]:
        self.ids = {"plans": [plan[0] for plan in PLANS[:-1]]}
        self.made = {"plans": PLANS}
        for name, make_row, count in (
            ("customers", self.customer, 60),
            ("subscriptions", self.subscription, 150),
            ("invoices", self.invoice, 250),
            ("payments", self.payment, 450),
            ("customer_events", self.event, 400),
        ):
            self.ids[name] = [
                f"{self.choice('aZé')}{name[:3]}{n}" for n in range(count)
            ]
            self.made[name] = [{"id": key, **make_row()} for key in self.ids[name]]
        for name, make_row, count in (
            ("cancel_requests", self.cancel_request, 40),
            ("reactivation_requests", self.reactivation_request, 120),
            ("plan_change_requests", self.plan_change_request, 450),
            ("erasure_requests", self.erasure_request, 80),
            ("inbound_records", self.inbound_record, 900),
        ):
            messages = [(n, *make_row(), self.moment()) for n in range(count)]
            messages += self.choices(messages, k=count // 5)
            self.made[name] = self.sample(messages, len(messages))
        self.made["subscriptions"][0].update(started_at="2024-01-01", cancelled_at=None)
        self.made["subscriptions"][0].update(plan_id="basic")
        return self.made

    def key(self, table: str) -> str:
        """Return a foreign key to the table, skewed toward its first ID and sometimes orphaned."""
        ids = self.ids[table]
        candidates = [ids[0], self.choice(ids[: len(ids) * 3 // 4 + 2]), "nobody"]
        return self.choices(candidates, [33, 64, 3])[0]

    def maybe(self, value: object, probability: float = 0.9) -> object:
        return value if self.random() < probability else None

    def moment(self) -> datetime:
        year, month = divmod(self.randrange(2024 * 12, 2026 * 12 + 2), 12)
        month_start = datetime(year, month + 1, 1, tzinfo=timezone.utc)
        offset = timedelta(hours=self.choice([0, 0, -14, -38, 24, 14 * 24 + 7]))
        return month_start + offset + self.choice(_TIMESTAMP_OFFSETS)

    def after(self, timestamp: datetime) -> datetime:
        return timestamp + self.choice(_DURATIONS) + self.choice(_TIMESTAMP_OFFSETS)

    def near(self, table: str, key: str, column: str) -> datetime:
        row = next((row for row in self.made[table] if row["id"] == key), None)
        return self.after(row[column]) if row and self.random() < 0.8 else self.moment()

    def customer(self) -> dict:
        format_text = self.choice([str, str, str.upper, " {} ".format, "\t{}".format])
        return {
            "name": self.choice(
                [format_text(f"Über {self.randrange(12)}"), " ", 'Q "x"\n']
            ),
            "email": format_text(f"m{self.randrange(45)}@mail.example"),
            "country": self.choice(["ZA", "ZA", "za", "US", "U ", "  ", "", None]),
            "created_at": self.moment(),
        }

    def subscription(self) -> dict:
        start = self.moment()
        return {
            "customer_id": self.choice(
                [*[self.key("customers")] * 4, self.choice(self.ids["customers"])]
            ),
            "plan_id": self.choice([self.key("plans"), *self.ids["plans"]]),
            "status": self.choice(schema.SUBSCRIPTION_STATUSES),
            "billing_cycle": self.choice(schema.BILLING_CYCLES),
            "started_at": start,
            "cancelled_at": self.maybe(
                self.choice([self.after(start)] * 3 + [self.moment()]), 0.7
            ),
            "trial_ends_at": self.maybe(self.after(start), 0.4),
        }

    def invoice(self) -> dict:
        subscription_id = self.key("subscriptions")
        start = self.near("subscriptions", subscription_id, "started_at")
        return {
            "subscription_id": subscription_id,
            "customer_id": self.key("customers"),
            "amount": self.choice(AMOUNTS),
            "currency": self.choice(["ZAR", "ZAR", "zar", "USD", "R  "]),
            "status": self.choice(["paid", *schema.INVOICE_STATUSES]),
            "period_start": start.date(),
            "period_end": start.date()
            + timedelta(days=self.choice([30, 30, 365, 1, 0, -3])),
            "paid_at": self.maybe(self.after(start), 0.6),
            "created_at": start,
        }

    def payment(self) -> dict:
        invoice_id = self.key("invoices")
        return {
            "invoice_id": invoice_id,
            "customer_id": self.key("customers"),
            "amount": self.choice(AMOUNTS),
            "payment_method": self.maybe(self.choice(schema.PAYMENT_METHODS)),
            "status": self.choice(["succeeded", *schema.PAYMENT_STATUSES]),
            "processed_at": self.near("invoices", invoice_id, "created_at"),
        }

    def event(self) -> dict:
        subscription = self.choice(self.made["subscriptions"])
        start = subscription["started_at"]
        return {
            "customer_id": self.choice(
                [subscription["customer_id"], self.key("customers")]
            ),
            "event_type": self.choice(
                ["upgrade", "downgrade", "churn", *schema.EVENT_TYPES]
            ),
            "old_plan_id": self.maybe(self.key("plans")),
            "new_plan_id": self.maybe(self.key("plans")),
            "occurred_at": self.choice(
                [self.after(start), subscription["cancelled_at"] or start]
            ),
            "metadata": self.choice(METADATA),
        }

    def cancel_request(self) -> tuple:
        return self.maybe(self.key("subscriptions")), self.maybe(self.moment())

    def reactivation_request(self) -> tuple:
        billing_cycle = self.choice([*schema.BILLING_CYCLES, "monthly", "Annual"])
        request = (
            self.key("customers"),
            self.key("plans"),
            billing_cycle,
            self.moment(),
        )
        return tuple(map(self.maybe, request))

    def plan_change_request(self) -> tuple:
        subscription_id = self.key("subscriptions")
        changed_at = self.near("subscriptions", subscription_id, "started_at")
        return tuple(map(self.maybe, (subscription_id, self.key("plans"), changed_at)))

    def erasure_request(self) -> tuple:
        return (self.maybe(self.choice([*self.ids["customers"], "nobody", ""])),)

    def inbound_record(self) -> tuple:
        table_names = [
            *schema.STORED_TABLES,
            "payments",
            "subscriptions",
            "subscriptions",
        ]
        table = schema.STORED_TABLES[self.choice(table_names)]
        is_update = table is schema.SUBSCRIPTIONS and self.random() < 0.6
        fields = {
            field.name: self.sent_text(table, field)
            for field in table.fields
            if self.random() < (0.3 if is_update and field.name != "id" else 0.96)
        }
        payload = json.dumps(
            {**fields, "ID": "ignored"}, ensure_ascii=self.random() < 0.5
        )
        return (
            self.choices([table.name, table.name.upper(), None], [96, 2, 2])[0],
            "update" if is_update else "insert",
            self.choices([payload, self.choice(MALFORMED_PAYLOADS)], [95, 5])[0],
        )

    def sent_text(self, table: schema.Table, field: schema.Field) -> str | None:
        if self.random() < 0.08:
            return self.maybe(self.choice(INVALID_TEXT_VALUES[field.type]), 0.7)
        if field.name == "id" or field.parent:
            key_table = field.parent or table.name
            new_id = f"new-{key_table}-{self.randrange(30)}"
            return self.choices(
                [self.key(key_table), new_id], [3, 1] if field.parent else [1, 2]
            )[0]
        if field.unique:
            return self.choice(["Basic", f"m{self.randrange(90)}@mail.example"])
        free_text = ['{"a": [1]}', "7"] if field.holds_json else ["ZA", "x"]
        return self.choice(
            field.allowed or VALID_TEXT_VALUES.get(field.type, free_text)
        )

"""Table schemas for a subscription business: columns, types, defaults and constraints.

Parquet enforces none of these constraints. They are declared once here as metadata shared by the
readers, the loader and the audits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

TEXT = "string"
INT = "int"
BIGINT = "bigint"
DATE = "date"
TIMESTAMP = "timestamp"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(18,2)"

BILLING_CURRENCY = "ZAR"

# Allowed values for enum columns.
SUBSCRIPTION_STATUSES = ("active", "cancelled", "paused", "trialing")
BILLING_CYCLES = ("monthly", "annual")
INVOICE_STATUSES = ("paid", "unpaid", "void")
PAYMENT_METHODS = ("card", "eft", "paypal")
PAYMENT_STATUSES = ("succeeded", "failed", "refunded")
EVENT_TYPES = (
    "signup",
    "upgrade",
    "downgrade",
    "churn",
    "reactivate",
    "trial_start",
    "trial_end",
)


class SchemaError(Exception):
    """Raised when a table is missing or does not match its declared schema."""


class GeneratedDefault(Enum):
    """Default values generated at write time."""

    FRESH_ID = "a new unique id"
    AS_OF = "the time of the run"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``parent`` names the table that a foreign key references."""

    name: str
    type: str = TEXT
    required: bool = True
    default: str | int | GeneratedDefault | None = None
    max_length: int | None = None
    allowed: tuple[str, ...] | None = None
    parent: str | None = None
    unique: bool = False
    holds_json: bool = False
    blank_padded: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema. ``key`` is the primary key used for upserts."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def column_types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


def define_table(name: str, key: Sequence[str], /, **column_types: str) -> Table:
    """Define a table with column types and a key but no constraints."""
    fields = (
        Field(column, data_type, required=False)
        for column, data_type in column_types.items()
    )
    return Table(name, tuple(fields), tuple(key))


_ID_FIELD = Field("id", default=GeneratedDefault.FRESH_ID, unique=True)

PLANS = Table(
    "plans",
    (
        _ID_FIELD,
        Field("name", max_length=100, unique=True),
        Field("price_monthly", MONEY),
        Field("price_annual", MONEY),
        Field("max_seats", INT, default=1),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        _ID_FIELD,
        Field("name", max_length=255),
        Field("email", max_length=255, unique=True),
        Field("country", required=False, max_length=2, blank_padded=True),
        Field("created_at", TIMESTAMP, default=GeneratedDefault.AS_OF),
    ),
)

SUBSCRIPTIONS = Table(
    "subscriptions",
    (
        _ID_FIELD,
        Field("customer_id", parent="customers"),
        Field("plan_id", parent="plans"),
        Field("status", default="active", max_length=20, allowed=SUBSCRIPTION_STATUSES),
        Field(
            "billing_cycle", default="monthly", max_length=10, allowed=BILLING_CYCLES
        ),
        Field("started_at", TIMESTAMP, default=GeneratedDefault.AS_OF),
        Field("cancelled_at", TIMESTAMP, required=False),
        Field("trial_ends_at", TIMESTAMP, required=False),
    ),
)

INVOICES = Table(
    "invoices",
    (
        _ID_FIELD,
        Field("subscription_id", parent="subscriptions"),
        Field("customer_id", parent="customers"),
        Field("amount", MONEY),
        Field("currency", default=BILLING_CURRENCY, max_length=3, blank_padded=True),
        Field("status", default="unpaid", max_length=10, allowed=INVOICE_STATUSES),
        Field("period_start", DATE),
        Field("period_end", DATE),
        Field("paid_at", TIMESTAMP, required=False),
        Field("created_at", TIMESTAMP, default=GeneratedDefault.AS_OF),
    ),
)

PAYMENTS = Table(
    "payments",
    (
        _ID_FIELD,
        Field("invoice_id", parent="invoices"),
        Field("customer_id", parent="customers"),
        Field("amount", MONEY),
        Field(
            "payment_method",
            required=False,
            default="card",
            max_length=20,
            allowed=PAYMENT_METHODS,
        ),
        Field("status", default="succeeded", max_length=15, allowed=PAYMENT_STATUSES),
        Field("processed_at", TIMESTAMP, default=GeneratedDefault.AS_OF),
    ),
)

CUSTOMER_EVENTS = Table(
    "customer_events",
    (
        _ID_FIELD,
        Field("customer_id", parent="customers"),
        Field("event_type", max_length=20, allowed=EVENT_TYPES),
        Field("old_plan_id", required=False, parent="plans"),
        Field("new_plan_id", required=False, parent="plans"),
        Field("occurred_at", TIMESTAMP, default=GeneratedDefault.AS_OF),
        Field("metadata", required=False, holds_json=True),
    ),
)

# In dependency order: parent tables come before their children.
STORED_TABLES = {
    table.name: table
    for table in (PLANS, CUSTOMERS, SUBSCRIPTIONS, INVOICES, PAYMENTS, CUSTOMER_EVENTS)
}

PARENT_TABLES = sorted(
    {
        field.parent
        for table in STORED_TABLES.values()
        for field in table.fields
        if field.parent
    }
)

# Feeds are unvalidated and delivered at least once: rows with the same key are exact duplicates.
CANCEL_REQUESTS = define_table(
    "cancel_requests",
    ["request_id"],
    request_id=BIGINT,
    subscription_id=TEXT,
    cancelled_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

REACTIVATION_REQUESTS = define_table(
    "reactivation_requests",
    ["request_id"],
    request_id=BIGINT,
    customer_id=TEXT,
    plan_id=TEXT,
    billing_cycle=TEXT,
    reactivated_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

PLAN_CHANGE_REQUESTS = define_table(
    "plan_change_requests",
    ["request_id"],
    request_id=BIGINT,
    subscription_id=TEXT,
    new_plan_id=TEXT,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

ERASURE_REQUESTS = define_table(
    "erasure_requests",
    ["request_id"],
    request_id=BIGINT,
    customer_id=TEXT,
    received_at=TIMESTAMP,
)

INBOUND_RECORDS = define_table(
    "inbound_records",
    ["record_id"],
    record_id=BIGINT,
    table_name=TEXT,
    op=TEXT,
    payload=TEXT,
    issued_at=TIMESTAMP,
)


def get_stored_table(name: str) -> Table:
    """Look up a stored table's schema by a user-supplied name, raising ``SchemaError`` if unknown."""
    if name not in STORED_TABLES:
        raise SchemaError(f"Table {name} is not one of {', '.join(STORED_TABLES)}")
    return STORED_TABLES[name]

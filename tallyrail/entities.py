"""Definitions of the three banking entities, shared by all jobs.

Transactions, payments and credit applications have different column names but the same
structure: an id, a party, a kind, an amount and so on. Each of these is a *field* in the
*common record schema*, and each entity maps those fields to its own columns. Jobs operate
on the common schema, so a single pass over mixed events handles all three entities.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column in the common record schema."""

    name: str
    sql_type: str
    max_length: int | None = None
    required: bool = True


BUSINESS_FIELDS = (
    Field("record_id", "bigint"),
    Field("party_id", "bigint"),
    Field("creditor_account", "bigint"),
    Field("kind", "string", max_length=30),
    Field("amount", "decimal(18,2)"),
    Field("approved_amount", "decimal(18,2)", required=False),
    Field("currency", "string", max_length=3),
    Field("interest_rate", "decimal(5,2)", required=False),
    Field("term_months", "int", required=False),
    Field("status", "string", max_length=20),
    Field("business_date", "date"),
)
EVENT_TIMESTAMP = Field("event_timestamp", "timestamp")
EVENT_FIELDS = (*BUSINESS_FIELDS, EVENT_TIMESTAMP)

BUSINESS_COLUMNS = [field.name for field in BUSINESS_FIELDS]
RECORD_KEY = ["entity", "record_id"]
SUMMARY_COLUMNS = ["party_id", "amount", "currency", "status", "event_timestamp"]
PARTITION_KEY = ["kafka_topic", "partition_id"]
OFFSET_KEY = [*PARTITION_KEY, "kafka_offset"]
LOG_ORDER_COLUMNS = ["published_at", *OFFSET_KEY]

HEADER_COLUMNS = ["event_id", "event_type"]
MAX_HEADER_LENGTH = 100

SOURCE_SYSTEM = "CORE_BANKING"
SOURCE_SCHEMA = "core"

NEW = "NEW"
PROCESSED = "PROCESSED"
ERROR = "ERROR"


@dataclass(frozen=True, eq=False)
class Entity:
    """A banking record type.

    ``columns`` maps field names to entity-specific column names. A row is published as
    ``settled_event`` if its status is in ``settled_statuses``, otherwise as ``created_event``.
    """

    name: str
    noun: str
    columns: Mapping[str, str]
    kinds: tuple[str, ...]
    statuses: tuple[str, ...]
    default_status: str
    open_statuses: tuple[str, ...]
    created_event: str
    settled_event: str | None = None
    settled_statuses: tuple[str, ...] = ()

    @property
    def fields(self) -> dict[str, Field]:
        """Business fields keyed by entity-specific column name, in table order."""
        return {
            self.columns[f.name]: f for f in BUSINESS_FIELDS if f.name in self.columns
        }

    @property
    def event_fields(self) -> dict[str, Field]:
        """Fields parsed from an event: the business fields followed by the event timestamp."""
        return {**self.fields, EVENT_TIMESTAMP.name: EVENT_TIMESTAMP}

    @property
    def id_column(self) -> str:
        return self.columns["record_id"]

    @property
    def topic(self) -> str:
        return f"{SOURCE_SCHEMA}.{self.name}"

    @property
    def event_types(self) -> list[str]:
        return [name for name in (self.created_event, self.settled_event) if name]


# Column names, allowed values and event types defined by the core banking system.
TRANSACTIONS = Entity(
    name="transactions",
    noun="transaction",
    columns={
        "record_id": "transaction_id",
        "party_id": "account_id",
        "kind": "transaction_type",
        "amount": "amount",
        "currency": "currency",
        "status": "status",
        "business_date": "booking_date",
    },
    kinds=("DEPOSIT", "WITHDRAWAL", "TRANSFER", "FEE"),
    statuses=("PENDING", "COMPLETED", "REJECTED", "CANCELLED"),
    default_status="PENDING",
    open_statuses=("PENDING",),
    created_event="TRANSACTION_CREATED",
)
PAYMENTS = Entity(
    name="payments",
    noun="payment",
    columns={
        "record_id": "payment_id",
        "party_id": "debtor_account",
        "creditor_account": "creditor_account",
        "kind": "payment_method",
        "amount": "amount",
        "currency": "currency",
        "status": "status",
        "business_date": "execution_date",
    },
    kinds=("SEPA", "INSTANT", "CARD", "DIRECT_DEBIT"),
    statuses=("CREATED", "PROCESSING", "COMPLETED", "FAILED", "CANCELLED"),
    default_status="CREATED",
    open_statuses=("CREATED", "PROCESSING"),
    created_event="PAYMENT_CREATED",
    settled_event="PAYMENT_COMPLETED",
    settled_statuses=("COMPLETED",),
)
CREDIT = Entity(
    name="credit",
    noun="credit",
    columns={
        "record_id": "credit_id",
        "party_id": "customer_id",
        "kind": "credit_type",
        "amount": "requested_amount",
        "approved_amount": "approved_amount",
        "currency": "currency",
        "interest_rate": "interest_rate",
        "term_months": "term_months",
        "status": "status",
    },
    kinds=("PERSONAL", "MORTGAGE", "CAR", "OVERDRAFT"),
    statuses=("REQUESTED", "UNDER_REVIEW", "APPROVED", "REJECTED", "ACTIVE", "CLOSED"),
    default_status="REQUESTED",
    open_statuses=("REQUESTED", "UNDER_REVIEW"),
    created_event="CREDIT_REQUESTED",
    settled_event="CREDIT_APPROVED",
    settled_statuses=("APPROVED", "ACTIVE"),
)

ENTITIES = (TRANSACTIONS, PAYMENTS, CREDIT)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

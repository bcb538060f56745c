"""Tests for bulk loads into the core tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tallyrail.entities import CREDIT, TRANSACTIONS
from tallyrail.functions.times import utc
from tallyrail.plans.loading import (
    REJECTED_INSERTS,
    load_core_credit,
    load_core_transactions,
)
from tallyrail.sources.catalog import CORE, INSERTS
from tests.building import core_row
from tests.comparing import collect_rows

SUBMITTED_AT = utc("2025-10-31T23:59:59")


def add_insert_requests(bank, entity, rows: list[dict]) -> None:
    bank.add(
        INSERTS[entity],
        [
            {**row, "request_id": i, "submitted_at": SUBMITTED_AT}
            for i, row in enumerate(rows)
        ][::-1],
    )


def test_load_processes_requests_in_order_and_is_idempotent(bank):
    cases = [
        (
            core_row(
                TRANSACTIONS,
                None,
                status=None,
                booking_date=None,
                created_at=None,
                currency="EUR  ",
            ),
            "inserted",
            91,
        ),
        (core_row(TRANSACTIONS, 5), "duplicate_key", None),
        (core_row(TRANSACTIONS, 6, amount=Decimal(0)), "check_failed", None),
        (core_row(TRANSACTIONS, 6), "inserted", 6),
        (core_row(TRANSACTIONS, 6), "duplicate_key", None),
        (core_row(TRANSACTIONS, 90, currency="EURO", amount=None), "too_long", None),
        (
            core_row(TRANSACTIONS, None, account_id=None, status="done"),
            "null_value",
            None,
        ),
        (core_row(TRANSACTIONS, None, status="PENDING "), "check_failed", None),
        (core_row(TRANSACTIONS, None), "inserted", 92),
    ]
    bank.add(CORE[TRANSACTIONS], [core_row(TRANSACTIONS, 5)])
    add_insert_requests(bank, TRANSACTIONS, [row for row, *_ in cases])
    outcomes = collect_rows(bank.run(load_core_transactions), "request_id")
    assert [(row["outcome"], row["transaction_id"]) for row in outcomes] == [
        case[1:] for case in cases
    ]
    inserted_values = [
        outcomes[0][column]
        for column in ("status", "booking_date", "created_at", "currency")
    ]
    assert inserted_values == ["PENDING", date(2025, 10, 31), SUBMITTED_AT, "EUR"]

    assert collect_rows(bank.run(load_core_transactions), "request_id") == outcomes
    assert sorted(
        row.transaction_id for row in bank.site().read(CORE[TRANSACTIONS]).collect()
    ) == [5, 6, 91, 92]
    rejected = {
        row.request_id: row.currency
        for row in bank.site().read(REJECTED_INSERTS[TRANSACTIONS]).collect()
    }
    assert sorted(rejected) == [1, 2, 4, 5, 6, 7] and rejected[5] == "EURO"


def test_optional_credit_columns_allow_null_but_enforce_lower_bounds(bank):
    columns = ("approved_amount", "interest_rate", "term_months")
    add_insert_requests(
        bank,
        CREDIT,
        [
            core_row(CREDIT, None, **{column: value})
            for column in columns
            for value in (None, 0, -1)
        ],
    )
    ids = [
        row["credit_id"]
        for row in collect_rows(bank.run(load_core_credit), "request_id")
    ]
    assert ids == [1, 2, None, 3, 4, None, 5, None, None]

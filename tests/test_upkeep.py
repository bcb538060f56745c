"""Tests for jobs that run repeatedly against the same deployment."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyrail.entities import PAYMENTS, TRANSACTIONS
from tallyrail.plans.derived import (
    decode_typed_events,
    load_payment_events,
    rebuild_stage_as_of,
)
from tallyrail.plans.ingest import ingest
from tallyrail.plans.process import process
from tallyrail.plans.upkeep import (
    archive_raw_events,
    quarantine_dead_letters,
    requeue_failed_events,
    route_events,
)
from tallyrail.reports.lookups import rebuild_lookup_table, lookup_account_transactions
from tallyrail.sources.catalog import MESSAGES, RAW, STAGE
from tests.building import NOON, envelope, message, raw_event, stage_row
from tests.comparing import collect_rows


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (route_events, "routed_events/*/route=payments"),
        (quarantine_dead_letters, "dead_letters/*/reason=payload"),
        (decode_typed_events, "typed_events/*/entity=payments/event_day=2025-10-01"),
        (load_payment_events, "payment_events/*"),
        (rebuild_stage_as_of, "rebuilt_stage_payments/*"),
    ],
)
def test_rerun_is_idempotent(bank, job, folder):
    bank.add(
        RAW,
        [raw_event(1, PAYMENTS, envelope(PAYMENTS, 1)), raw_event(2, PAYMENTS, "[]")],
    )
    first_run_rows = sorted(bank.run(job).collect())
    assert first_run_rows and sorted(bank.run(job).collect()) == first_run_rows
    assert list(Path(bank.work_dir).glob(f"{folder}/*.parquet"))


def test_requeued_events_are_reprocessed(bank):
    error_fields = {
        "processing_status": "ERROR",
        "processed_at": NOON,
        "error_message": "timeout",
    }
    payloads = {
        1: envelope(PAYMENTS, 1),
        2: envelope(PAYMENTS, 2),
        3: envelope(PAYMENTS, 3, amount=None),
    }
    bank.add(
        RAW,
        [
            *(
                raw_event(i, PAYMENTS, payload, **error_fields)
                for i, payload in payloads.items()
            ),
            raw_event(4, PAYMENTS, payloads[2]),
        ],
    )
    process(bank.site())
    decisions = [
        row["decision"] for row in collect_rows(bank.run(requeue_failed_events), "id")
    ]
    assert decisions == ["requeued", "superseded", "still_malformed"]
    stored_statuses = [
        {name: row[name] for name in error_fields}
        for row in collect_rows(bank.site().layers().raw_events(), "id")
    ]
    assert stored_statuses[:3] == [
        {"processing_status": "NEW", "processed_at": None, "error_message": None},
        error_fields,
        error_fields,
    ]
    assert process(bank.site()) == (1, 0, 1)


def test_archiving_preserves_event_offsets_and_ids(bank):
    bank.add(
        RAW,
        [raw_event(1, PAYMENTS, "[]"), raw_event(2, PAYMENTS, envelope(PAYMENTS, 1))],
    )
    bank.add(MESSAGES, [message(PAYMENTS, offset, "{}") for offset in (2, 3)])
    process(bank.site(), now=NOON)
    event_locations = collect_rows(bank.run(archive_raw_events), "id")
    assert [(row["kept_in"], row["archive_day"]) for row in event_locations] == [
        ("live", None),
        ("archive", NOON.date()),
    ]
    assert collect_rows(bank.run(archive_raw_events), "id") == event_locations

    assert ingest(bank.site()) == (1, 0)
    live_events = collect_rows(bank.site().layers().raw_events(), "id")
    assert [(row["id"], row["processing_status"]) for row in live_events] == [
        (1, "ERROR"),
        (3, "NEW"),
    ]
    assert [row.raw_id for row in bank.run(rebuild_stage_as_of).collect()] == [2]


def test_lookups_reflect_all_changes_and_are_read_only(bank):
    def get_transaction_ids(**filters) -> list[int]:
        return sorted(
            row.transaction_id
            for row in bank.run(
                lookup_account_transactions, account=501, **filters
            ).collect()
        )

    bank.add(
        STAGE[TRANSACTIONS],
        [
            stage_row(TRANSACTIONS, 1, 1, status=""),
            stage_row(TRANSACTIONS, 2, 2, status="odd"),
        ],
    )
    bank.add(RAW, [raw_event(3, TRANSACTIONS, envelope(TRANSACTIONS, 3))])
    assert (
        get_transaction_ids(),
        get_transaction_ids(status=""),
        get_transaction_ids(status="COMPLETED"),
    ) == ([1, 2], [1], [])
    assert bank.site().warehouse.snapshot().version == 1
    bank.add(
        RAW, [raw_event(4, TRANSACTIONS, envelope(TRANSACTIONS, 2, account_id=502))]
    )
    process(bank.site())
    paths_before = set(Path(bank.work_dir).rglob("*"))
    assert (get_transaction_ids(), get_transaction_ids(status="COMPLETED")) == (
        [1, 3],
        [3],
    )
    bank.add(
        STAGE[TRANSACTIONS],
        [stage_row(TRANSACTIONS, 5, 5), stage_row(TRANSACTIONS, 3, 6)],
    )
    assert get_transaction_ids() == [1, 3, 5]
    os.utime(bank.add(STAGE[TRANSACTIONS], [stage_row(TRANSACTIONS, 7, 7)]), (0, 0))
    assert get_transaction_ids() == [1, 3, 5, 7]
    assert set(Path(bank.work_dir).rglob("*")) == paths_before
    rebuild_lookup_table(bank.site(), TRANSACTIONS)
    assert get_transaction_ids() == [1, 3, 5, 7]

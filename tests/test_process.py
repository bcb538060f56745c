"""Tests for event processing: upsert rules, batching, failure recovery and concurrent runs."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import pytest

from tallyrail.entities import CREDIT, PAYMENTS, TRANSACTIONS
from tallyrail.plans import process as processing
from tallyrail.plans.drills import inject_failure_before_write
from tallyrail.plans.process import backlog_oldest_batch, process, upsert_stage_credit
from tallyrail.plans.upkeep import compact_tables
from tallyrail.sources.catalog import OUTCOMES, RAW, STAGE
from tallyrail.sources.warehouse import ConcurrentChange
from tests.building import envelope, minutes_after_noon, raw_event, stage_row
from tests.comparing import collect_rows


def get_staged_amounts(bank) -> dict[int, int]:
    return dict(
        bank.site().read(STAGE[PAYMENTS]).select("payment_id", "amount").collect()
    )


def get_processing_states(bank) -> list[tuple]:
    return [
        (row["processing_status"], row["error_message"])
        for row in collect_rows(bank.site().layers().raw_events(), "id")
    ]


@pytest.fixture
def six_events(bank):
    """Add events 10 to 60, alternating between payments 1 and 2, with each amount equal to the event ID."""
    bank.add(
        RAW,
        [
            raw_event(i * 10, PAYMENTS, envelope(PAYMENTS, 2 - i % 2, amount=i * 10))
            for i in range(6, 0, -1)
        ],
    )
    return bank


def test_upserts_latest_valid_event_and_isolates_failures(bank):
    bank.add(
        STAGE[PAYMENTS],
        [stage_row(PAYMENTS, 8, offset=5), stage_row(PAYMENTS, 9, offset=6)],
    )
    bank.add(
        STAGE[CREDIT],
        [{**stage_row(CREDIT, 3, offset=2), "kafka_topic": PAYMENTS.topic}],
    )
    events = [
        raw_event(
            1, PAYMENTS, envelope(PAYMENTS, 1, amount=1), event_type="PAYMENT_COMPLETED"
        ),
        raw_event(
            2,
            PAYMENTS,
            envelope(
                PAYMENTS, 1, amount=-2, status="ON_HOLD", at=minutes_after_noon(-99)
            ),
        ),
        raw_event(3, PAYMENTS, envelope(PAYMENTS, 1, amount="three")),
        raw_event(4, PAYMENTS, envelope(PAYMENTS, 1, amount=4), processing_status=None),
        raw_event(5, PAYMENTS, envelope(PAYMENTS, 1, amount=5)),
        raw_event(6, PAYMENTS, envelope(PAYMENTS, 9, amount=6)),
    ]
    bank.add(RAW, events)
    assert process(bank.site()) == (3, 2, 5)
    assert get_staged_amounts(bank) == {1: -2, 8: 10, 9: 6}
    processed = ("PROCESSED", None)
    assert get_processing_states(bank) == [
        processed,
        processed,
        ("ERROR", "Invalid value for amount"),
        (None, None),
        ("ERROR", "Position already used"),
        processed,
    ]

    version = bank.site().warehouse.snapshot().version
    assert process(bank.site()) == process(bank.site(), None) == (0, 0, 0)
    assert bank.site().warehouse.snapshot().version == version


def test_single_entity_upsert_leaves_other_entities_pending(bank):
    bank.add(
        STAGE[CREDIT], [stage_row(CREDIT, 1, offset=0, approved_amount=Decimal(5))]
    )
    bank.add(
        RAW,
        [
            raw_event(1, TRANSACTIONS, envelope(TRANSACTIONS, 1)),
            raw_event(2, CREDIT, envelope(CREDIT, 1)),
        ],
    )
    [row] = collect_rows(bank.run(upsert_stage_credit, now=minutes_after_noon(1)))
    assert (row["approved_amount"], row["kafka_offset"], row["loaded_at"]) == (
        None,
        2,
        minutes_after_noon(1),
    )
    assert get_processing_states(bank) == [("NEW", None), ("PROCESSED", None)]
    assert process(bank.site()) == (1, 0, 1)


def test_batches_process_oldest_events_first(six_events):
    assert process(six_events.site(), 1) == (1, 0, 1)
    assert process(six_events.site(), 3) == (3, 0, 3)
    assert get_staged_amounts(six_events) == {1: 30, 2: 40}
    assert process(six_events.site(), 3) == (2, 0, 2)
    assert get_staged_amounts(six_events) == {1: 50, 2: 60}


def test_compaction_preserves_rows(six_events):
    six_events.add(
        STAGE[PAYMENTS],
        [stage_row(PAYMENTS, record_id, record_id) for record_id in (1, 3)],
    )
    deployment = six_events.site()
    tables = [RAW, OUTCOMES, STAGE[PAYMENTS]]
    for _ in range(3):
        process(deployment, 1)
    for max_parts, full_compaction, expected_parts in ((1, False, 1), (0, True, 0)):
        assert compact_tables(deployment, tables, max_parts, full_compaction) == [
            OUTCOMES.name,
            STAGE[PAYMENTS].name,
        ]
        assert (
            len(deployment.warehouse.snapshot().later_parts(STAGE[PAYMENTS]))
            == expected_parts
        )
        assert get_staged_amounts(six_events) == {1: 30, 2: 20, 3: 10}
        assert (
            get_processing_states(six_events)
            == [("PROCESSED", None)] * 3 + [("NEW", None)] * 3
        )


def test_failed_batch_does_not_expose_partial_writes(six_events):
    assert inject_failure_before_write(six_events.site(), OUTCOMES, process)
    assert list(Path(six_events.work_dir, "stage_payments").rglob("*.parquet"))
    assert (get_staged_amounts(six_events), get_processing_states(six_events)) == (
        {},
        [("NEW", None)] * 6,
    )
    assert process(six_events.site()) == (6, 0, 6)
    assert get_staged_amounts(six_events) == {1: 50, 2: 60}


def test_late_arriving_event_with_low_id_is_processed(spark, six_events):
    process(six_events.site(), None)
    six_events.add(RAW, [raw_event(15, PAYMENTS, envelope(PAYMENTS, 3))])
    assert [
        row.id for row in backlog_oldest_batch(spark, six_events.work_dir).collect()
    ] == [15]
    assert process(six_events.site(), None) == (1, 0, 1)

    os.utime(
        six_events.add(RAW, [raw_event(5, PAYMENTS, envelope(PAYMENTS, 4))]), (0, 0)
    )
    assert process(six_events.site(), 1) == (1, 0, 1)
    assert get_processing_states(six_events) == [("PROCESSED", None)] * 8


def test_concurrent_runs_cannot_both_commit(six_events, monkeypatch):
    def plan_after_concurrent_commit(*args):
        monkeypatch.undo()
        assert process(six_events.site(), 1) == (1, 0, 1)
        return processing.plan_batch(*args)

    monkeypatch.setattr(processing, "plan_batch", plan_after_concurrent_commit)
    with pytest.raises(ConcurrentChange, match="event_outcomes"):
        process(six_events.site(), 4)
    assert get_staged_amounts(six_events) == {1: 10}
    assert (
        get_processing_states(six_events) == [("PROCESSED", None)] + [("NEW", None)] * 5
    )

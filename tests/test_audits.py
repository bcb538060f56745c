"""Edge-case tests for the audits, using small inputs and hand-computed expected results.

The malformed payloads are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, timedelta, timezone
from hashlib import sha256

from tallyrail.audits import integrity, raw_events, reconciliation, topics
from tallyrail.entities import CREDIT, PAYMENTS, TRANSACTIONS
from tallyrail.plans.derived import record_version_history
from tallyrail.sources.catalog import CORE, INSERTS, WATERMARKS, MESSAGES, RAW, STAGE
from tests.building import (
    NOON,
    core_row,
    envelope,
    marks,
    message,
    minutes_after_noon,
    raw_event,
    stage_row,
)


def payment_message(offset: int, payment_id: int, **overrides) -> dict:
    return message(PAYMENTS, offset, envelope(PAYMENTS, payment_id, **overrides))


def payment_event(raw_id: int, payment_id: int, **overrides) -> dict:
    return raw_event(raw_id, PAYMENTS, envelope(PAYMENTS, payment_id, **overrides))


def test_watermark_audit_counts_skipped_rows_only_since_earliest_message(bank):
    bank.add(WATERMARKS, marks(payments=3, credit=0))
    bank.add(
        CORE[PAYMENTS],
        [core_row(PAYMENTS, i, created_at=minutes_after_noon(i)) for i in range(1, 6)],
    )
    bank.add(
        MESSAGES,
        [
            payment_message(2, 3),
            payment_message(7, 4),
            payment_message(8, 5, amount="?"),
        ],
    )
    assert bank.result(reconciliation.audit_extract_marks) == {
        ("payments", 3, 4, 2, 1, 1),
        ("credit", 0, None, 0, 0, 0),
        ("transactions", None, None, None, None, None),
    }


def test_key_partition_audit_breaks_ties_by_lowest_partition_and_includes_empty_keys(
    bank,
):
    positions_by_key = {
        "": [(5, 1), (5, 1), (2, 1)],
        "a": [(1, 1), (4, 1), (4, 2)],
        "b": [(1, 2)],
        None: [(1, 3), (2, 3)],
    }
    for key, positions in positions_by_key.items():
        bank.add(
            MESSAGES,
            [
                message(CREDIT, offset, None, message_key=key, partition_id=partition)
                for partition, offset in positions
            ],
        )
    assert bank.result(topics.audit_key_partitions) == {
        ("core.credit", "", 2, 2, 2, 1),
        ("core.credit", "a", 2, 3, 4, 1),
    }


def test_event_with_equal_timestamp_is_not_late(bank):
    timestamps = [
        NOON,
        NOON.astimezone(timezone(timedelta(hours=-2))),
        minutes_after_noon(-1),
        minutes_after_noon(5),
        NOON,
    ]
    bank.add(RAW, [payment_event(i, 1, at=ts) for i, ts in enumerate(timestamps)])
    assert bank.result(raw_events.audit_late_events) == {
        (2, "payments", 1, minutes_after_noon(-1), NOON, False),
        (4, "payments", 1, NOON, minutes_after_noon(5), True),
    }


def test_missed_update_requires_strictly_later_timestamp_and_changed_values(bank):
    updates = {
        1: (minutes_after_noon(1), 11),
        2: (minutes_after_noon(9), 11),
        3: (minutes_after_noon(9), 10),
        4: (minutes_after_noon(9), 11),
    }
    bank.add(
        CORE[PAYMENTS],
        [
            core_row(PAYMENTS, i, updated_at=ts, amount=amount)
            for i, (ts, amount) in updates.items()
        ],
    )
    bank.add(
        MESSAGES,
        [
            *(payment_message(i, i) for i in updates),
            payment_message(5, 4, amount="11.004"),
        ],
    )
    assert bank.result(reconciliation.audit_missed_updates) == {
        (
            "payments",
            2,
            "CREATED",
            "CREATED",
            10,
            11,
            minutes_after_noon(2),
            minutes_after_noon(9),
        )
    }


def test_position_reuse_audit_distinguishes_null_from_empty_header_fields(bank):
    event_ids = {1: None, 2: "", 3: "7", 4: "8"}
    bank.add(
        RAW,
        [
            raw_event(i, CREDIT, "[]", event_id=event_id, event_type=None)
            for i, event_id in event_ids.items()
        ],
    )
    values = {1: "{}", 2: "{}", 3: '{"event_id": 7}', 4: "{"}
    bank.add(
        MESSAGES,
        [message(CREDIT, offset, value) for offset, value in values.items()] * 2,
    )
    assert bank.result(topics.audit_position_reuse) == {
        (2, "core.credit", 0, 2, "", None, None, None)
    }


def test_number_formatting_does_not_create_new_version(bank):
    reformatted = payment_message(2, 1, amount=1e1, at=minutes_after_noon(5))
    publications = [payment_message(1, 1), reformatted, payment_message(3, 1, amount=2)]
    bank.add(
        MESSAGES,
        [*publications, publications[0], payment_message(4, 2), payment_message(4, 2)],
    )
    assert bank.result(topics.audit_republished_records) == {
        ("payments", 1, 3, 1, 2, minutes_after_noon(1), minutes_after_noon(3))
    }


def test_stage_lineage_audit_reports_each_verdict(bank):
    bank.add(STAGE[PAYMENTS], [stage_row(PAYMENTS, i, offset=i) for i in range(1, 6)])
    bank.add(RAW, [payment_event(2, 2, amount=None), payment_event(3, 9)])
    bank.add(RAW, [payment_event(4, 4, at=minutes_after_noon(1)), payment_event(5, 5)])
    assert bank.result(
        integrity.audit_stage_lineage, "record_id", "raw_id", "verdict"
    ) == {
        (1, None, "no_raw_event"),
        (2, 2, "malformed_event"),
        (3, 3, "other_record"),
        (4, 4, "values_differ"),
        (5, 5, "matches"),
    }


def test_stage_rules_reject_zero_only_in_some_fields_and_ignore_nulls(bank):
    zeros = dict.fromkeys(
        ("requested_amount", "approved_amount", "interest_rate", "term_months"), 0
    )
    bank.add(STAGE[CREDIT], [stage_row(CREDIT, 1, 1, **zeros)])
    bank.add(
        STAGE[CREDIT], [stage_row(CREDIT, 2, 2, term_months=None, interest_rate=-1)]
    )
    bank.add(
        STAGE[TRANSACTIONS],
        [stage_row(TRANSACTIONS, 1, 1, status="", transaction_type="fee")],
    )
    assert bank.result(integrity.audit_stage_rules) == {
        ("credit", 1, "requested_amount", "0.00"),
        ("credit", 1, "term_months", "0"),
        ("credit", 2, "interest_rate", "-1.00"),
        ("transactions", 1, "status", ""),
        ("transactions", 1, "transaction_type", "fee"),
    }


def test_unique_key_audit_ignores_keys_containing_nulls(bank):
    bank.add(CORE[CREDIT], [core_row(CREDIT, 1)])
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 1)])
    bank.add(
        INSERTS[CREDIT],
        [
            core_row(CREDIT, credit_id, request_id=i)
            for i, credit_id in enumerate((1, 1, None, None))
        ],
    )
    bank.add(MESSAGES, [message(CREDIT, 4, None)] * 2)
    bank.add(RAW, [raw_event(i, CREDIT, "{}", kafka_offset=None) for i in (1, 2)])
    assert bank.result(integrity.audit_unique_keys) == {
        ("credit_id", "1", 3),
        ("message_position", "core.credit/0/4", 2),
    }


def test_consumer_lag_distinguishes_gaps_from_pending_messages(bank):
    bank.add(
        MESSAGES,
        [
            *(message(CREDIT, offset, None) for offset in (1, 3, 5, 8, 8, 9)),
            message(PAYMENTS, 2, None),
        ],
    )
    bank.add(RAW, [raw_event(offset, CREDIT, "{}") for offset in (1, 5, 20)])
    assert bank.result(topics.consumer_lag) == {
        ("core.credit", 0, 5, 9, 5, 2, 1, minutes_after_noon(8)),
        ("core.payments", 0, 1, 2, None, 1, 0, minutes_after_noon(2)),
    }


def test_gaps_are_reported_only_between_ingested_offsets(bank):
    bank.add(
        RAW,
        [
            *(raw_event(i, CREDIT, "{}") for i in (2, 3, 7, 9)),
            raw_event(5, CREDIT, "{}", partition_id=None),
        ],
    )
    bank.add(
        MESSAGES,
        [
            *(message(CREDIT, offset, None) for offset in (1, 3, 4, 4, 6, 10)),
            message(PAYMENTS, 8, None),
        ],
    )
    assert bank.result(topics.raw_offset_gaps) == {
        ("core.credit", 0, 4, 6, 3, 2),
        ("core.credit", 0, 8, 8, 1, 0),
    }


def test_position_conflict_requires_different_record_of_same_entity(bank):
    bank.add(STAGE[PAYMENTS], [stage_row(PAYMENTS, i, offset=i) for i in (1, 2, 3)])
    bank.add(
        STAGE[CREDIT],
        [{**stage_row(CREDIT, 1, offset=4), "kafka_topic": PAYMENTS.topic}],
    )
    bank.add(
        RAW,
        [
            payment_event(1, 1),
            payment_event(2, 7),
            payment_event(3, 7, amount="?"),
            payment_event(4, 7),
        ],
    )
    bank.add(RAW, [{**payment_event(5, 8), "partition_id": None}])
    assert bank.result(raw_events.check_stage_positions) == {
        (2, "payments", 7, "held", 2),
        (5, "payments", 8, "incomplete", None),
    }


def test_daily_totals_reconcile_only_if_counts_and_sums_match(bank):
    later_date = date(2025, 10, 2)
    bank.add(
        CORE[PAYMENTS],
        [core_row(PAYMENTS, 1), core_row(PAYMENTS, 2, execution_date=later_date)],
    )
    bank.add(STAGE[PAYMENTS], [stage_row(PAYMENTS, 9, 9)])
    bank.add(CORE[TRANSACTIONS], [core_row(TRANSACTIONS, 1)])
    bank.add(
        STAGE[TRANSACTIONS],
        [
            stage_row(TRANSACTIONS, i, i, amount=amount)
            for i, amount in ((1, 12), (2, -2))
        ],
    )
    assert bank.result(reconciliation.reconcile_daily_totals) == {
        ("payments", NOON.date(), "EUR", 1, 10, 1, 10, 0, True),
        ("payments", later_date, "EUR", 1, 10, 0, 0, 10, False),
        ("transactions", NOON.date(), "EUR", 1, 10, 2, 10, 0, False),
    }


def test_trace_reports_furthest_layer_per_record(bank):
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, i) for i in (1, 2, 3, 4)])
    bank.add(
        MESSAGES,
        [
            payment_message(1, 1, status=None),
            *[payment_message(2, 2)] * 2,
            payment_message(3, 2),
        ],
    )
    bank.add(
        RAW,
        [
            payment_event(5, 3),
            {**payment_event(6, 3), "processing_status": None},
            payment_event(7, 4),
        ],
    )
    bank.add(STAGE[PAYMENTS], [stage_row(PAYMENTS, i, i) for i in (4, 5)])
    assert bank.result(reconciliation.trace_records_through_layers) == {
        ("payments", 1, 0, 0, None, "core"),
        ("payments", 2, 2, 0, None, "topic"),
        ("payments", 3, 0, 2, None, "raw"),
        ("payments", 4, 0, 1, "NEW", "stage"),
    }


def test_reverting_to_earlier_state_creates_new_version(bank):
    amounts = {1: "5.00", 2: 5, 4: 6, 5: "?", 7: 5}
    bank.add(
        RAW,
        [
            {**payment_event(i, 1, amount=amount), "received_at": minutes_after_noon(i)}
            for i, amount in amounts.items()
        ],
    )
    columns = (
        "version_no",
        "from_raw_id",
        "to_raw_id",
        "received_at",
        "events",
        "amount",
    )
    assert bank.result(record_version_history, *columns) == {
        (1, 1, 4, minutes_after_noon(1), 2, 5),
        (2, 4, 7, minutes_after_noon(4), 1, 6),
        (3, 7, None, minutes_after_noon(7), 1, 5),
    }


def test_schema_profile_uses_last_duplicate_key_and_counts_null_as_present(bank):
    payloads = [
        '{"a": 1, "\\u0061": null, "data": {"x.y": {"deep": 1}}}',
        json.dumps('{"a": null, "data": [1]}'),
        "[]",
    ]
    bank.add(
        RAW,
        [
            raw_event(i, CREDIT, payload, event_type=None)
            for i, payload in enumerate(payloads)
        ],
    )
    assert bank.result(raw_events.payload_schema_profile) == {
        (None, "envelope", "a", "null", 2, 0, 1),
        (None, "envelope", "data", "object", 1, 0, 0),
        (None, "envelope", "data", "array", 1, 1, 1),
        (None, "data", "x.y", "object", 1, 0, 0),
    }


def test_review_sample_takes_twenty_lowest_hashes_per_stratum(bank):
    statuses = [*["NEW"] * 25, None, ""]
    bank.add(
        RAW,
        [
            raw_event(i, CREDIT, "{}", processing_status=status)
            for i, status in enumerate(statuses)
        ],
    )
    hashed_rows = [
        (sha256(f"review:{i}".encode()).hexdigest(), i, statuses.count(s))
        for i, s in enumerate(statuses)
    ]
    assert bank.result(
        raw_events.sample_events_for_review, "ticket", "id", "stratum_size"
    ) == {*sorted(hashed_rows[:25])[:20], *hashed_rows[25:]}

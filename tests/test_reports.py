"""Edge case tests for the reports, using small inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from tallyrail.entities import CREDIT, PAYMENTS, TRANSACTIONS
from tallyrail.functions.times import utc
from tallyrail.plans.flow import run_incremental_cycles
from tallyrail.reports import ledger, lookups, operations, suspects
from tallyrail.sources.catalog import CORE, WATERMARKS, MESSAGES, RAW, STAGE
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

DAY = NOON.date()
NEXT_DAY = date(2025, 10, 2)
MICROSECOND = timedelta(microseconds=1)


def stage(bank, entity, *row_overrides: dict) -> None:
    """Add one stage row per dict of column overrides, with IDs starting at 1."""
    bank.add(
        STAGE[entity],
        [
            {**stage_row(entity, i, i), **overrides}
            for i, overrides in enumerate(row_overrides, start=1)
        ],
    )


def test_statements_are_ordered_by_booking_date_timestamp_and_id(bank):
    stage(
        bank,
        TRANSACTIONS,
        {"booking_date": NEXT_DAY, "event_timestamp": minutes_after_noon(-9)},
        {"transaction_type": "FEE", "amount": -3},
        {"transaction_type": "TRANSFER", "amount": 4},
        {
            "transaction_type": "WITHDRAWAL",
            "amount": 1,
            "event_timestamp": minutes_after_noon(-1),
        },
        {"currency": "eur"},
        {"status": "PENDING"},
        {"transaction_type": "REFUND"},
    )
    assert bank.result(
        ledger.account_statements,
        "transaction_id",
        "line_no",
        "signed_amount",
        "balance",
    ) == {(4, 1, -1, -1), (2, 2, 3, 2), (3, 3, -4, -2), (1, 4, 10, 8), (5, 1, 10, 10)}


def test_booking_totals_have_three_rollup_levels_and_keep_empty_status(bank):
    stage(
        bank,
        TRANSACTIONS,
        {},
        {"transaction_type": "FEE", "amount": -3},
        {"status": "", "account_id": 502},
    )
    assert bank.result(ledger.daily_booking_totals) == {
        ("day", DAY, "EUR", None, None, 3, 2, 17),
        ("status", DAY, "EUR", "COMPLETED", None, 2, 1, 7),
        ("status", DAY, "EUR", "", None, 1, 1, 10),
        ("type", DAY, "EUR", "COMPLETED", "DEPOSIT", 1, 1, 10),
        ("type", DAY, "EUR", "COMPLETED", "FEE", 1, 1, -3),
        ("type", DAY, "EUR", "", "DEPOSIT", 1, 1, 10),
    }


def test_self_payment_counts_as_both_debit_and_credit(bank):
    stage(
        bank,
        PAYMENTS,
        {"status": "COMPLETED"},
        {"status": "COMPLETED", "creditor_account": 501, "amount": 3},
        {},
    )
    assert bank.result(ledger.payment_net_positions) == {
        (501, DAY, "EUR", 2, 13, 1, 3, -10),
        (502, DAY, "EUR", 0, 0, 1, 10, 10),
    }


def test_rates_are_weighted_by_positive_approved_amounts_only(bank):
    terms = [(100, 2, 12), (300, 6, None), (-50, 9, 24), (1000, None, 24)]
    approved_credits = (
        {"approved_amount": amount, "interest_rate": rate, "term_months": term}
        for amount, rate, term in terms
    )
    stage(bank, CREDIT, *approved_credits, {"status": "requested", "term_months": None})
    assert bank.result(ledger.credit_portfolio_summary) == {
        ("CAR", "REQUESTED", "EUR", 4, 1, 36_000, 1350, 5.0, 20.0),
        ("CAR", "requested", "EUR", 1, 1, 9000, None, None, None),
    }


def test_age_band_boundaries(bank):
    def days_ago(days: int):
        return NOON - timedelta(days=days)

    ages = (-1, 1, 2, 7, 8, 30, 31)
    stage(
        bank,
        PAYMENTS,
        *(
            {"event_timestamp": days_ago(age), "loaded_at": days_ago(50)}
            for age in ages
        ),
    )
    stage(bank, CREDIT, {"status": "CLOSED", "loaded_at": minutes_after_noon(-719)})
    assert bank.result(
        ledger.open_records_ageing, "age_band", "records", "total_amount", "oldest_at"
    ) == {
        ("0-1", 2, 20, days_ago(1)),
        ("2-7", 2, 20, days_ago(7)),
        ("8-30", 2, 20, days_ago(30)),
        ("31+", 1, 10, days_ago(31)),
    }


def test_duplicate_payment_window_includes_ten_minute_boundary(bank):
    created_at_by_id = {
        1: NOON,
        2: NOON,
        3: minutes_after_noon(10),
        4: minutes_after_noon(20) + MICROSECOND,
    }
    bank.add(
        CORE[PAYMENTS],
        [core_row(PAYMENTS, i, created_at=ts) for i, ts in created_at_by_id.items()],
    )
    bank.add(
        CORE[PAYMENTS],
        [core_row(PAYMENTS, 5, created_at=minutes_after_noon(15), status="FAILED")],
    )
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 6, currency="eur")])
    assert bank.result(
        suspects.duplicate_payment_suspects,
        "payment_id",
        "previous_payment_id",
        "gap_micros",
    ) == {(2, 1, 0), (3, 2, 600_000_000)}


def test_amount_of_exactly_ten_times_the_mean_is_not_flagged(bank):
    above_threshold = Decimal("100.01")
    amounts_by_account = {
        1: [10] * 10 + [100],
        2: [10] * 10 + [above_threshold],
        3: [10] * 9 + [9999],
        4: [9999] + [10] * 50 + [above_threshold],
    }
    for account, amounts in amounts_by_account.items():
        rows = (
            core_row(TRANSACTIONS, 100 * account + i, account_id=account, amount=x)
            for i, x in enumerate(amounts)
        )
        bank.add(CORE[TRANSACTIONS], rows)
    assert bank.result(suspects.flag_unusual_transactions) == {
        (210, 2, "EUR", above_threshold, 10, 100),
        (451, 4, "EUR", above_threshold, 50, 500),
    }


def test_row_created_on_minute_boundary_is_assigned_to_next_run(bank):
    created_at_by_id = {
        5: NOON - MICROSECOND,
        3: NOON,
        7: minutes_after_noon(0.5),
        6: minutes_after_noon(2),
    }
    bank.add(
        CORE[CREDIT],
        [core_row(CREDIT, i, created_at=ts) for i, ts in created_at_by_id.items()],
    )
    assert bank.result(operations.extract_scheduled_runs) == {
        ("credit", NOON, 1, 0, 0, 5),
        ("credit", minutes_after_noon(1), 1, 1, 5, 7),
        ("credit", minutes_after_noon(3), 0, 1, 7, 7),
    }


def test_cycle_reads_only_rows_created_strictly_before_cutoff(bank):
    created_at_by_id = {5: NOON - MICROSECOND, 3: NOON, 7: NOON}
    bank.add(
        CORE[PAYMENTS],
        [
            core_row(PAYMENTS, i, created_at=ts, amount=i)
            for i, ts in created_at_by_id.items()
        ],
    )
    assert bank.result(
        run_incremental_cycles, moments=[NOON, minutes_after_noon(1)]
    ) == {
        (1, "payments", 1, 0, 5, 1, 5),
        (2, "payments", 1, 5, 7, 2, 12),
        *(
            (cycle, entity, 0, 0, 0, 0, 0)
            for cycle in (1, 2)
            for entity in ("credit", "transactions")
        ),
    }


def test_runs_batch_100_pending_events_regardless_of_id_gaps(bank):
    bank.add(
        RAW,
        [
            raw_event(3 * i, PAYMENTS, envelope(PAYMENTS, 1) if i != 2 else "[]")
            for i in range(1, 102)
        ],
    )
    bank.add(RAW, [raw_event(4, PAYMENTS, "[]", processing_status="new")])
    bank.add(STAGE[PAYMENTS], [stage_row(PAYMENTS, 2, offset=9)])
    assert bank.result(operations.process_run_results) == {
        (1, 3, 300, 98, 2, 100),
        (2, 303, 303, 1, 0, 1),
    }


def test_hourly_backlog_clamps_processed_time_to_received_time(bank):
    states = [
        ("PROCESSED", NOON, minutes_after_noon(-90)),
        ("ERROR", minutes_after_noon(59), minutes_after_noon(120)),
        ("PROCESSED", NOON, None),
    ]
    states += [("NEW", NOON, minutes_after_noon(300)), ("PROCESSED", None, NOON)]
    columns = ("processing_status", "received_at", "processed_at")
    bank.add(
        RAW,
        [
            raw_event(i, CREDIT, "{}", **dict(zip(columns, state)))
            for i, state in enumerate(states)
        ],
    )
    assert bank.result(operations.backlog_by_hour) == {
        (NOON, 4, 1, 0, 3),
        (minutes_after_noon(120), 0, 0, 1, 2),
    }


def test_failure_summary_masks_numbers_and_distinguishes_null_from_empty_string(bank):
    error_messages = ["lock 12 of 3", "lock 7 of 456", "", None, "9" * 70 + "x" * 70]
    error_fields = {"processing_status": "ERROR", "processed_at": NOON}
    bank.add(
        RAW,
        [
            raw_event(i, CREDIT, "{}", error_message=text, **error_fields)
            for i, text in enumerate(error_messages)
        ],
    )
    bank.add(
        RAW,
        [
            raw_event(8, CREDIT, "{}", processing_status="ERROR"),
            raw_event(9, CREDIT, "{}", error_message=""),
        ],
    )
    assert bank.result(
        operations.failed_event_summary,
        "error_day",
        "error_kind",
        "events",
        "first_id",
        "last_id",
    ) == {
        (DAY, "lock # of #", 2, 0, 1),
        (DAY, "", 1, 2, 2),
        (DAY, None, 1, 3, 3),
        (DAY, "#" + "x" * 59, 1, 4, 4),
        (None, None, 1, 8, 8),
    }


def test_flow_status_reports_exactly_the_three_known_entities(bank):
    bank.add(WATERMARKS, marks(payments=1))
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, i) for i in (1, 2, 3)])
    bank.add(MESSAGES, [message(PAYMENTS, offset, "{}") for offset in (1, 5, 5)])
    bank.add(
        MESSAGES,
        [
            message(CREDIT, 1, "{}", kafka_topic=topic)
            for topic in ("other.credit", "core.cards")
        ],
    )
    bank.add(
        RAW,
        [
            raw_event(1, PAYMENTS, "{}"),
            raw_event(2, PAYMENTS, "{}", processing_status="ERROR"),
        ],
    )
    assert bank.result(operations.flow_status) == {
        ("payments", 3, 2, 1, 1, 1, 0),
        ("credit", 0, 0, 0, 0, 0, 0),
        ("transactions", 0, 0, 0, 0, 0, 0),
    }


def test_customer_lookup_does_not_duplicate_credits_on_multiple_matches(bank):
    mortgage = {"credit_type": "MORTGAGE"}
    padded_status_row = {**mortgage, "customer_id": 902, "status": "REQUESTED "}
    stage(
        bank,
        CREDIT,
        mortgage,
        {**mortgage, "status": "UNDER_REVIEW"},
        {},
        padded_status_row,
    )
    assert bank.result(lookups.lookup_customer_credit, "credit_id", "is_match") == {
        (1, True),
        (2, True),
        (3, False),
    }


def test_range_lookup_includes_start_and_excludes_end(bank):
    timestamps = [
        utc(day) - shift
        for day in ("2025-10-25", "2025-11-01")
        for shift in (MICROSECOND, timedelta())
    ]
    bank.add(
        CORE[CREDIT],
        [core_row(CREDIT, i, created_at=ts) for i, ts in enumerate(timestamps)],
    )
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 1, created_at=timestamps[1])])
    assert bank.result(
        lookups.lookup_core_created_range, "entity", "record_id", "party_id", "amount"
    ) == {("credit", 1, 901, 9000), ("credit", 2, 901, 9000), ("payments", 1, 501, 10)}

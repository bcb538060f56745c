"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyrail.audits.reconciliation import reconcile_core_with_stage
from tallyrail.entities import PAYMENTS, TRANSACTIONS
from tallyrail.jobs import discover_tables
from tallyrail.plans.drills import inject_failure_before_write
from tallyrail.plans.extract import extract, publish_keyed_log
from tallyrail.plans.flow import install
from tallyrail.plans.loading import RECEIPTS, load, load_core_payments
from tallyrail.plans.process import process
from tallyrail.plans.upkeep import compact_tables, requeue_failed_events
from tallyrail.sources.catalog import (
    CORE,
    CORE_TABLES,
    INSERTS,
    WATERMARKS,
    MESSAGES,
    OUTCOMES,
    RAW,
    STAGE,
)
from tallyrail.sources.folders import CommitLog
from tallyrail.sources.layers import Installation
from tallyrail.streaming import consumers, flow
from tallyrail.streaming.runner import Pace
from tests.building import (
    NOON,
    core_row,
    envelope,
    marks,
    message,
    minutes_after_noon,
    raw_event,
)
from tests.comparing import collect_rows

ONE_FILE_PER_BATCH = Pace(max_bytes=1)


def run_interrupted(
    bank, samples, monkeypatch, job, streaming_tables, static_tables=()
):
    """Run the job on half the shuffled input, fail between commit and checkpoint, then restart with the rest."""
    rows_by_table = {
        t: pq.read_table(samples / "sf0.001" / f"{t.name}.parquet").to_pylist()
        for t in (*streaming_tables, *static_tables)
    }
    for table, rows in rows_by_table.items():
        random.Random(7).shuffle(rows)
        bank.add(table, rows[::2] if table in streaming_tables else rows)

    def commit_then_fail(log, version, *args, original_commit=CommitLog.commit):
        committed = original_commit(log, version, *args)
        if version > 0:
            raise RuntimeError("stopped for the test")
        return committed

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(CommitLog, "commit", commit_then_fail)
        bank.run(job)
    for table in streaming_tables:
        bank.add(table, rows_by_table[table][1::2])
    return bank.run(job)


def test_ingest_is_exactly_once_across_restart(spark, bank, samples, monkeypatch):
    actual_df = run_interrupted(
        bank, samples, monkeypatch, flow.ingest_raw_events, [MESSAGES], [RAW]
    )
    expected_df = flow.ingest_raw_events(spark, bank.data_dir)
    assert sorted(actual_df.drop("id").collect()) == sorted(
        expected_df.drop("id").collect()
    )
    assert sorted(actual_df.select("id").collect()) == sorted(
        expected_df.select("id").collect()
    )


def test_lost_checkpoint_replays_input_without_skipping_messages(bank):
    bank.add(MESSAGES, [message(PAYMENTS, 1, "{}")])
    bank.run(flow.ingest_raw_events)
    Path(bank.work_dir, "streams").rename(Path(bank.work_dir, "streams-before"))
    bank.add(MESSAGES, [message(PAYMENTS, 2, "{}")])
    assert [
        row["kafka_offset"]
        for row in collect_rows(bank.run(flow.ingest_raw_events), "id")
    ] == [1, 2]


def test_correction_retracts_amount_from_previous_account(bank):
    corrections = {
        1: {"amount": 5},
        3: {"amount": 7, "account_id": 502, "transaction_type": "FEE"},
        2: {"amount": 6},
    }
    for offset, changes in corrections.items():
        bank.add(
            MESSAGES,
            [message(TRANSACTIONS, offset, envelope(TRANSACTIONS, 1, **changes))],
        )
    [totals] = bank.run(
        consumers.stream_account_totals, pace=ONE_FILE_PER_BATCH
    ).collect()
    assert totals == (502, "EUR", 1, 0, 7)


def test_late_arriving_earlier_creation_matches_existing_completion(bank):
    created, completed = (
        envelope(PAYMENTS, 1, event_type) for event_type in PAYMENTS.event_types
    )
    bank.add(
        MESSAGES, [message(PAYMENTS, 1440, completed), message(PAYMENTS, 2000, created)]
    )
    assert bank.run(consumers.stream_payment_completion).first().outcome == "open"
    bank.add(MESSAGES, [message(PAYMENTS, 0, created)])
    [row] = collect_rows(bank.run(consumers.stream_payment_completion))
    assert (row["completed_seen_at"], row["outcome"]) == (
        minutes_after_noon(1440),
        "on_time",
    )


def test_dead_letter_messages_are_deduplicated(bank):
    # Both message values are intentionally malformed.
    malformed_messages = [
        message(PAYMENTS, 1, "not json"),
        message(PAYMENTS, 2, envelope(PAYMENTS, 1, amount="?")),
    ]
    for _ in range(2):
        bank.add(MESSAGES, malformed_messages * 2)
        assert bank.run(flow.stream_topics_to_stage).isEmpty()
    expected = [
        {**row, "reason": reason}
        for row, reason in zip(malformed_messages, ("unstorable", "value"))
    ]
    assert (
        collect_rows(bank.site().read(flow.DEAD_LETTER_MESSAGES), "kafka_offset")
        == expected
    )


def test_follow_topics_stages_extracted_events(bank):
    bank.add(WATERMARKS, marks())
    bank.add(RAW, [raw_event(1, PAYMENTS, envelope(PAYMENTS, 9))])
    for payment_id in (1, 2):
        bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, payment_id)])
        extract(bank.site(), [PAYMENTS])
        flow.follow_topics(bank.site(), Pace(), and_process=True)
    assert sorted(
        row.payment_id for row in bank.site().read(STAGE[PAYMENTS]).collect()
    ) == [1, 2, 9]
    assert bank.site().read(OUTCOMES).count() == 3


def test_inserts_propagate_through_three_streams_in_new_deployment(spark, bank):
    def run_streams() -> list[int]:
        for job in (flow.stream_extract_events, flow.ingest_raw_events):
            bank.run(job)
        return sorted(
            row.record_id for row in bank.run(flow.stream_process_raw_events).collect()
        )

    def submit_insert_request(payment_id: int) -> None:
        bank.add(
            INSERTS[PAYMENTS],
            [core_row(PAYMENTS, payment_id, request_id=payment_id, submitted_at=NOON)],
        )

    bank.add(WATERMARKS, marks())
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 5)])
    deployment = Installation.start(
        spark,
        bank.data_dir,
        bank.work_dir,
        [*CORE_TABLES, WATERMARKS, INSERTS[PAYMENTS]],
    )
    submit_insert_request(6)
    bank.run(load_core_payments)
    submit_insert_request(2)
    requests_df = deployment.read(INSERTS[PAYMENTS])
    assert inject_failure_before_write(
        deployment,
        RECEIPTS[PAYMENTS],
        lambda failing_deployment: load(failing_deployment, PAYMENTS, requests_df),
    )
    assert run_streams() == [5, 6]

    bank.run(load_core_payments)
    assert "core_payments" in compact_tables(
        deployment, discover_tables().values(), max_parts=0, whole=True
    )
    assert run_streams() == [2, 5, 6]
    assert deployment.topics.read().count() == deployment.read(RAW).count() == 3
    assert reconcile_core_with_stage(spark, bank.work_dir).isEmpty()


def test_extract_stream_keeps_initial_watermarks_and_returns_only_its_own_messages(
    bank,
):
    bank.add(WATERMARKS, marks())
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 1)])
    bank.run(flow.stream_extract_events)
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 9)])
    extract(bank.site(), [PAYMENTS])
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 4)])
    assert sorted(
        row.event_id for row in bank.run(flow.stream_extract_events).collect()
    ) == [1, 4, 9]


def test_stream_processes_requeued_events_and_skips_processed_events(bank):
    bank.add(
        RAW, [raw_event(1, PAYMENTS, envelope(PAYMENTS, 1), processing_status="ERROR")]
    )
    bank.add(RAW, [raw_event(2, PAYMENTS, envelope(PAYMENTS, 2))])
    process(bank.site(), now=NOON)
    bank.run(requeue_failed_events)
    assert sorted(
        row.raw_id for row in bank.run(flow.stream_process_raw_events).collect()
    ) == [1, 2]
    outcomes = collect_rows(bank.site().read(OUTCOMES), "id")
    assert [
        (row["processing_status"], row["processed_at"] == NOON) for row in outcomes
    ] == [("PROCESSED", False), ("PROCESSED", True)]


def test_jobs_that_start_empty_accept_deployment_as_data_dir(spark, bank):
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 1)])
    install(spark, bank.data_dir, bank.work_dir)
    assert publish_keyed_log(spark, bank.work_dir).count() == 1
    assert flow.stream_topics_to_stage(spark, bank.work_dir).count() == 1


def test_state_partition_count_is_configurable(spark, bank):
    bank.run(consumers.stream_first_publications, pace=Pace(state_partitions=3))
    assert (
        len(list(Path(bank.work_dir).glob("streams/first_publications/state/0/[0-9]*")))
        == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"

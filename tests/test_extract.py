"""Tests for extraction: envelope serialization, watermarks and topic logs."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyrail.audits.reconciliation import reconcile_core_with_stage
from tallyrail.entities import CREDIT, PAYMENTS, TRANSACTIONS
from tallyrail.operators.envelopes import with_topic_and_key, with_envelope
from tallyrail.operators.records import to_records
from tallyrail.plans.extract import (
    MissingMark,
    extract,
    extract_payments,
    extract_run_results,
    publish_keyed_log,
)
from tallyrail.plans.flow import run_flow
from tallyrail.plans.ingest import ingest
from tallyrail.plans.repair import backfill_lost_records, republish_changed_records
from tallyrail.sources.catalog import CORE, WATERMARKS, MESSAGES, RAW, STAGE
from tallyrail.sources.topics import FileTopicStore
from tallyrail.sources.warehouse import ConcurrentChange
from tests.building import (
    core_row,
    envelope,
    create_df,
    marks,
    message,
    minutes_after_noon,
    raw_event,
    stage_row,
)
from tests.comparing import collect_rows


def test_envelope_serialization_matches_json_dumps(spark):
    credit_types = [
        "",
        " ",
        "é€😀",
        'a"b\\c/',
        "".join(map(chr, range(0x21))),
        "\x7f\u2028",
        "x.000000",
    ]
    rows = [
        core_row(
            CREDIT,
            i,
            credit_type=credit_type,
            status=status,
            interest_rate=rate,
            created_at=minutes_after_noon(i / 7),
            term_months=None,
        )
        for i, (credit_type, status, rate) in enumerate(
            zip(
                credit_types,
                CREDIT.statuses * 2,
                [None, Decimal("0.00"), Decimal("-0.50")] * 3,
            )
        )
    ]
    records_df = to_records(create_df(spark, rows, **CORE[CREDIT].columns), CREDIT)
    messages = collect_rows(with_envelope(with_topic_and_key(records_df)), "record_id")
    for row, actual in zip(rows, messages, strict=True):
        expected = {
            "event_id": row["credit_id"],
            "event_type": (
                "CREDIT_APPROVED"
                if row["status"] in ("APPROVED", "ACTIVE")
                else "CREDIT_REQUESTED"
            ),
            "source_system": "CORE_BANKING",
            "source_schema": "core",
            "source_table": "credit",
            "event_timestamp": row["created_at"],
            "data": row,
        }
        expected_json = json.dumps(
            expected,
            ensure_ascii=False,
            default=lambda value: str(value).replace(" ", "T"),
        )
        assert (
            actual["message_value"],
            actual["message_key"],
            actual["kafka_topic"],
        ) == (expected_json, "901", "core.credit")


def test_extract_publishes_only_ids_above_watermark(bank):
    other_source_watermark = {**marks(payments=0)[0], "source_schema": "legacy"}
    bank.add(WATERMARKS, [*marks(payments=2), other_source_watermark])
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, i) for i in (1, 2, 3, 5)])
    assert extract(bank.site(), [PAYMENTS]) == [("payments", 2, 2, 5)]

    version = bank.site().warehouse.snapshot().version
    assert extract(bank.site(), [PAYMENTS]) == [("payments", 0, 5, 5)]
    assert (
        bank.site().warehouse.snapshot().version,
        bank.site().topics.last_publication(),
    ) == (version, 1)

    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, i) for i in (4, 6)])
    assert [row.payment_id for row in bank.run(extract_payments).collect()] == [6]
    log = collect_rows(bank.site().topics.read(), "kafka_offset")
    assert [(row["kafka_offset"], row["record_id"]) for row in log] == [
        (0, 3),
        (1, 5),
        (2, 6),
    ]
    assert other_source_watermark in collect_rows(bank.site().read(WATERMARKS))


def test_missing_watermark_fails_before_publishing(bank, caplog):
    bank.add(WATERMARKS, marks(payments=0, credit=7))
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 1)])
    with pytest.raises(
        MissingMark, match="Watermark for core.transactions was not found"
    ):
        extract(bank.site())
    assert bank.site().topics.last_publication() == 0

    report = sorted(map(tuple, bank.run(extract_run_results).collect()))
    assert report == [
        ("credit", 1, 0, 7, 7),
        ("credit", 2, 0, 7, 7),
        ("payments", 1, 1, 0, 1),
        ("payments", 2, 0, 1, 1),
    ]
    assert "core.transactions" in caplog.text


def test_concurrent_extracts_conflict_only_on_same_source(bank, monkeypatch):
    def extract_interleaved(concurrent_entity, entity):
        """Extract ``entity``, running a complete extract of ``concurrent_entity`` between its write and commit."""

        def delayed_commit(*args):
            monkeypatch.undo()
            extract(bank.site(), [concurrent_entity])
            FileTopicStore._commit(*args)

        monkeypatch.setattr(FileTopicStore, "_commit", delayed_commit)
        return extract(bank.site(), [entity])

    bank.add(WATERMARKS, marks())
    for entity, table in CORE.items():
        bank.add(table, [core_row(entity, 1)])
    assert extract_interleaved(CREDIT, PAYMENTS) == [("payments", 1, 0, 1)]
    with pytest.raises(ConcurrentChange):
        extract_interleaved(TRANSACTIONS, TRANSACTIONS)
    assert bank.site().layers().marks() == dict.fromkeys(CORE, 1)
    assert bank.site().topics.read().count() == 3


def test_new_message_offsets_and_timestamps_exceed_existing_values(bank):
    bank.add(WATERMARKS, marks())
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 1)])
    bank.add(MESSAGES, [message(PAYMENTS, 40, "{}", partition_id=p) for p in range(15)])
    bank.add(
        RAW,
        [
            raw_event(p, PAYMENTS, "{}", partition_id=p, kafka_offset=70)
            for p in range(12)
        ],
    )
    extract(bank.site(), now=minutes_after_noon(0))
    [published] = collect_rows(bank.site().topics.read())
    assert published["kafka_offset"] == 71 and published[
        "published_at"
    ] > minutes_after_noon(40)


def test_log_is_partitioned_by_key_and_files_are_sorted_by_offset(bank):
    accounts = [1 if i % 3 == 0 else i for i in range(3000)]
    bank.add(
        CORE[TRANSACTIONS],
        [
            core_row(TRANSACTIONS, 7 * i - 50, account_id=a)
            for i, a in enumerate(accounts)
        ][::-1],
    )
    bank.add(
        CORE[PAYMENTS], [core_row(PAYMENTS, i, debtor_account=i) for i in range(50)]
    )
    log = collect_rows(bank.run(publish_keyed_log), "record_id")
    assert len(log) == 3050

    offsets_by_partition = defaultdict(list)
    for row in log:
        offsets_by_partition[row["kafka_topic"], row["partition_id"]].append(
            row["kafka_offset"]
        )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    key_partitions = {(row["message_key"], row["partition_id"]) for row in log}
    assert len(key_partitions) == len(dict(key_partitions))
    assert (
        max(Counter(dict(key_partitions).values()).values()) < len(key_partitions) / 6
    )
    for file in Path(bank.work_dir, "topics").rglob("*.parquet"):
        file_offsets = pq.ParquetFile(file).read()["kafka_offset"].to_pylist()
        assert file_offsets == sorted(file_offsets)
    assert collect_rows(bank.run(publish_keyed_log), "record_id") == log


def test_backfill_publishes_each_missing_row_once_and_preserves_watermarks(bank):
    bank.add(WATERMARKS, marks(payments=5))
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, i) for i in range(1, 7)])
    bank.add(CORE[CREDIT], [core_row(CREDIT, 1)])
    bank.add(STAGE[PAYMENTS], [stage_row(PAYMENTS, 1, 1)])
    bank.add(
        RAW, [raw_event(2, PAYMENTS, envelope(PAYMENTS, 2), processing_status="ERROR")]
    )
    bank.add(
        MESSAGES,
        [
            message(CREDIT, 3, envelope(PAYMENTS, 3)),
            message(PAYMENTS, 4, envelope(PAYMENTS, 4, amount="?")),
        ],
    )
    assert [
        row["record_id"]
        for row in collect_rows(bank.run(backfill_lost_records), "record_id")
    ] == [4, 5]
    assert bank.run(backfill_lost_records).isEmpty()
    assert bank.site().layers().marks() == {PAYMENTS: 5}


def test_republishing_propagates_changed_rows_to_stage_table(bank):
    bank.add(WATERMARKS, marks(transactions=0, payments=0, credit=2))
    bank.add(
        CORE[CREDIT],
        [core_row(CREDIT, 1), *(core_row(CREDIT, i, term_months=None) for i in (2, 3))],
    )
    bank.add(STAGE[CREDIT], [stage_row(CREDIT, i, i) for i in (1, 2, 3)])
    assert [row.record_id for row in bank.run(republish_changed_records).collect()] == [
        2
    ]
    assert bank.run(republish_changed_records).isEmpty()
    ingest(bank.site())
    assert bank.run(republish_changed_records).isEmpty()
    run_flow(bank.site())
    assert bank.run(reconcile_core_with_stage).isEmpty()

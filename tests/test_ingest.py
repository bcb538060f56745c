"""Tests for ingestion from topics and dumps. The malformed messages and lines are synthetic."""

from __future__ import annotations

from tallyrail.entities import CREDIT, PAYMENTS
from tallyrail.operators import ordered
from tallyrail.operators.pruning import build_offset_range_filter
from tallyrail.plans.ingest import (
    UNREADABLE_LINES,
    get_ingest_outcomes,
    ingest,
    replay_dump,
)
from tallyrail.sources.catalog import MESSAGES, POSITION_TYPES, QUARANTINE, RAW
from tallyrail.sources.dumps import write_dump
from tests.building import (
    envelope,
    create_df,
    message,
    minutes_after_noon,
    position,
    raw_event,
)
from tests.comparing import collect_rows


def test_ingest_deduplicates_by_position_and_preserves_log_order(bank):
    valid_payload = envelope(PAYMENTS, 7)
    bank.add(
        RAW,
        [
            raw_event(1, PAYMENTS, "[]"),
            raw_event(40, PAYMENTS, "{}", kafka_offset=2, partition_id=None),
        ],
    )
    bank.add(
        MESSAGES,
        [message(PAYMENTS, offset, valid_payload) for offset in (3, 1, 2, 3, 3)],
    )
    bank.add(
        MESSAGES,
        [
            message(CREDIT, 0, "null"),
            *(
                message(CREDIT, i, v)
                for i, v in ((5, None), (6, valid_payload[:-1]), (5, None))
            ),
        ],
    )
    assert ingest(bank.site(), minutes_after_noon(9)) == (3, 2)
    assert ingest(bank.site()) == (0, 0)

    ingested_rows = collect_rows(bank.site().read(RAW).filter("id > 40"), "id")
    assert [
        (row["id"], row["kafka_offset"], row["event_id"]) for row in ingested_rows
    ] == [(41, 0, None), (42, 2, "7"), (43, 3, "7")]
    assert {
        (row["processing_status"], row["received_at"]) for row in ingested_rows
    } == {("NEW", minutes_after_noon(9))}
    assert [
        row["message_value"]
        for row in collect_rows(bank.site().read(QUARANTINE), "kafka_offset")
    ] == [None, valid_payload[:-1]]


def test_dump_replay_is_lossless_and_idempotent(spark, bank, tmp_path):
    values = [None, "", ' {\r\n"a": "é😀\\n\u2028"}\n', '"quoted"', "cut {"]
    rows = [
        message(CREDIT, i, value, published_at=minutes_after_noon(i / 7))
        for i, value in enumerate(values)
    ]
    dump_dir = tmp_path / "dump"
    write_dump(create_df(spark, rows * 2, **MESSAGES.columns), str(dump_dir))
    malformed_lines = [
        '{"kafka_topic": "core.credit"}',
        '{"kafka_topic": "core.cr',
        "[1]",
    ]
    (dump_dir / "damaged.jsonl").write_text("\n".join(malformed_lines) + "\n\n")

    assert replay_dump(bank.site(), str(dump_dir)) == (2, 3)
    assert replay_dump(bank.site(), str(dump_dir)) == (0, 0)
    outcomes = collect_rows(get_ingest_outcomes(bank.site().layers()), "kafka_offset")
    assert [(r["message_value"], r["published_at"]) for r in outcomes] == [
        (r["message_value"], r["published_at"]) for r in rows
    ]
    assert [row["landed"] for row in outcomes] == [False, False, True, True, False]
    assert sorted(
        row.unreadable_line for row in bank.site().read(UNREADABLE_LINES).collect()
    ) == sorted(malformed_lines)


def test_offset_range_filter_prunes_history_to_batch_range(spark):
    history_df = create_df(
        spark,
        [position(entity, i) for entity in (CREDIT, PAYMENTS) for i in range(10)],
        **POSITION_TYPES,
    )
    position_with_quote = {**position(CREDIT, 1), "kafka_topic": "it's"}
    batch_df = create_df(
        spark,
        [
            position(CREDIT, 4),
            position(CREDIT, 6),
            position(PAYMENTS, None),
            position_with_quote,
        ],
        **POSITION_TYPES,
    )
    assert collect_rows(
        history_df.filter(build_offset_range_filter(batch_df)), "kafka_offset"
    ) == [position(CREDIT, i) for i in (4, 5, 6)]


def test_offset_range_filter_scales_to_500_partitions(spark):
    history_df = spark.range(500 * 1000).selectExpr(
        "'topic' AS kafka_topic",
        "int(id % 500) AS partition_id",
        "id DIV 500 AS kafka_offset",
    )
    batch_df = history_df.filter("kafka_offset = 990 + partition_id % 7")
    pruned_df = history_df.filter(build_offset_range_filter(batch_df))
    assert batch_df.subtract(pruned_df).isEmpty() and pruned_df.count() <= 500 * 7


def test_ids_stay_unique_after_external_appends_to_raw_table(bank):
    for raw_id in (1, 3, 9):
        bank.add(RAW, [raw_event(raw_id, PAYMENTS, "{}")])
        bank.add(MESSAGES, [message(CREDIT, raw_id, "{}")])
        assert ingest(bank.site()) == (1, 0)
    assert [row["id"] for row in collect_rows(bank.site().read(RAW), "id")] == [
        1,
        2,
        3,
        4,
        9,
        10,
    ]


def test_quarantined_position_skips_only_malformed_redeliveries(bank):
    for value, expected in (("{", (0, 1)), ("[", (0, 0)), ("{}", (1, 0))):
        bank.add(MESSAGES, [message(CREDIT, 1, value)])
        assert ingest(bank.site()) == expected


def test_id_assignment_uses_smaller_slices_for_large_payloads(spark, bank, monkeypatch):
    message_count = 4000 * spark.sparkContext.defaultParallelism
    payload = envelope(PAYMENTS, 1)
    monkeypatch.setattr(ordered, "TARGET_SLICE_BYTES", 2000 * len(payload))
    bank.add(
        MESSAGES,
        [message(PAYMENTS, offset, payload) for offset in range(message_count)],
    )
    assert ingest(bank.site()) == (message_count, 0)
    ingested_df = (
        bank.site()
        .read(RAW)
        .selectExpr("id - kafka_offset AS lead", "input_file_name() AS file")
    )
    file_stats = collect_rows(ingested_df.groupBy("lead", "file").count())
    assert all(stats["lead"] == 1 and stats["count"] < 3000 for stats in file_stats)

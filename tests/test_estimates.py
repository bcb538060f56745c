"""Tests that sketches stay within their error bounds on inputs too large to represent exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tallyrail.cross_check import connect
from tallyrail.entities import PAYMENTS, TRANSACTIONS
from tallyrail.reports import estimates
from tallyrail.sources.catalog import CORE, MESSAGES, RAW
from tallyrail.sources.warehouse import Table
from tests.building import core_row, message, minutes_after_noon, raw_event
from tests.comparing import collect_rows

ROWS = 300_000


@pytest.fixture(autouse=True)
def small_bundles(monkeypatch):
    monkeypatch.setattr(estimates, "PARTITIONS_PER_BUNDLE", 2)


def add_generated_rows(bank, table: Table, **column_exprs: str) -> DataFrame:
    """Append generated rows to the table, computing columns from SQL expressions over ``id``."""
    select_exprs = (
        f"{column_exprs.get(column, 'NULL')} AS {column}" for column in table.columns
    )
    df = table.conform(bank.spark.range(ROWS).selectExpr(*select_exprs))
    df.write.mode("append").parquet(f"{bank.data_dir}/{table.name}.parquet")
    return df


def test_active_account_estimates_are_within_tolerance(spark, bank):
    created_at_expr = "timestamp'2025-10-01 12:00:00' + make_interval(0, 0, 0, array(0, 29, 30)[int(id % 3)])"
    add_generated_rows(
        bank,
        CORE[TRANSACTIONS],
        account_id="IF(id < 150000, id, id DIV 3 * 3)",
        created_at=created_at_expr,
    )
    bank.add(
        CORE[PAYMENTS],
        [
            core_row(PAYMENTS, i, created_at=minutes_after_noon(70 * 1440))
            for i in (1, 2)
        ],
    )
    daily_rows = collect_rows(
        estimates.approx_active_accounts(spark, bank.data_dir), "activity_day"
    )
    assert [row["daily_accounts"] for row in daily_rows] == pytest.approx(
        [100_000, 100_000, 100_000, 2], rel=0.03
    )
    assert [row["monthly_accounts"] for row in daily_rows] == pytest.approx(
        [100_000, 150_000, 150_000, 2], rel=0.03
    )


def test_amount_quantiles_return_input_values_beyond_double_precision(spark, bank):
    min_amount = 9_000_000_000_000_000
    add_generated_rows(
        bank,
        CORE[TRANSACTIONS],
        amount=f"{min_amount} + id * 0.03",
        transaction_type="'FEE'",
        currency="''",
    )
    [row] = collect_rows(estimates.approx_amount_quantiles(spark, bank.data_dir))
    assert row["records"] == ROWS
    for percentile in (50, 95, 99):
        rank, remainder = divmod((row[f"p{percentile}"] - min_amount) * 100, 3)
        assert remainder == 0 and abs(rank - ROWS * percentile // 100) <= ROWS // 1000


def test_detects_hot_keys_among_many_rare_keys(spark, bank):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN ''
                  WHEN id % 300 = 5 THEN 'warm' ELSE string(id) END"""
    add_generated_rows(
        bank, MESSAGES, kafka_topic="'core.credit'", message_key=key_expr
    )
    add_generated_rows(bank, MESSAGES, kafka_topic="'core.payments'")
    hot_keys = collect_rows(
        estimates.approx_hot_keys(spark, bank.data_dir), "message_key"
    )
    assert [(row["message_key"], row["topic_rows"]) for row in hot_keys] == [
        ("", ROWS),
        ("hot", ROWS),
    ]
    assert [row["estimated_rows"] for row in hot_keys] == pytest.approx(
        [ROWS / 100, ROWS / 3], abs=ROWS / 1000
    )


def test_latency_quantiles_keep_negative_latencies_and_null_topics_but_skip_null_timestamps(
    spark, bank
):
    processed_fields = {
        "processing_status": "PROCESSED",
        "processed_at": minutes_after_noon(2),
    }
    overrides = [
        {},
        {"received_at": None},
        {"kafka_topic": None},
        {"processed_at": None, "kafka_offset": None},
    ]
    bank.add(
        RAW,
        [
            raw_event(i, PAYMENTS, "{}", **processed_fields | override)
            for i, override in enumerate(overrides, start=1)
        ],
    )
    bank.add(MESSAGES, [message(PAYMENTS, offset, None) for offset in (1, 1, 2, 3, 4)])
    actual = {
        (*row[:2], *row[3:5])
        for row in estimates.approx_latency_quantiles(spark, bank.data_dir).collect()
    }
    assert actual == {
        ("landing", "core.payments", 1, -60_000_000),
        ("processing", "core.payments", 1, 120_000_000),
        ("processing", None, 1, 120_000_000),
    }


def test_latency_quantiles_are_within_rank_error_bound(spark, samples):
    data_dir = str(samples / "sf0.01")
    with connect(data_dir) as connection:
        expected_groups = connection.sql(
            """WITH waits(leg, topic, received_at, micros) AS (
                   SELECT 'landing', kafka_topic, received_at, epoch_us(received_at) - epoch_us(published_at)
                   FROM raw_events JOIN (SELECT DISTINCT * FROM topic_messages)
                   USING (kafka_topic, partition_id, kafka_offset)
                   UNION ALL
                   SELECT 'processing', kafka_topic, received_at, epoch_us(processed_at) - epoch_us(received_at)
                   FROM raw_events WHERE processing_status = 'PROCESSED')
               SELECT (leg, topic, received_at::DATE), list(micros ORDER BY micros)
               FROM waits WHERE micros IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    actual = {
        tuple(row[:3]): row
        for row in estimates.approx_latency_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(expected_groups)
    for group_key, latencies in expected_groups:
        row = actual[group_key]
        assert (row.events, row.max_micros) == (len(latencies), latencies[-1])
        for quantile, estimate in ((0.5, row.p50_micros), (0.99, row.p99_micros)):
            ranks = [
                rank
                for rank, latency in enumerate(latencies, start=1)
                if latency == estimate
            ]
            assert (
                min(abs(rank - quantile * len(latencies)) for rank in ranks)
                <= 0.001 * len(latencies) + 1
            )

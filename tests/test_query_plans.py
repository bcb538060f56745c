"""Tests for physical plan properties that determine performance on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallyrail.audits.integrity import audit_stage_lineage
from tallyrail.audits.raw_events import (
    check_stage_positions,
    validate_envelopes,
    validate_field_values,
)
from tallyrail.audits.topics import audit_key_partitions, audit_republished_records
from tallyrail.entities import PAYMENTS, TRANSACTIONS
from tallyrail.operators import merging
from tallyrail.operators.landing import filter_new_messages
from tallyrail.operators.merging import join_aggregate
from tallyrail.plans.extract import publish_keyed_log
from tallyrail.plans.ingest import ingest
from tallyrail.plans.process import backlog_oldest_batch, process
from tallyrail.plans.upkeep import requeue
from tallyrail.reports.ledger import account_statements
from tallyrail.reports.lookups import lookup_account_payments, lookup_core_created_range
from tallyrail.reports.suspects import (
    duplicate_payment_suspects,
    flag_unusual_transactions,
)
from tallyrail.session import default_settings
from tallyrail.sources.catalog import MESSAGES, QUARANTINE, RAW, STAGE
from tallyrail.sources.layers import read_layers
from tallyrail.sources.warehouse import Table, Warehouse, Write
from tallyrail.streaming import consumers
from tallyrail.streaming.flow import follow_backlog
from tallyrail.streaming.runner import Pace
from tests.building import envelope, create_df, message, raw_event


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        validate_envelopes,
        validate_field_values,
        check_stage_positions,
        audit_republished_records,
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert plan.count("split(replace(regexp_replace(") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "job", [account_statements, duplicate_payment_suspects, flag_unusual_transactions]
)
def test_account_is_not_shuffled_into_single_partition(spark, samples, plan_of, job):
    plan = plan_of(job(spark, str(samples / "sf0.1")))
    assert re.search(r"partition_id\(_slice", plan)
    assert not re.search(r"hashpartitioning\(.*account|SinglePartition", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_aggregate_splits_skewed_partition(spark, plan_of, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 10_000
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    skewed_df = session.range(0, 20_000, 1, 8).selectExpr(
        "xxhash64(id) AS value", "IF(id % 10 > 0, 0, id) AS key"
    )
    joined_df = join_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], how
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    backlog_plan = plan_of(backlog_oldest_batch(spark, data_dir))
    assert (
        "LessThanOrEqual(id," in backlog_plan
        and "EqualTo(processing_status,NEW)" in backlog_plan
    )
    assert (
        plan_of(lookup_core_created_range(spark, data_dir)).count(
            "GreaterThanOrEqual(created_at"
        )
        == 3
    )
    assert "message_value" not in plan_of(audit_key_partitions(spark, data_dir))


def test_lookup_prunes_partitions_and_pushes_down_account_filter(
    spark, data_dir, plan_of
):
    plan = plan_of(lookup_account_payments(spark, data_dir))
    assert re.search(r"PartitionFilters: .*month#.*status_folder#\d+ = COMPLETED", plan)
    assert "EqualTo(account_id," in plan and "Exchange" not in plan


def test_backlog_scan_skips_processed_events(bank, plan_of):
    bank.add(RAW, [raw_event(i, PAYMENTS, envelope(PAYMENTS, i)) for i in (7, 8)])
    process(bank.site(), 1)
    assert plan_of(bank.site().layers().backlog()).count("GreaterThan(id,7)") == 2


@pytest.fixture
def last_written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the most recently written DataFrame for each table, keyed by table name."""
    dfs_by_table = {}
    original_write_part = Warehouse.write_part

    def capture_write(warehouse, write, path):
        dfs_by_table[write.table.name] = write.rows
        original_write_part(warehouse, write, path)

    monkeypatch.setattr(Warehouse, "write_part", capture_write)
    return dfs_by_table


def get_pushed_filters(plan: str, table_name: str) -> list[str]:
    """Return the filters pushed down to each scan of the table."""
    return re.findall(
        rf"Location: .*/{table_name}[/.].*\n(?:PartitionFilters.*\n)?(PushedFilters.*|)",
        plan,
    )


def test_small_batch_prunes_every_stage_table_part(bank, plan_of, last_written):
    events = [
        raw_event(i, PAYMENTS, envelope(PAYMENTS, i), kafka_offset=i % 3)
        for i in range(4)
    ]
    bank.add(RAW, events)
    assert [process(bank.site(), 1).errors for _ in events] == [0, 0, 0, 1]
    assert len(bank.site().warehouse.snapshot().later_parts(STAGE[PAYMENTS])) == 3
    scan_filters = get_pushed_filters(
        plan_of(last_written["event_outcomes"]), "stage_payments"
    )
    assert len(scan_filters) > 1 and all(
        "LessThanOrEqual(payment_id,0)" in filters for filters in scan_filters
    )


@pytest.mark.parametrize(
    ("job", "entity", "result", "history", "column"),
    [
        (
            consumers.stream_payment_completion,
            PAYMENTS,
            "payment_completion",
            "payment_sightings",
            "payment_id",
        ),
        (
            consumers.stream_account_bursts,
            TRANSACTIONS,
            "account_bursts",
            "window_sightings",
            "window_start",
        ),
    ],
)
def test_micro_batch_prunes_history_table_scans(
    bank, plan_of, last_written, job, entity, result, history, column
):
    for i in range(3):
        bank.add(MESSAGES, [message(entity, i, envelope(entity, i + 1))])
    bank.run(job, pace=Pace(max_bytes=1))
    scan_filters = get_pushed_filters(plan_of(last_written[result]), history)
    assert scan_filters and all(
        f"GreaterThanOrEqual({column}," in filters for filters in scan_filters
    )


def test_lookup_keeps_partition_pruning_and_pushdown_after_commit(bank, plan_of):
    bank.add(
        RAW,
        [
            raw_event(i, PAYMENTS, envelope(PAYMENTS, i, status="COMPLETED"))
            for i in (1, 2)
        ],
    )
    for _ in range(2):
        process(bank.site(), 1)
        payments_df = bank.run(lookup_account_payments, account=501)
    plan = plan_of(payments_df)
    assert payments_df.count() == 2 and re.search(
        r"PartitionFilters: .*month#.*status_folder#\d+ = COMPLETED", plan
    )
    assert "EqualTo(account_id,501)" in plan and "EqualTo(debtor_account,501)" in plan


def test_json_is_parsed_after_filtering_joins(spark, data_dir, plan_of):
    layers = read_layers(spark, data_dir)
    new_messages_df = filter_new_messages(
        layers.read(MESSAGES), layers.read(RAW), QUARANTINE.empty(spark)
    )
    for df, join_type in (
        (new_messages_df, "LeftAnti"),
        (audit_stage_lineage(spark, data_dir), "LeftSemi"),
    ):
        # The formatted plan describes operators bottom-up, starting from the scans.
        plan = plan_of(df)
        assert plan.index(f"Join type: {join_type}") < plan.index(
            "split(replace(regexp_replace("
        )


def test_fast_path_casts_avoid_higher_order_functions(spark, data_dir, plan_of):
    [projection] = [
        line
        for line in plan_of(validate_field_values(spark, data_dir)).splitlines()
        if "AS usual" in line
    ]
    assert "cast(found" in projection and "lambdafunction" not in projection


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffles(plan: str, column: str) -> int:
    """Count the shuffles whose input includes the column."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def test_incremental_run_joins_outcomes_and_stage_without_shuffling_events(
    bank, plan_of, last_written, large_tables
):
    for i in range(3):
        bank.add(
            RAW, [raw_event(i, PAYMENTS, envelope(PAYMENTS, i), kafka_offset=i % 2)]
        )
        assert process(bank.site(), None).errors == (i == 2)
    plan = plan_of(last_written["event_outcomes"])
    # Stage rows have amount and outcomes have error_message; only decoded events have both columns.
    assert (
        count_shuffles(plan, "payload")
        == count_shuffles(plan, "amount#.* error_message")
        == 0
    )


def test_latest_part_of_multi_part_table_is_split_across_tasks(spark, tmp_path):
    table = Table("log", {"id": "bigint"}, streamed=True)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create({})
    for start_id in range(0, 400, 100):
        warehouse.commit(
            warehouse.snapshot(),
            [Write(table, spark.range(start_id, start_id + 100, 1, 4))],
        )
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        partition_counts = (
            warehouse.snapshot()
            .read(table)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert [row["count"] for row in partition_counts] == [25] * 16


def count_sorts(plan: str, column: str) -> int:
    """Count the sorts whose input includes the column."""
    return len(re.findall(rf"\) Sort\b.*\nInput .*\b{column}#", plan))


def test_publish_sorts_records_once_without_sorting_envelopes(
    spark, data_dir, plan_of, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    publish_keyed_log(spark, data_dir)
    assert [
        (count_sorts(plan, "amount"), count_sorts(plan, "message_value"))
        for plan in plans
    ] == [(1, 0)]


def test_messages_without_redeliveries_are_shuffled_and_sorted_once(
    bank, plan_of, last_written, large_tables
):
    bank.add(RAW, [raw_event(2, PAYMENTS, "{}")])
    bank.add(MESSAGES, [message(PAYMENTS, i, envelope(PAYMENTS, i)) for i in (1, 3)])
    assert ingest(bank.site()) == (2, 0)
    plan = plan_of(last_written["raw_events"])
    assert (
        count_shuffles(plan, "message_value") == count_sorts(plan, "message_value") == 1
    )


def test_processor_and_requeue_do_not_shuffle_payloads(
    bank, plan_of, last_written, large_tables
):
    statuses = {1: "ERROR", 2: "NEW", 3: "ERROR"}
    bank.add(
        RAW,
        [
            raw_event(i, PAYMENTS, envelope(PAYMENTS, i), processing_status=s)
            for i, s in statuses.items()
        ],
    )
    plans = []
    for job, args in (
        (follow_backlog, [Pace()]),
        (requeue, []),
        (follow_backlog, [Pace()]),
    ):
        job(bank.site(), *args)
        plans.append(plan_of(last_written["event_outcomes"]))
    assert [count_shuffles(plan, "payload") for plan in plans] == [0, 0, 0]
    assert bank.site().read(STAGE[PAYMENTS]).count() == 3


@pytest.mark.parametrize(
    ("limit", "broadcast"), [(6, "LeftSemi"), (2, "LeftAnti"), (1, None)]
)
def test_adaptive_semi_join_returns_same_rows_for_each_strategy(
    spark, plan_of, monkeypatch, large_tables, limit, broadcast
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_VALUES", limit)
    df = create_df(spark, [{"id": i} for i in (None, 1, 1, 2, 3, 4, 4)], id="bigint")
    matched_df = merging.adaptive_semi_join(
        df, create_df(spark, [{"id": i} for i in (None, 1, 2, 2, 3, 9)], id="bigint")
    )
    assert re.findall(r"BroadcastHashJoin (\w+)", plan_of(matched_df)) == (
        [broadcast] if broadcast else []
    )
    assert sorted(row.id for row in matched_df.collect()) == [1, 1, 2, 3]

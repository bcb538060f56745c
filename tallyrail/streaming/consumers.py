"""Streaming consumers that incrementally maintain tables from the topics.

Results are independent of arrival order, micro-batch boundaries and redeliveries.
Each consumer returns its stored table once it has caught up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import LOG_ORDER_COLUMNS, PAYMENTS, OFFSET_KEY, TRANSACTIONS
from tallyrail.functions.money import TOTAL_TYPE
from tallyrail.functions.times import HOUR_MICROS, micros_between
from tallyrail.operators.decoding import decode_messages, decode_well_formed_messages
from tallyrail.operators.merging import (
    join_aggregate,
    filter_newer_than_stored,
    filter_by_batch_keys,
)
from tallyrail.operators.pruning import build_range_filter
from tallyrail.operators.records import first_per_key, last_per_key, union_all
from tallyrail.session import cached, repartition_if_small
from tallyrail.sources.catalog import MESSAGES, POSITION_TYPES
from tallyrail.sources.layers import Installation, Layers
from tallyrail.sources.warehouse import Table, Write
from tallyrail.streaming.runner import (
    CATCH_UP,
    Pace,
    upsert_streaming_aggregate,
    read_message_stream,
    run_stream,
)

LATE_THRESHOLD_MICROS = HOUR_MICROS
SLOW_THRESHOLD_MICROS = 24 * HOUR_MICROS
MIN_BURST_TRANSACTIONS = 4

_EVENT_KEY_TYPES = {
    "entity": "string",
    "record_id": "bigint",
    "status": "string",
    "event_timestamp": "timestamp",
}
FIRST_PUBLICATIONS = Table(
    "first_publications",
    {**_EVENT_KEY_TYPES, "amount": "decimal(18,2)", **POSITION_TYPES},
    key=list(_EVENT_KEY_TYPES),
)

_HEALTH_COUNTS = ("deliveries", "messages", "unstorable", "malformed", "late")
TOPIC_HEALTH = Table(
    "topic_health",
    {
        "kafka_topic": "string",
        "hour_start": "timestamp",
        **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
        "alert": "boolean",
    },
    key=["kafka_topic", "hour_start"],
)

ACCOUNT_TOTALS = Table(
    "account_totals",
    {
        "account_id": "bigint",
        "currency": "string",
        "transactions": "bigint",
        "deposits": TOTAL_TYPE,
        "other_amount": TOTAL_TYPE,
    },
    key=["account_id", "currency"],
)
CONTRIBUTIONS = Table(
    "transaction_contributions",
    {
        "transaction_id": "bigint",
        "published_at": "timestamp",
        **POSITION_TYPES,
        **ACCOUNT_TOTALS.columns,
    },
    key=["transaction_id"],
)

PAYMENT_OBSERVATIONS = Table(
    "payment_sightings",
    {"payment_id": "bigint", "event_type": "string", "published_at": "timestamp"},
    order=["payment_id"],
)
PAYMENT_COMPLETION = Table(
    "payment_completion",
    {
        "payment_id": "bigint",
        "created_seen_at": "timestamp",
        "completed_seen_at": "timestamp",
        "wait_micros": "bigint",
        "outcome": "string",
    },
    key=["payment_id"],
)

_WINDOW_KEY_TYPES = {"account_id": "bigint", "window_start": "timestamp"}
WINDOW_OBSERVATIONS = Table(
    "window_sightings",
    {**_WINDOW_KEY_TYPES, "transaction_id": "bigint", "event_timestamp": "timestamp"},
    order=["window_start"],
)
ACCOUNT_BURSTS = Table(
    "account_bursts",
    {
        **_WINDOW_KEY_TYPES,
        "transactions": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
    },
    key=list(_WINDOW_KEY_TYPES),
)


def stream_first_publications(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate business events, keeping the first in log order; a new status or timestamp is a distinct event."""
    deployment = Installation.open(spark, data_dir, work_dir, [MESSAGES])
    events_df = decode_well_formed_messages(
        _repartitioned_message_stream(deployment, pace)
    ).select(*FIRST_PUBLICATIONS.columns, "published_at")
    return upsert_streaming_aggregate(
        deployment,
        FIRST_PUBLICATIONS,
        first_per_key(events_df, FIRST_PUBLICATIONS.key, LOG_ORDER_COLUMNS),
        pace,
    )


def stream_topic_health(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count deliveries and invalid or late messages per topic and hour; alert when over 10% of messages are invalid."""
    deployment = Installation.open(spark, data_dir, work_dir, [MESSAGES])
    messages_df = decode_messages(
        _repartitioned_message_stream(deployment, pace)
    ).selectExpr(
        *LOG_ORDER_COLUMNS,
        "true AS messages",
        "NOT storable AS unstorable",
        "storable AND NOT well_formed AS malformed",
        f"well_formed AND unix_micros(published_at) - unix_micros(event_timestamp) > {LATE_THRESHOLD_MICROS} AS late",
    )
    deliveries_df = read_message_stream(deployment, pace).selectExpr(
        *LOG_ORDER_COLUMNS, "true AS deliveries"
    )
    hourly_df = (
        union_all([messages_df.dropDuplicates(OFFSET_KEY), deliveries_df])
        .groupBy(
            "kafka_topic", F.date_trunc("hour", "published_at").alias("hour_start")
        )
        .agg(*(F.count_if(name).alias(name) for name in _HEALTH_COUNTS))
        .selectExpr("*", "(unstorable + malformed) * 10 > messages AS alert")
    )
    return upsert_streaming_aggregate(deployment, TOPIC_HEALTH, hourly_df, pace)


def stream_account_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain completed transaction totals per account and currency, handling corrections and cancellations.

    Each transaction's contribution is also stored so that a later message can retract it, even
    if the account has changed. Each micro-batch upserts only the totals it affects.
    """
    deployment = Installation.open(spark, data_dir, work_dir, [MESSAGES])

    def process_batch(
        batch: DataFrame, layers: Layers, progress: Mapping[str, int]
    ) -> None:
        with cached(
            last_per_key(
                _extract_contributions(batch), CONTRIBUTIONS.key, LOG_ORDER_COLUMNS
            )
        ) as latest_df:
            latest_df.count()
            stored_df = layers.read(CONTRIBUTIONS, keys_of=latest_df)
            with cached(
                filter_newer_than_stored(
                    latest_df, stored_df, CONTRIBUTIONS.key, LOG_ORDER_COLUMNS
                )
            ) as new_df:
                writes = [
                    Write(CONTRIBUTIONS, new_df),
                    Write(ACCOUNT_TOTALS, _compute_updated_totals(layers, new_df)),
                ]
                deployment.commit(layers, writes, progress)

    run_stream(
        deployment,
        ACCOUNT_TOTALS.name,
        read_message_stream(deployment, pace),
        process_batch,
        pace,
    )
    return deployment.read(ACCOUNT_TOTALS).filter("transactions > 0")


def stream_payment_completion(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Match each created payment to its first completion at or after creation: ``on_time``, ``slow`` or ``open``."""
    deployment = Installation.open(spark, data_dir, work_dir, [MESSAGES])
    return _maintain_summary(
        deployment,
        PAYMENT_OBSERVATIONS,
        _extract_payment_observations,
        PAYMENT_COMPLETION,
        _summarize_completions,
        pace,
    )


def stream_account_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Find the 10-minute windows, sliding every 5 minutes, in which an account made four or more transactions."""
    deployment = Installation.open(spark, data_dir, work_dir, [MESSAGES])
    return _maintain_summary(
        deployment,
        WINDOW_OBSERVATIONS,
        _extract_window_observations,
        ACCOUNT_BURSTS,
        _detect_bursts,
        pace,
    )


def _maintain_summary(
    deployment: Installation,
    sightings: Table,
    extract_observations: Callable[[DataFrame], DataFrame],
    summary: Table,
    summarize: Callable[[DataFrame], DataFrame],
    pace: Pace,
) -> DataFrame:
    """Append each micro-batch's observations and recompute the summary for the affected keys.

    These summaries need every observation for a key. Storing them as table rows rather than as
    a single streaming state value means a hot key does not have to fit in one task. Only the
    observations within the batch's key range are read.
    """

    def process_batch(
        batch: DataFrame, layers: Layers, progress: Mapping[str, int]
    ) -> None:
        with cached(extract_observations(batch).distinct()) as new_df:
            in_range_df = layers.read(sightings).filter(
                build_range_filter(new_df, summary.key)
            )
            combined_df = new_df.unionByName(
                filter_by_batch_keys(in_range_df, new_df, summary.key)
            )
            deployment.commit(
                layers,
                [Write(sightings, new_df), Write(summary, summarize(combined_df))],
                progress,
            )

    run_stream(
        deployment,
        summary.name,
        read_message_stream(deployment, pace),
        process_batch,
        pace,
    )
    return deployment.read(summary)


def _repartitioned_message_stream(deployment: Installation, pace: Pace) -> DataFrame:
    return repartition_if_small(
        read_message_stream(deployment, pace), sized_like=deployment.layers().messages()
    )


def _extract_contributions(batch: DataFrame) -> DataFrame:
    return decode_well_formed_messages(batch, TRANSACTIONS).selectExpr(
        "record_id AS transaction_id",
        *LOG_ORDER_COLUMNS,
        "party_id AS account_id",
        "currency",
        "IF(status = 'COMPLETED', 1L, 0L) AS transactions",
        "IF(status = 'COMPLETED' AND kind = 'DEPOSIT', amount, 0) AS deposits",
        "IF(status = 'COMPLETED' AND kind != 'DEPOSIT', amount, 0) AS other_amount",
    )


def _compute_updated_totals(layers: Layers, new_df: DataFrame) -> DataFrame:
    sum_columns = ("transactions", "deposits", "other_amount")

    def sum_by_key(*dfs: DataFrame) -> DataFrame:
        combined_df = union_all(df.select(*ACCOUNT_TOTALS.columns) for df in dfs)
        return combined_df.groupBy(*ACCOUNT_TOTALS.key).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    retractions_df = new_df.select("replaced.*").withColumns(
        {name: -F.col(name) for name in sum_columns}
    )
    changes_df = sum_by_key(
        new_df.filter("transactions != 0"), retractions_df.filter("transactions != 0")
    )
    return sum_by_key(changes_df, layers.read(ACCOUNT_TOTALS, keys_of=changes_df))


def _extract_payment_observations(batch: DataFrame) -> DataFrame:
    return decode_well_formed_messages(batch, PAYMENTS).selectExpr(
        "record_id AS payment_id", "event_type", "published_at"
    )


def _summarize_completions(sightings: DataFrame) -> DataFrame:
    created_df = (
        sightings.filter(F.col("event_type") == PAYMENTS.created_event)
        .groupBy("payment_id")
        .agg(F.min("published_at").alias("created_seen_at"))
    )
    completions_df = sightings.filter(F.col("event_type") == PAYMENTS.settled_event)
    matched_df = join_aggregate(completions_df, created_df, ["payment_id"]).filter(
        "published_at >= created_seen_at"
    )
    outcome = f"""CASE WHEN wait_micros IS NULL THEN 'open'
                       WHEN wait_micros > {SLOW_THRESHOLD_MICROS} THEN 'slow' ELSE 'on_time' END"""
    return (
        union_all([created_df, matched_df])
        .groupBy("payment_id", "created_seen_at")
        .agg(F.min("published_at").alias("completed_seen_at"))
        .withColumn(
            "wait_micros", micros_between("created_seen_at", "completed_seen_at")
        )
        .withColumn("outcome", F.expr(outcome))
    )


def _extract_window_observations(batch: DataFrame) -> DataFrame:
    windowed_df = decode_well_formed_messages(batch, TRANSACTIONS).select(
        "party_id",
        "record_id",
        "event_timestamp",
        F.window("event_timestamp", "10 minutes", "5 minutes"),
    )
    return windowed_df.selectExpr(
        "party_id AS account_id",
        "window.start AS window_start",
        "record_id AS transaction_id",
        "event_timestamp",
    )


def _detect_bursts(sightings: DataFrame) -> DataFrame:
    window_stats_df = sightings.groupBy(*_WINDOW_KEY_TYPES).agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
    )
    return window_stats_df.filter(F.col("transactions") >= MIN_BURST_TRANSACTIONS)

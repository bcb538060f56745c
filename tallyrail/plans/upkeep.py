"""Raw table maintenance: routing, dead letters, retries, archiving and compaction."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    ERROR,
    NEW,
    OFFSET_KEY,
    PROCESSED,
    RECORD_KEY,
    SOURCE_SCHEMA,
)
from tallyrail.functions.sql_text import event_type_to_entity
from tallyrail.functions.times import utc
from tallyrail.operators.decoding import decode_events
from tallyrail.operators.merging import join_aggregate
from tallyrail.operators.records import union_all
from tallyrail.operators.validation import dead_letter_reason
from tallyrail.session import cached
from tallyrail.sources.catalog import ARCHIVE, EVENT_TYPES, OUTCOMES, RAW, REQUEUED
from tallyrail.sources.layers import FINISHED_EVENTS, Installation
from tallyrail.sources.warehouse import Table, Write

ARCHIVE_CUTOFF = utc("2025-10-15")
MAX_PARTS = 1

ROUTED = Table("routed_events", {**RAW.columns, "route": "string"}, folders=["route"])
DEAD_LETTERS = Table(
    "dead_letters",
    {"id": "bigint", "reason": "string", **EVENT_TYPES},
    folders=["reason"],
)
RETRY_DECISIONS = Table(
    "retry_decisions",
    {
        "id": "bigint",
        "decision": "string",
        "entity": "string",
        "record_id": "bigint",
        "new_status": "string",
    },
)


def route_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Partition the backlog by entity and flag events published to the wrong topic."""
    site = Installation.open(spark, data_dir, work_dir, [RAW])
    routed_df = (
        site.layers()
        .backlog()
        .withColumn(
            "route",
            F.expr(f"coalesce({event_type_to_entity('event_type')}, 'unroutable')"),
        )
    )
    return site.replace(ROUTED, routed_df).selectExpr(
        "id",
        "route",
        f"kafka_topic != concat('{SOURCE_SCHEMA}.', nullif(route, 'unroutable')) AS wrong_topic",
    )


def quarantine_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Idempotently copy malformed pending events, in full, to a dead-letter table partitioned by reason."""
    site = Installation.open(spark, data_dir, work_dir, [RAW])
    layers = site.layers()
    new_df = layers.backlog().join(layers.read(DEAD_LETTERS), "id", "left_anti")
    malformed_df = (
        decode_events(new_df)
        .filter("NOT well_formed")
        .withColumn("reason", dead_letter_reason())
    )
    site.commit(layers, [Write(DEAD_LETTERS, malformed_df.hint("rebalance", "reason"))])
    return site.read(DEAD_LETTERS)


def event_records(events: DataFrame) -> DataFrame:
    """Return each raw event's id, status and record key. The key is null for malformed events."""
    key_exprs = (
        f"IF(well_formed, {column}, NULL) AS {column}" for column in RECORD_KEY
    )
    return decode_events(events).selectExpr("id", "processing_status", *key_exprs)


def retry_decisions(records_df: DataFrame) -> DataFrame:
    """Classify failed events from :func:`event_records` as ``still_malformed``, ``superseded`` or ``requeued``."""
    failed_df = records_df.filter(F.col("processing_status") == ERROR)
    applied_df = records_df.filter(F.col("processing_status") == PROCESSED).filter(
        "entity IS NOT NULL"
    )
    last_applied_df = applied_df.groupBy(*RECORD_KEY).agg(
        F.max("id").alias("last_applied")
    )
    decision_expr = """CASE WHEN entity IS NULL THEN 'still_malformed'
                       WHEN last_applied > id THEN 'superseded' ELSE 'requeued' END"""
    return join_aggregate(failed_df, last_applied_df, RECORD_KEY, "left").selectExpr(
        "id",
        f"{decision_expr} AS decision",
        *RECORD_KEY,
        f"IF({decision_expr} = 'requeued', '{NEW}', '{ERROR}') AS new_status",
    )


def requeue(site: Installation) -> None:
    """Record retry decisions for failed events, reset retryable ones to pending, and notify the streaming jobs."""
    layers = site.layers()
    finished_df = layers.digested_history(event_records).filter(
        F.col("processing_status").isin(ERROR, PROCESSED)
    )
    with cached(finished_df), cached(retry_decisions(finished_df)) as decisions_df:
        requeued_df = decisions_df.filter(F.col("new_status") == NEW).selectExpr(
            "id",
            "new_status AS processing_status",
            "NULL AS processed_at",
            "NULL AS error_message",
            *RECORD_KEY,
        )
        writes = [
            Write(RETRY_DECISIONS, decisions_df, replace=True),
            Write(OUTCOMES, requeued_df),
            Write(REQUEUED, requeued_df),
        ]
        site.commit(layers, writes, {FINISHED_EVENTS: None})


def requeue_failed_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Requeue failed events that are well-formed and would not overwrite newer state."""
    site = Installation.open(spark, data_dir, work_dir, [RAW])
    requeue(site)
    return site.read(RETRY_DECISIONS)


def archive_raw_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Move events processed before the cutoff to a date-partitioned archive and return each event's location.

    Both tables are updated atomically. Ingest also checks the archive, so archived offsets
    cannot be ingested again. The remaining events are rewritten, after which the raw table
    no longer reads from an external directory.
    """
    site = Installation.open(spark, data_dir, work_dir, [RAW])
    layers = site.layers()
    events_df = layers.raw_events()
    is_expired = (
        (F.col("processing_status") == PROCESSED) & (F.col("processed_at") < cutoff)
    ).eqNullSafe(True)
    expired_df = events_df.filter(is_expired).withColumn(
        "archive_day", F.to_date("processed_at")
    )
    if not expired_df.isEmpty():
        writes = [
            Write(ARCHIVE, expired_df.hint("rebalance", "archive_day")),
            Write(RAW, events_df.filter(~is_expired), replace=True),
        ]
        layers = site.layers(
            site.commit(
                layers, [*writes, Write(OUTCOMES, OUTCOMES.empty(spark), replace=True)]
            )
        )
    dfs_by_location = {"archive": layers.read(ARCHIVE), "live": layers.read(RAW)}
    return union_all(
        df.withColumn("kept_in", F.lit(location))
        for location, df in dfs_by_location.items()
    ).select("id", "kept_in", "archive_day", "payload", *OFFSET_KEY)


def compact_tables(
    site: Installation,
    tables: Iterable[Table],
    max_parts: int = MAX_PARTS,
    whole: bool = False,
) -> list[str]:
    """Compact tables with more than ``max_parts`` incremental parts and return their names.

    Commits already limit the number of parts; compaction speeds up reads further. A table's
    base part (its first and largest) is rewritten only if ``whole`` is set. The base part of
    a core or raw table is never rewritten, because new rows can still arrive in that directory.
    """
    layers = site.layers()
    fragmented_tables = [
        table for table in tables if len(layers.snapshot.later_parts(table)) > max_parts
    ]
    if fragmented_tables:
        tables_to_rewrite = [
            table for table in fragmented_tables if whole and not table.streamed
        ]
        writes = [
            Write(table, layers.read(table), replace=True)
            for table in tables_to_rewrite
        ]
        site.commit(
            layers,
            writes
            + [
                layers.snapshot.merged(table)
                for table in fragmented_tables
                if table not in tables_to_rewrite
            ],
        )
    return [table.name for table in fragmented_tables]

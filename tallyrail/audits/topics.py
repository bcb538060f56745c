"""Audits for message delivery and ingestion completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    BUSINESS_COLUMNS,
    LOG_ORDER_COLUMNS,
    PARTITION_KEY,
    OFFSET_KEY,
    RECORD_KEY,
)
from tallyrail.operators.decoding import (
    HAS_COMPLETE_POSITION,
    decode_well_formed_messages,
    with_header,
)
from tallyrail.operators.ordered import RunningAggregate, with_running_aggregates
from tallyrail.operators.records import union_all
from tallyrail.session import materialize
from tallyrail.sources.layers import Layers, read_layers


def audit_republished_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records published at multiple offsets and count their distinct versions."""
    messages_df = decode_well_formed_messages(read_layers(spark, data_dir).messages())
    publications_df = messages_df.groupBy(
        "entity", *BUSINESS_COLUMNS, *LOG_ORDER_COLUMNS
    ).agg(F.count("*").alias("deliveries"))
    records_df = publications_df.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("publications"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_distinct(F.struct(*BUSINESS_COLUMNS)).alias("versions"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )
    return records_df.filter("publications > 1")


def audit_key_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that span multiple partitions of a topic, which breaks per-key ordering."""
    partition_counts_df = (
        read_layers(spark, data_dir)
        .messages()
        .filter("message_key IS NOT NULL")
        .groupBy(*PARTITION_KEY, "message_key")
        .agg(F.count_distinct("kafka_offset").alias("positions"))
    )
    key_stats_df = partition_counts_df.groupBy("kafka_topic", "message_key").agg(
        F.count("*").alias("partition_count"),
        F.sum("positions").alias("messages"),
        F.min_by("partition_id", F.struct(-F.col("positions"), "partition_id")).alias(
            "home_partition"
        ),
        (F.sum("positions") - F.max("positions")).alias("stray_messages"),
    )
    return key_stats_df.filter("partition_count > 1")


def audit_position_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that ingest silently drops because another event has their offset key, e.g. after a topic reset."""
    layers = read_layers(spark, data_dir)
    headers_df = (
        with_header(layers.messages())
        .filter("storable")
        .selectExpr(
            *OFFSET_KEY,
            "event_id AS message_event_id",
            "event_type AS message_event_type",
        )
        .dropDuplicates(OFFSET_KEY)
    )
    raw_df = layers.raw_history().selectExpr(
        "id AS raw_id",
        *OFFSET_KEY,
        "event_id AS raw_event_id",
        "event_type AS raw_event_type",
    )
    return (
        raw_df.join(headers_df, OFFSET_KEY)
        .filter(
            "NOT (raw_event_id <=> message_event_id AND raw_event_type <=> message_event_type)"
        )
        .select(*raw_df.columns, "message_event_id", "message_event_type")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per partition, the messages pending after the last ingested offset and those missed before it."""
    layers = read_layers(spark, data_dir)
    partition_stats_df = materialize(
        _get_offset_presence(layers)
        .filter("in_topic")
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.max("kafka_offset").alias("end_offset"),
            F.max(F.when(F.col("landed"), F.col("kafka_offset"))).alias(
                "landed_offset"
            ),
            F.count_if(~F.col("landed")).alias("not_landed"),
        )
    )
    lag_df = (
        layers.messages()
        .join(partition_stats_df, PARTITION_KEY)
        .filter("landed_offset IS NULL OR kafka_offset > landed_offset")
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count_distinct("kafka_offset").alias("waiting"),
            F.min("published_at").alias("oldest_waiting_at"),
        )
    )
    return (
        partition_stats_df.join(lag_df, PARTITION_KEY, "left")
        .fillna(0, ["waiting"])
        .selectExpr(
            *partition_stats_df.columns,
            "waiting",
            "not_landed - waiting AS holes",
            "oldest_waiting_at",
        )
        .drop("not_landed")
    )


def raw_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the raw table and count the missing messages still available in the topics.

    Each offset is labelled with the preceding ingested offset, which identifies its gap and
    avoids a range join.
    """
    ingested_offset_sql = "IF(landed, kafka_offset, NULL)"
    offsets_df = materialize(_get_offset_presence(read_layers(spark, data_dir)))
    labelled_df = with_running_aggregates(
        offsets_df,
        PARTITION_KEY,
        ["kafka_offset"],
        {"landed_before": RunningAggregate("max", ingested_offset_sql)},
    )
    gaps_df = (
        labelled_df.filter(
            "landed_before IS NOT NULL AND (NOT landed OR kafka_offset - 1 > landed_before)"
        )
        .groupBy(*PARTITION_KEY, (F.col("landed_before") + 1).alias("gap_start"))
        .agg(
            F.expr(f"max({ingested_offset_sql}) - 1 AS gap_end"),
            F.expr("count_if(NOT landed) AS recoverable"),
        )
    )
    return gaps_df.filter("gap_end IS NOT NULL").selectExpr(
        *PARTITION_KEY,
        "gap_start",
        "gap_end",
        "gap_end - gap_start + 1 AS missing_offsets",
        "recoverable",
    )


def _get_offset_presence(layers: Layers) -> DataFrame:
    """Return one row per complete offset key, flagging its presence in the topic (``in_topic``) and raw (``landed``)."""
    topic_offsets_df = layers.messages().selectExpr(*OFFSET_KEY, "false AS landed")
    raw_offsets_df = (
        layers.raw_history()
        .filter(HAS_COMPLETE_POSITION)
        .selectExpr(*OFFSET_KEY, "true AS landed")
    )
    return (
        union_all([topic_offsets_df, raw_offsets_df])
        .groupBy(*OFFSET_KEY)
        .agg(F.expr("any(NOT landed) AS in_topic"), F.expr("any(landed) AS landed"))
    )

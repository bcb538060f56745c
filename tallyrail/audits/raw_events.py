"""Profile the raw table and preview validation results for its backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrail.entities import OFFSET_KEY, RECORD_KEY
from tallyrail.functions import json_tokens
from tallyrail.functions.sql_text import let
from tallyrail.operators.decoding import (
    HAS_COMPLETE_POSITION,
    decode_events,
    decode_well_formed_events,
)
from tallyrail.operators.graphs import propagate_to_ancestors
from tallyrail.operators.history import find_late_events
from tallyrail.operators.staging import with_conflicting_record_id
from tallyrail.operators.validation import envelope_error
from tallyrail.session import materialize, repartition_if_small
from tallyrail.sources.layers import read_layers


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending event's first envelope error, using the message that processing will store."""
    decoded_df = decode_events(read_layers(spark, data_dir).backlog())
    return decoded_df.select("id", "entity", envelope_error().alias("error_message"))


def validate_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ``missing``, ``too_long`` or ``invalid`` field in pending events that have a data object."""
    decoded_df = decode_events(read_layers(spark, data_dir).backlog())
    with_data_df = decoded_df.filter(
        "payload_fault IS NULL OR payload_fault = 'no_timestamp'"
    )
    return with_data_df.select("id", "entity", F.inline("faults")).select(
        "id", "field_name", "entity", "problem"
    )


def check_stage_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find otherwise valid pending events whose offset key is ``incomplete`` or ``held`` by another record.

    Only the few events with an incomplete or already staged offset key are decoded.
    """
    layers = read_layers(spark, data_dir)
    backlog_df = layers.backlog()
    stage_df = layers.stage_records()
    candidates_df = backlog_df.join(stage_df, OFFSET_KEY, "left_semi").unionByName(
        backlog_df.filter(f"NOT ({HAS_COMPLETE_POSITION})")
    )
    valid_content_df = (
        decode_events(candidates_df)
        .filter("content_ok")
        .select("id", *RECORD_KEY, *OFFSET_KEY, "well_formed")
    )
    return (
        with_conflicting_record_id(valid_content_df, stage_df)
        .filter("holder_id IS NOT NULL OR NOT well_formed")
        .selectExpr(
            "id",
            *RECORD_KEY,
            "IF(well_formed, 'held', 'incomplete') AS problem",
            "holder_id",
        )
    )


def resolve_position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve offset key conflicts for pending events as if they were upserted sequentially."""
    layers = read_layers(spark, data_dir)
    events_df = decode_well_formed_events(layers.backlog()).select(
        "id", *RECORD_KEY, *OFFSET_KEY
    )
    return resolve_conflicts(
        materialize(
            with_conflicting_record_id(events_df, layers.stage_records()).drop(
                *OFFSET_KEY
            )
        )
    )


def resolve_conflicts(events_df: DataFrame) -> DataFrame:
    """Return whether each event with a ``holder_id`` is ``accepted`` and which event unblocked it (``freed_by``).

    A record releases its offset key on its first accepted event. At most one event is waiting
    for that key, so each event unblocks at most one later event. These dependencies form a
    forest in which acceptance propagates from unblocked events to their ancestors.
    """
    conflicting_df = events_df.filter("holder_id IS NOT NULL")
    conflict_free_df = events_df.filter("holder_id IS NULL")

    def resolve_against(accepted_df: DataFrame) -> DataFrame:
        releases_df = accepted_df.groupBy(
            "entity", F.col("record_id").alias("holder_id")
        ).agg(F.min("id").alias("moved_by"))
        return conflicting_df.join(
            releases_df, ["entity", "holder_id"], "left"
        ).selectExpr(
            "id",
            *RECORD_KEY,
            "holder_id",
            "(moved_by < id) IS TRUE AS accepted",
            "IF(moved_by < id, moved_by, NULL) AS freed_by",
        )

    blocked_df = conflicting_df.selectExpr(
        "entity", "holder_id AS record_id", "id AS waiting_id"
    )
    dependencies_df = resolve_against(conflict_free_df).join(
        blocked_df, RECORD_KEY, "left"
    )
    accepted_ids_df = propagate_to_ancestors(
        dependencies_df.selectExpr(
            "id",
            "accepted AS marked",
            "IF(id < waiting_id, waiting_id, NULL) AS parent",
        )
    )
    return resolve_against(
        conflict_free_df.unionByName(conflicting_df.join(accepted_ids_df, "id"))
    )


def audit_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events ingested after a newer event for the same record, which they overwrite in the stage table."""
    return find_late_events(
        decode_well_formed_events(read_layers(spark, data_dir).raw_history())
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types observed for each event type to reveal schema drift.

    Payloads are grouped by shape first, so each distinct shape is parsed only once.
    """

    def build_fields_sql(section: str, json_path: str) -> str:
        entries_sql = f"map_entries(try_variant_get(envelope, '{json_path}', 'map<string,variant>'))"
        field_struct_sql = f"""struct('{section}' AS found_in, m.key AS member_name,
            CASE substring(schema_of_variant(m.value), 1, 4)
                WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
                WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' ELSE 'number' END AS json_type)"""
        return f"coalesce(transform({entries_sql}, m -> {field_struct_sql}), array())"

    shapes_df = (
        repartition_if_small(read_layers(spark, data_dir).raw_history())
        .groupBy("event_type", F.expr(json_tokens.shape("payload")).alias("shape"))
        .agg(
            F.count("*").alias("events"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    envelope_sql = let(
        "json",
        json_tokens.unwrap_json_string("shape"),
        json_tokens.parse_variant("json"),
    )
    all_fields_sql = let(
        "envelope",
        envelope_sql,
        f"concat({build_fields_sql('envelope', '$')}, {build_fields_sql('data', '$.data')})",
    )
    return (
        shapes_df.selectExpr("*", f"inline({all_fields_sql})")
        .groupBy("event_type", "found_in", "member_name", "json_type")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
    )


def sample_events_for_review(
    spark: SparkSession, data_dir: str, salt: str = "review", size: int = 20
) -> DataFrame:
    """Return a reproducible audit sample, stratified by event type and status.

    Selects the events with the lowest SHA-256 of ``<salt>:<id>``. Each task applies the limit
    locally before the shuffle, and payloads are fetched only for the sampled events.
    """
    events_df = read_layers(spark, data_dir).raw_events()
    hashed_df = events_df.select(
        "id",
        F.struct("event_type", "processing_status").alias("stratum"),
        F.sha2(F.concat_ws(":", F.lit(salt), "id"), 256).alias("ticket"),
    )
    hash_rank = F.row_number().over(Window.partitionBy("stratum").orderBy("ticket"))
    stratum_sizes_df = hashed_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    sampled_df = (
        hashed_df.withColumn("place", hash_rank)
        .filter(F.col("place") <= size)
        .join(stratum_sizes_df, "stratum")
    )
    return events_df.join(
        materialize(sampled_df.select("id", "ticket", "stratum_size")), "id"
    ).select(
        "id", "event_type", "processing_status", "payload", "ticket", "stratum_size"
    )

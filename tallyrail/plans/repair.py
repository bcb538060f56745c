"""Backfill rows and updates missed by the id-based incremental extract. Watermarks are unchanged.

Messages use the same format as the extract, so the next pipeline run stages them as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrail.entities import BUSINESS_COLUMNS, LOG_ORDER_COLUMNS, RECORD_KEY
from tallyrail.functions.times import resolve_run_time
from tallyrail.operators.decoding import (
    decode_well_formed_events,
    decode_well_formed_messages,
)
from tallyrail.operators.records import last_per_key, union_all
from tallyrail.plans.ingest import get_pending_messages
from tallyrail.session import cached, materialize
from tallyrail.sources.catalog import FLOW_TABLES
from tallyrail.sources.layers import Installation, Layers


def backfill_lost_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish rows at or below the watermark that are in no downstream layer, and return message metadata."""
    site = Installation.open(spark, data_dir, work_dir, FLOW_TABLES)
    layers = site.layers()
    downstream_dfs = [
        layers.stage_records(),
        decode_well_formed_events(layers.raw_history()),
        decode_well_formed_messages(layers.messages()),
    ]
    # Materialize so that Spark does not push the join below the union and decode everything once per entity.
    downstream_keys_df = materialize(
        union_all(df.select(*RECORD_KEY) for df in downstream_dfs).distinct()
    )
    return _publish(
        site,
        _get_extracted_records(layers).join(
            downstream_keys_df, RECORD_KEY, "left_anti"
        ),
    )


def republish_changed_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish rows at or below the watermark that differ from their stage row, and return message metadata.

    A row is skipped if its latest in-flight event or message already has the same
    values, so repeated calls are idempotent.
    """
    site = Installation.open(spark, data_dir, work_dir, FLOW_TABLES)
    layers = site.layers()
    values_expr = f"struct({', '.join(BUSINESS_COLUMNS)})"
    stage_df = layers.stage_records().selectExpr(
        *RECORD_KEY, f"{values_expr} AS staged"
    )
    changed_df = (
        _get_extracted_records(layers)
        .join(stage_df, RECORD_KEY)
        .filter(f"staged != {values_expr}")
    )
    events_df = decode_well_formed_events(layers.backlog()).selectExpr(
        *RECORD_KEY, f"{values_expr} AS coming", "1 AS layer", "id"
    )
    messages_df = decode_well_formed_messages(get_pending_messages(layers))
    in_flight_df = union_all(
        [
            events_df,
            messages_df.selectExpr(
                *RECORD_KEY,
                f"{values_expr} AS coming",
                "2 AS layer",
                *LOG_ORDER_COLUMNS,
            ),
        ]
    )
    latest_df = last_per_key(
        in_flight_df, RECORD_KEY, ["layer", "id", *LOG_ORDER_COLUMNS]
    ).select(*RECORD_KEY, "coming")
    return _publish(
        site,
        changed_df.join(latest_df, RECORD_KEY, "left")
        .filter(f"NOT coming <=> {values_expr}")
        .drop("staged", "coming"),
    )


def _get_extracted_records(layers: Layers) -> DataFrame:
    return layers.marked_core_records().filter("record_id <= mark").drop("mark")


def _publish(site: Installation, core_df: DataFrame) -> DataFrame:
    previous_publication = site.topics.last_publication()
    with cached(core_df):
        site.topics.publish(core_df, resolve_run_time(None))
    return site.topics.read(after=previous_publication).selectExpr(
        "substring_index(kafka_topic, '.', -1) AS entity",
        "record_id",
        "kafka_topic",
        "message_key",
        "event_type",
        "event_timestamp",
    )

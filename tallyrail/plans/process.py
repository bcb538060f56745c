"""Process: validate pending raw events, upsert the valid ones and record every outcome.

Each batch is decoded once and processed with set-based operations. Stage rows and event statuses
are committed atomically, so each event is applied exactly once, even if a run is interrupted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    CREDIT,
    ENTITIES,
    ENTITY_BY_NAME,
    PAYMENTS,
    OFFSET_KEY,
    PROCESSED,
    RECORD_KEY,
    TRANSACTIONS,
    Entity,
)
from tallyrail.functions.times import FIXED_RUN_TIME, resolve_run_time
from tallyrail.operators.merging import broadcast_if_small
from tallyrail.operators.pruning import build_offset_range_filter
from tallyrail.operators.records import from_records
from tallyrail.operators.staging import (
    validate_events,
    build_outcomes,
    get_latest_valid_records,
)
from tallyrail.session import cached
from tallyrail.sources.catalog import (
    EVENT_TYPES,
    LINEAGE_TYPES,
    OUTCOMES,
    RAW,
    STAGE,
    STAGE_TABLES,
    STATE_TYPES,
)
from tallyrail.sources.layers import FINISHED_EVENTS, Installation, Layers, read_layers
from tallyrail.sources.warehouse import Write

log = logging.getLogger(__name__)

BATCH_SIZE = 100


class ProcessResult(NamedTuple):
    """Event counts for a run, by outcome."""

    processed: int
    errors: int
    total: int


class PreparedBatch(NamedTuple):
    """A batch's counts, highest raw id and uncommitted writes."""

    result: ProcessResult
    last_id: int | None
    writes: list[Write]


def process(
    site: Installation,
    batch_size: int | None = BATCH_SIZE,
    *,
    entity: Entity | None = None,
    through_id: int | None = None,
    now: datetime | None = None,
) -> ProcessResult:
    """Process the oldest ``batch_size`` pending events, or the entire backlog if it is None.

    Events that do not belong to ``entity`` or have an id above ``through_id`` remain pending.
    If two runs overlap, only the first commits, because both write to the outcomes table.
    """
    layers = site.layers()
    entities, backlog_files = (
        ([entity], None) if entity else (ENTITIES, layers.backlog_files())
    )
    events_df = layers.backlog()
    if entity:
        events_df = events_df.filter(F.col("event_type").isin(entity.event_types))
    if through_id is not None:
        events_df = events_df.filter(F.col("id") <= through_id)
    if batch_size is not None:
        id_range = get_oldest_id_range(events_df, batch_size)
        if id_range is None:
            return ProcessResult(0, 0, 0)
        events_df = events_df.filter(F.col("id").between(*id_range))
    with cached(
        validate_events(
            events_df, find_conflict_candidates(layers, events_df, entities)
        )
    ) as validated_df:
        batch = plan_batch(validated_df, resolve_run_time(now))
        if batch.writes:
            progress = (
                {}
                if entity
                else {
                    FINISHED_EVENTS: {
                        "files": backlog_files,
                        "through_id": batch.last_id,
                    }
                }
            )
            site.commit(layers, batch.writes, progress)
    log.info("%s", batch.result)
    return batch.result


def find_conflict_candidates(
    layers: Layers, events: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return staged records that may share an offset with the events, pruned to avoid a full history scan."""
    if not any(layers.snapshot.has(STAGE[entity]) for entity in entities):
        return layers.stage_records(entities)
    return broadcast_if_small(
        layers.stage_records_where(build_offset_range_filter(events), entities).select(
            *RECORD_KEY, *OFFSET_KEY
        )
    )


def plan_batch(validated_df: DataFrame, now: datetime) -> PreparedBatch:
    """Count validated events and build the writes for their stage rows and outcomes."""
    processed_count, total_count, max_raw_id, changed_entities = (
        validated_df.selectExpr(
            "count_if(error_message IS NULL)",
            "count(*)",
            "max(raw_id)",
            "collect_set(entity) FILTER (WHERE error_message IS NULL)",
        ).first()
    )
    writes = build_stage_upserts(
        get_latest_valid_records(validated_df),
        now,
        map(ENTITY_BY_NAME.get, changed_entities),
    )
    if total_count:
        writes.append(Write(OUTCOMES, build_outcomes(validated_df, now)))
    return PreparedBatch(
        ProcessResult(processed_count, total_count - processed_count, total_count),
        max_raw_id,
        writes,
    )


def build_stage_upserts(
    records_df: DataFrame, now: datetime, entities: Iterable[Entity] = ENTITIES
) -> list[Write]:
    """Build an upsert for each entity's stage table. Expects at most one row per record key."""
    lineage_defaults = {
        column: F.lit(None)
        for column in LINEAGE_TYPES
        if column not in records_df.columns
    }
    stage_df = records_df.withColumns({"loaded_at": F.lit(now), **lineage_defaults})
    return [Write(STAGE[entity], from_records(stage_df, entity)) for entity in entities]


def get_oldest_id_range(events: DataFrame, count: int) -> tuple[int, int] | None:
    """Return the min and max id of the oldest ``count`` events, or None if there are no events."""
    if count < 1:
        raise ValueError("A batch must have at least one event")
    min_id, max_id = (
        events.select("id")
        .orderBy("id")
        .limit(count)
        .selectExpr("min(id)", "max(id)")
        .first()
    )
    return None if min_id is None else (min_id, max_id)


def with_processed_counts(layers: Layers) -> DataFrame:
    """Return stage records that have events processed in this deployment, with an ``events_processed`` count."""
    processed_df = layers.read(OUTCOMES).filter(F.col("processing_status") == PROCESSED)
    return layers.stage_records().join(
        processed_df.groupBy(*RECORD_KEY).agg(F.count("*").alias("events_processed")),
        RECORD_KEY,
    )


def backlog_oldest_batch(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the next batch to process: the pending events with the lowest ids.

    The id range is computed first, so payloads are read only from the files that contain the batch.
    """
    pending_df = read_layers(spark, data_dir).backlog().select(*EVENT_TYPES)
    id_range = get_oldest_id_range(pending_df, batch_size)
    return pending_df.filter(F.col("id").between(*id_range)) if id_range else pending_df


def process_raw_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Process the entire backlog and return the resulting state of every raw event."""
    site = Installation.open(spark, data_dir, work_dir, [RAW, *STAGE_TABLES])
    process(site, None, now=now)
    return site.layers().raw_events().select("id", *STATE_TYPES)


def upsert_stage_transactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Upsert pending transaction events and return the stage table."""
    return _upsert_entity(spark, data_dir, work_dir, TRANSACTIONS, now)


def upsert_stage_payments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Upsert pending payment events and return the stage table; both event types have equal precedence."""
    return _upsert_entity(spark, data_dir, work_dir, PAYMENTS, now)


def upsert_stage_credit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Upsert pending credit events and return the stage table; missing optional fields become null."""
    return _upsert_entity(spark, data_dir, work_dir, CREDIT, now)


def _upsert_entity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    entity: Entity,
    now: datetime,
) -> DataFrame:
    site = Installation.open(spark, data_dir, work_dir, [RAW, STAGE[entity]])
    process(site, None, entity=entity, now=now)
    return site.read(STAGE[entity]).drop(*LINEAGE_TYPES)

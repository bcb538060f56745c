"""Streaming versions of the pipeline steps. Each job returns its persisted result once it has caught up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    BUSINESS_COLUMNS,
    ENTITIES,
    SUMMARY_COLUMNS,
    LOG_ORDER_COLUMNS,
    OFFSET_KEY,
    RECORD_KEY,
)
from tallyrail.functions.times import resolve_run_time
from tallyrail.operators.constraints import INSERTED
from tallyrail.operators.decoding import decode_messages
from tallyrail.operators.merging import filter_newer_than_stored
from tallyrail.operators.pruning import build_offset_range_filter
from tallyrail.operators.records import last_per_key, to_records, union_all
from tallyrail.operators.staging import STAGED_COLUMNS, validate_events
from tallyrail.operators.validation import dead_letter_reason
from tallyrail.plans.extract import require_watermarks
from tallyrail.plans.ingest import ingest, land
from tallyrail.plans.loading import RECEIPTS, load
from tallyrail.plans.process import (
    find_conflict_candidates,
    plan_batch,
    process,
    build_stage_upserts,
    with_processed_counts,
)
from tallyrail.plans.upkeep import requeue
from tallyrail.session import cached, run_concurrently
from tallyrail.sources.broker import Broker
from tallyrail.sources.catalog import (
    CORE,
    CORE_TABLES,
    INSERTS,
    WATERMARKS,
    MESSAGES,
    RAW,
    REQUEUED,
    STAGE_TABLES,
)
from tallyrail.sources.folders import CommitLog
from tallyrail.sources.layers import IS_PENDING, Installation, Layers
from tallyrail.sources.warehouse import Table, Write
from tallyrail.streaming.runner import (
    CATCH_UP,
    Pace,
    read_message_stream,
    run_batches,
    run_stream,
    read_table_stream,
)

DEAD_LETTER_MESSAGES = Table(
    "dead_messages", {**MESSAGES.columns, "reason": "string"}, order=OFFSET_KEY
)


def follow_core(site: Installation, pace: Pace) -> None:
    """Publish core rows above the initial watermarks as they arrive, even if their ids are out of order.

    The watermarks are saved next to the stream's checkpoint on its first run and never advance.
    """
    watermark_log = CommitLog(site.spark, f"{site.root}/streams/extract_start")
    if watermark_log.last() < 0:
        watermark_log.commit(
            0,
            {
                e.name: watermark
                for e, watermark in require_watermarks(
                    site.layers().marks(), ENTITIES
                ).items()
            },
        )
    watermarks = watermark_log.read(0)
    records = union_all(
        to_records(
            read_table_stream(site, CORE[entity], pace).filter(
                F.col(entity.id_column) > watermarks[entity.name]
            ),
            entity,
        )
        for entity in ENTITIES
    )

    def publish_batch(batch_df: DataFrame, progress: Mapping[str, int]) -> None:
        with cached(batch_df):
            site.topics.publish(batch_df, resolve_run_time(None), progress)

    run_batches(site, "extract", records, publish_batch, pace)


def stream_extract_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Publish new core rows continuously and return the metadata of the messages this stream has sent."""
    site = Installation.open(spark, data_dir, work_dir, [*CORE_TABLES, WATERMARKS])
    follow_core(site, pace)
    published_df = site.topics.read().filter("from_stream")
    return published_df.selectExpr(
        "kafka_topic",
        "record_id AS event_id",
        "message_key",
        "event_type",
        "event_timestamp",
    )


def follow_topics(
    site: Installation,
    pace: Pace,
    broker: Broker | None = None,
    and_process: bool = False,
) -> None:
    """Ingest the deployment's topics, or those of ``broker``, in micro-batches and optionally process the events."""

    def ingest_batch(
        batch_df: DataFrame, layers: Layers, progress: Mapping[str, int]
    ) -> None:
        land(site, layers, batch_df, resolve_run_time(None), progress)
        if and_process:
            process(site, None)

    if and_process:
        process(site, None)
    run_stream(
        site,
        "ingest",
        broker.stream(site.spark) if broker else read_message_stream(site, pace),
        ingest_batch,
        pace,
    )


def ingest_raw_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream the topics into the raw table, deduplicating by offset, and return the ingested events."""
    site = Installation.open(spark, data_dir, work_dir, [MESSAGES, RAW])
    follow_topics(site, pace)
    ingested_df = site.layers().raw_events().filter("published_at IS NOT NULL")
    return ingested_df.select(
        *OFFSET_KEY, "id", "event_id", "event_type", "payload", "processing_status"
    )


def follow_backlog(site: Installation, pace: Pace) -> None:
    """Process raw events as they are added, ingested or requeued, skipping any that another job has finished.

    Arrival order does not matter: the highest raw id wins even if it arrives first, and offset
    conflicts are checked against the initial snapshot of the stage tables.
    """
    initial_layers = site.layers(0)

    def merge_batch(
        ids_df: DataFrame, layers: Layers, progress: Mapping[str, int]
    ) -> None:
        pending_df = layers.waiting_among(ids_df)
        with cached(
            validate_events(
                pending_df, find_conflict_candidates(initial_layers, pending_df)
            )
        ) as validated_df:
            writes = plan_batch(validated_df, resolve_run_time(None)).writes
            site.commit(
                layers, _drop_stale_updates(layers, writes, ["raw_id"]), progress
            )

    pending_ids_df = read_table_stream(site, RAW, pace).filter(IS_PENDING).select("id")
    run_stream(
        site,
        "process",
        pending_ids_df.union(read_table_stream(site, REQUEUED, pace)),
        merge_batch,
        pace,
    )


def stream_process_raw_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Validate raw events continuously, merge them into the stage tables, and return the staged records."""
    site = Installation.open(spark, data_dir, work_dir, [RAW, *STAGE_TABLES])
    follow_backlog(site, pace)
    return site.layers().stage_records().select(*RECORD_KEY, "raw_id", *SUMMARY_COLUMNS)


def stream_process_landed_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the streaming processor on the backlog, then again after an ingest run and after a requeue.

    The three jobs share only the stored tables, and the stage tables start empty. Returns the
    staged records with their processed event counts.
    """
    site = Installation.resume(spark, data_dir, work_dir, [RAW, MESSAGES])
    follow_backlog(site, CATCH_UP)
    for batch_job in (ingest, requeue):
        batch_job(site)
        follow_backlog(site, CATCH_UP)
    return with_processed_counts(site.layers()).select(
        *RECORD_KEY, *SUMMARY_COLUMNS, *OFFSET_KEY, "events_processed"
    )


def stream_inserts_to_stage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the extract, ingest and process streams before and after loading the insert requests.

    Topics, raw and stage tables start empty. Returns the staged records, each with the id of
    the request that inserted it, if any.
    """
    site = Installation.resume(
        spark, data_dir, work_dir, [*CORE_TABLES, WATERMARKS, *INSERTS.values()]
    )

    def catch_up() -> None:
        for streaming_job in (follow_core, follow_topics, follow_backlog):
            streaming_job(site, CATCH_UP)

    catch_up()
    run_concurrently(
        spark,
        (
            partial(load, site, entity, site.read(INSERTS[entity]))
            for entity in ENTITIES
        ),
    )
    catch_up()
    receipts_df = union_all(
        to_records(site.read(RECEIPTS[entity]), entity) for entity in ENTITIES
    )
    requests_df = receipts_df.filter(F.col("outcome") == INSERTED).select(
        *RECORD_KEY, "request_id"
    )
    staged_df = site.layers().stage_records().join(requests_df, RECORD_KEY, "left")
    return staged_df.select(
        *requests_df.columns, *BUSINESS_COLUMNS[1:], "event_timestamp"
    )


def stream_topics_to_stage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each record's latest valid message, in log order, directly from the topics into the stage tables.

    In a new deployment the stage tables start empty. Malformed messages are deduplicated by
    offset and written to a dead-letter table.
    """
    site = Installation.resume(spark, data_dir, work_dir, [MESSAGES])

    def merge_batch(
        batch_df: DataFrame, layers: Layers, progress: Mapping[str, int]
    ) -> None:
        decoded_df = decode_messages(batch_df).select(
            *STAGED_COLUMNS,
            "published_at",
            "message_key",
            F.expr("IF(well_formed, NULL, message_value) AS message_value"),
            F.when(F.col("storable"), dead_letter_reason())
            .otherwise("unstorable")
            .alias("reason"),
        )
        with cached(decoded_df):
            decoded_df.count()
            valid_df = decoded_df.filter("reason IS NULL").select(
                *STAGED_COLUMNS, "published_at"
            )
            upserts = build_stage_upserts(
                last_per_key(valid_df, RECORD_KEY, LOG_ORDER_COLUMNS),
                resolve_run_time(None),
            )
            dead_letter_df = decoded_df.filter("reason IS NOT NULL").dropDuplicates(
                OFFSET_KEY
            )
            if layers.snapshot.has(DEAD_LETTER_MESSAGES):
                dead_letter_df = dead_letter_df.join(
                    layers.read(DEAD_LETTER_MESSAGES).filter(
                        build_offset_range_filter(dead_letter_df)
                    ),
                    OFFSET_KEY,
                    "left_anti",
                )
            writes = [
                *_drop_stale_updates(layers, upserts, LOG_ORDER_COLUMNS),
                Write(DEAD_LETTER_MESSAGES, dead_letter_df),
            ]
            site.commit(layers, writes, progress)

    run_stream(
        site, "topics_to_stage", read_message_stream(site, pace), merge_batch, pace
    )
    return (
        site.layers().stage_records().select(*RECORD_KEY, *SUMMARY_COLUMNS, *OFFSET_KEY)
    )


def _drop_stale_updates(
    layers: Layers, writes: Sequence[Write], order_by: Sequence[str]
) -> list[Write]:
    """Drop stage rows from ``writes`` when the stored row for the same key is newer according to ``order_by``."""

    def drop_stale_rows(write: Write) -> Write:
        if write.table not in STAGE_TABLES or not layers.snapshot.has(write.table):
            return write
        stored_df = layers.read(write.table, keys_of=write.rows)
        return Write(
            write.table,
            filter_newer_than_stored(write.rows, stored_df, write.table.key, order_by),
        )

    return run_concurrently(
        layers.snapshot.spark, (partial(drop_stale_rows, write) for write in writes)
    )

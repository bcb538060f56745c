"""Extract: publish core rows above each source's watermark, then advance the watermark.

The watermark is the highest id published so far. It advances only after all messages are stored,
so delivery is at-least-once: a run interrupted between the two steps republishes the same rows,
and the stage tables deduplicate them. Only new ids are captured. Updates to rows at or below
the watermark are never published, nor are late-arriving rows with ids below it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    CREDIT,
    ENTITIES,
    PAYMENTS,
    SOURCE_SCHEMA,
    TRANSACTIONS,
    Entity,
)
from tallyrail.functions.times import resolve_run_time
from tallyrail.operators.records import to_records, union_all
from tallyrail.session import create_small_df
from tallyrail.sources.broker import Broker
from tallyrail.sources.catalog import CORE, CORE_TABLES, WATERMARKS
from tallyrail.sources.database import Database
from tallyrail.sources.layers import Installation
from tallyrail.sources.topics import Publisher, PublishAck
from tallyrail.sources.warehouse import ConcurrentChange, Write

log = logging.getLogger(__name__)

RESULT_SCHEMA = "published bigint, previous_watermark bigint, new_watermark bigint"


class ExtractResult(NamedTuple):
    """An entity's published row count and its watermark before and after the run."""

    entity: str
    published: int
    previous_watermark: int
    new_watermark: int


class MissingMark(LookupError):
    """Raised when a source has no watermark. Using a default could republish or skip its entire history."""

    def __init__(self, entities: Sequence[Entity]):
        super().__init__(
            "; ".join(
                f"Watermark for {entity.topic} was not found" for entity in entities
            )
        )


def extract(
    site: Installation,
    entities: Sequence[Entity] = ENTITIES,
    *,
    now: datetime | None = None,
    created_before: datetime | None = None,
    database: Database | None = None,
    publisher: Publisher | None = None,
) -> list[ExtractResult]:
    """Run one incremental extract for the given entities. Safe to rerun on a schedule.

    Reads the deployment's core tables unless ``database`` is given, and writes to its topic
    directories unless ``publisher`` is given. ``created_before`` is an exclusive bound on ``created_at``.
    """
    now = resolve_run_time(now)
    layers = site.layers()
    watermarks = require_watermarks(layers.marks(), entities)

    def read_new_rows(entity: Entity) -> DataFrame:
        df = (
            database.rows_above(site.spark, entity, watermarks[entity])
            if database
            else layers.core(entity)
        )
        df = df.filter(F.col(entity.id_column) > watermarks[entity])
        return df.filter(F.col("created_at") < created_before) if created_before else df

    records_df = union_all(
        to_records(read_new_rows(entity), entity) for entity in entities
    )
    acks = (publisher or site.topics).publish(records_df, now)
    if acks:
        _advance_watermarks(
            site,
            {e: acks[e.topic].highest_id for e in entities if e.topic in acks},
            now,
        )

    results = []
    for entity in entities:
        published_count, max_id = acks.get(
            entity.topic, PublishAck(0, watermarks[entity])
        )
        results.append(
            ExtractResult(entity.name, published_count, watermarks[entity], max_id)
        )
        log.info("%s", results[-1])
    return results


def require_watermarks(
    watermarks: Mapping[Entity, int], entities: Sequence[Entity]
) -> Mapping[Entity, int]:
    """Return the watermarks, raising :class:`MissingMark` if any entity lacks one."""
    if missing := [entity for entity in entities if entity not in watermarks]:
        raise MissingMark(missing)
    return watermarks


def extract_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish transactions above the watermark, advance it, and return the messages."""
    return _extract_entity(spark, data_dir, work_dir, TRANSACTIONS)


def extract_payments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish payments above the watermark, advance it, and return the messages."""
    return _extract_entity(spark, data_dir, work_dir, PAYMENTS)


def extract_credit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish credit applications above the watermark, advance it, and return the messages."""
    return _extract_entity(spark, data_dir, work_dir, CREDIT)


def extract_run_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Run the extracts ``runs`` times and return each run's row counts and watermarks.

    Sources without a watermark are logged and skipped; the others still run.
    """
    site = Installation.open(spark, data_dir, work_dir, [*CORE_TABLES, WATERMARKS])
    watermarks = site.layers().marks()
    if missing := [entity for entity in ENTITIES if entity not in watermarks]:
        log.error("%s", MissingMark(missing))
    report_rows = []
    for run_no in range(1, runs + 1) if watermarks else ():
        report_rows += [
            {"run_no": run_no, **result._asdict()}
            for result in extract(site, list(watermarks))
        ]
    return create_small_df(
        spark, report_rows, f"entity string, run_no int, {RESULT_SCHEMA}"
    )


def relay_database_to_broker(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: Database | None = None,
    broker: Broker | None = None,
) -> DataFrame:
    """Publish new rows from the operational database to a broker, and report what was acknowledged.

    Falls back to the core tables in ``data_dir`` if ``database`` is omitted, and to the
    topic directories if ``broker`` is omitted.
    """
    site = Installation.open(
        spark,
        data_dir,
        work_dir,
        [WATERMARKS] if database else [*CORE_TABLES, WATERMARKS],
    )
    results = extract(site, database=database, publisher=broker)
    return create_small_df(
        spark,
        (result._asdict() for result in results),
        f"entity string, {RESULT_SCHEMA}",
    )


def publish_keyed_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all core rows to topic logs, keeping each party's events in one partition and in id order.

    Topics that already contain messages are left unchanged.
    """
    site = Installation.resume(spark, data_dir, work_dir, CORE_TABLES)
    if not site.topics.last_publication():
        site.topics.publish(site.layers().core_records(), resolve_run_time(None))
    return site.topics.read().select(
        "kafka_topic", "record_id", "message_key", "partition_id", "kafka_offset"
    )


def _extract_entity(
    spark: SparkSession, data_dir: str, work_dir: str | None, entity: Entity
) -> DataFrame:
    site = Installation.open(spark, data_dir, work_dir, [CORE[entity], WATERMARKS])
    previous_publication = site.topics.last_publication()
    extract(site, [entity])
    return site.topics.read(after=previous_publication).selectExpr(
        f"record_id AS {entity.id_column}",
        "kafka_topic",
        "message_key",
        "event_type",
        "message_value",
    )


def _advance_watermarks(
    site: Installation, max_ids: Mapping[Entity, int], now: datetime
) -> None:
    """Advance the given entities' watermarks, retrying if another source's extract commits first."""
    when_clauses = " ".join(
        f"WHEN '{entity.name}' THEN {max_id}L" for entity, max_id in max_ids.items()
    )
    new_watermark = F.expr(
        f"IF(source_schema = '{SOURCE_SCHEMA}', CASE source_table {when_clauses} END, NULL)"
    )
    updates = {
        "last_processed_id": F.greatest(new_watermark, "last_processed_id"),
        "updated_at": F.when(new_watermark.isNull(), F.col("updated_at")).otherwise(
            F.lit(now)
        ),
    }
    while True:
        with suppress(ConcurrentChange):
            layers = site.layers()
            site.commit(
                layers,
                [
                    Write(
                        WATERMARKS,
                        layers.read(WATERMARKS).withColumns(updates),
                        replace=True,
                    )
                ],
            )
            return

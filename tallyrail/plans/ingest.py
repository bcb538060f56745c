"""Ingest: load topic messages into the raw table, deduplicated by topic, partition and offset.

Messages that the raw table cannot store go to a quarantine table with their offsets.
New rows and consumer progress are committed atomically, so an interrupted run
neither loses nor duplicates messages.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tallyrail.entities import OFFSET_KEY
from tallyrail.functions.times import resolve_run_time
from tallyrail.operators.landing import to_raw_events, filter_new_messages
from tallyrail.operators.pruning import build_offset_range_filter
from tallyrail.operators.records import union_all
from tallyrail.session import cached, run_concurrently
from tallyrail.sources.catalog import ARCHIVE, MESSAGES, QUARANTINE, RAW
from tallyrail.sources.dumps import read_dump
from tallyrail.sources.folders import FileWatermark
from tallyrail.sources.layers import Installation, Layers
from tallyrail.sources.warehouse import Table, Write

log = logging.getLogger(__name__)

UNREADABLE_LINES = Table(
    "unreadable_dump_lines", {"dump_file": "string", "unreadable_line": "string"}
)

# Progress keys: the max raw id and the external files it covers; the publications and files already ingested.
_LAST_RAW_ID = "last_raw_id"
_NUMBERED_FILES = "numbered_raw_files"
_LANDED_PUBLICATION = "landed_publication"
_LANDED_FILES = "landed_message_files"


class IngestResult(NamedTuple):
    """Counts of new messages that a run wrote to the raw and quarantine tables."""

    landed: int
    quarantined: int


def ingest(site: Installation, now: datetime | None = None) -> IngestResult:
    """Ingest messages published since the last run. The first run reads the topics from the beginning."""
    layers = site.layers()
    messages_df, progress = _read_new_messages(layers)
    if all(layers.progress.get(key) == value for key, value in progress.items()):
        return IngestResult(0, 0)
    return land(site, layers, messages_df, resolve_run_time(now), progress)


def get_pending_messages(layers: Layers) -> DataFrame:
    """Return messages, including redeliveries, whose offsets have not been landed or quarantined."""
    unread_df = _read_new_messages(layers)[0]
    return unread_df.join(
        union_all(_get_ingested_positions(layers, unread_df)), OFFSET_KEY, "left_anti"
    )


def replay_dump(
    site: Installation, dump_dir: str, now: datetime | None = None
) -> IngestResult:
    """Ingest messages from a JSON Lines dump. Replaying a file is idempotent."""
    layers = site.layers()
    with cached(read_dump(site.spark, dump_dir)) as lines_df:
        unreadable_df = UNREADABLE_LINES.conform(
            lines_df.filter("unreadable_line IS NOT NULL")
        )
        unreadable_write = Write(
            UNREADABLE_LINES, unreadable_df.subtract(layers.read(UNREADABLE_LINES))
        )
        messages_df = lines_df.filter("unreadable_line IS NULL").select(
            *MESSAGES.columns
        )
        return land(
            site, layers, messages_df, resolve_run_time(now), {}, [unreadable_write]
        )


def get_ingest_outcomes(layers: Layers) -> DataFrame:
    """Return each ingested offset and whether its message was landed or quarantined."""
    landed_df = layers.read(RAW).selectExpr(
        *OFFSET_KEY,
        "true AS landed",
        "event_id",
        "event_type",
        "payload AS message_value",
        "published_at",
    )
    quarantined_df = layers.read(QUARANTINE).selectExpr(
        *OFFSET_KEY, "false AS landed", "message_value", "published_at"
    )
    return union_all([landed_df, quarantined_df])


def land(
    site: Installation,
    layers: Layers,
    messages_df: DataFrame,
    now: datetime,
    progress: Mapping[str, Any],
    extra_writes: Sequence[Write] = (),
) -> IngestResult:
    """Atomically commit the messages not yet ingested and the caller's progress."""
    ingested_offset_dfs, (max_raw_id, file_watermark) = run_concurrently(
        site.spark,
        [
            lambda: _get_ingested_positions(layers, messages_df),
            lambda: _get_max_raw_id(layers),
        ],
    )
    new_df = filter_new_messages(messages_df, *ingested_offset_dfs).selectExpr(
        "*", "octet_length(message_value) AS payload_bytes"
    )
    with cached(new_df):
        *counts, payload_bytes = new_df.selectExpr(
            "count_if(storable)",
            "count_if(NOT storable)",
            "sum(payload_bytes) FILTER (WHERE storable)",
        ).first()
        result = IngestResult(*counts)
        writes = list(extra_writes)
        if result.landed:
            events_df = to_raw_events(
                new_df.filter("storable"), max_raw_id, now, result.landed, payload_bytes
            )
            writes.append(Write(RAW, events_df))
            progress = {
                **progress,
                _LAST_RAW_ID: max_raw_id + result.landed,
                _NUMBERED_FILES: file_watermark,
            }
        if result.quarantined:
            writes.append(Write(QUARANTINE, new_df.filter("NOT storable")))
        site.commit(layers, writes, progress)
    log.info("%s", result)
    return result


def _read_new_messages(layers: Layers) -> tuple[DataFrame, dict[str, Any]]:
    """Return messages from publications and files that :func:`ingest` has not read, and the progress to commit."""
    new_files = layers.snapshot.new_files(MESSAGES, layers.progress.get(_LANDED_FILES))
    last_publication = None
    unread_df = MESSAGES.empty(layers.snapshot.spark)
    if layers.topics:
        last_publication = layers.topics.last_publication()
        unread_df = layers.topics.read(
            layers.progress.get(_LANDED_PUBLICATION, 0), last_publication
        ).select(*MESSAGES.columns)
    unread_df = unread_df if new_files.rows is None else unread_df.union(new_files.rows)
    return unread_df, {
        _LANDED_PUBLICATION: last_publication,
        _LANDED_FILES: new_files.mark,
    }


def _get_ingested_positions(
    layers: Layers, messages_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the landed and the quarantined offsets, pruned to the offset ranges of the messages."""
    tables = (RAW, ARCHIVE, QUARANTINE)
    offset_filter = (
        build_offset_range_filter(messages_df)
        if any(map(layers.snapshot.has, tables))
        else "false"
    )
    raw_df, archived_df, quarantined_df = (
        layers.read(table).filter(offset_filter).select(*OFFSET_KEY) for table in tables
    )
    return raw_df.union(archived_df), quarantined_df


def _get_max_raw_id(layers: Layers) -> tuple[int, FileWatermark | None]:
    """Return the max raw id, including externally added files, and the watermark of the files it covers."""
    new_files = layers.snapshot.new_files(RAW, layers.progress.get(_NUMBERED_FILES))
    stored_max_id = layers.progress.get(_LAST_RAW_ID)
    scan_df = new_files.rows
    if stored_max_id is None or not new_files.intact:
        scan_df = layers.read(RAW).select("id").union(layers.read(ARCHIVE).select("id"))
    scanned_max_id = (
        None if scan_df is None else scan_df.selectExpr("max(id)").first()[0]
    )
    return max(stored_max_id or 0, scanned_max_id or 0), new_files.mark

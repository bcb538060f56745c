"""Convert Kafka messages to raw events, deduplicated by topic, partition and offset."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.entities import LOG_ORDER_COLUMNS, NEW, OFFSET_KEY
from tallyrail.operators.decoding import with_header
from tallyrail.operators.ordered import with_row_index


def filter_new_messages(
    messages: DataFrame, ingested: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return new messages with their parsed headers, deduplicated by offset key.

    Only messages whose offset key is not in ``ingested`` are parsed. A quarantined offset excludes
    a message only if that message is unstorable. The offset keys alone are checked first, so
    payloads are shuffled and sorted only when there may be duplicates to drop.
    """
    new_messages = messages
    if _may_have_redeliveries(messages, ingested):
        new_messages = messages.join(ingested, OFFSET_KEY, "left_anti").dropDuplicates(
            OFFSET_KEY
        )
    quarantined_keys = quarantined.selectExpr(*OFFSET_KEY, "false AS storable")
    return with_header(new_messages).join(
        quarantined_keys, quarantined_keys.columns, "left_anti"
    )


def to_raw_events(
    storable: DataFrame,
    last_id: int,
    now: datetime,
    row_count: int | None = None,
    byte_count: int = 0,
) -> DataFrame:
    """Build raw events with sequential IDs after ``last_id`` in log order, which is also their processing order."""
    indexed = with_row_index(
        storable.drop("message_key"), [], LOG_ORDER_COLUMNS, row_count, byte_count
    )
    return indexed.selectExpr(
        f"{last_id} + 1 + row_index AS id",
        "event_id",
        "event_type",
        "message_value AS payload",
        *LOG_ORDER_COLUMNS,
        f"'{NEW}' AS processing_status",
        "NULL AS processed_at",
        "NULL AS error_message",
    ).withColumn("received_at", F.lit(now))


def _may_have_redeliveries(messages: DataFrame, ingested: DataFrame) -> bool:
    """Check whether a message may share its offset key with another message or an ingested event.

    Hash collisions can cause false positives, but there are no false negatives.
    """
    offset_hash = F.xxhash64(*OFFSET_KEY).alias("place")
    offsets = messages.selectExpr(*OFFSET_KEY, "true AS offered").union(
        ingested.selectExpr(*OFFSET_KEY, "false")
    )
    redelivery_flags = offsets.groupBy(offset_hash).agg(
        F.expr("any(offered) AND count(*) > 1 AS redelivered")
    )
    return not redelivery_flags.filter("redelivered").isEmpty()

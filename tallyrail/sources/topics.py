"""File-backed topics for deployments without a message broker.

Each publication is one directory, partitioned by topic and partition, with files in offset
order. Like a broker, the store commits independently of the warehouse: a publication persists
even if the publishing job fails before saving its watermark.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import ENTITIES, PARTITION_KEY
from tallyrail.functions.times import utc
from tallyrail.operators.envelopes import with_topic_and_key, with_envelope
from tallyrail.operators.ordered import with_row_index
from tallyrail.sources.catalog import MESSAGES
from tallyrail.sources.folders import CommitLog, stream_parquet
from tallyrail.sources.warehouse import ConcurrentChange, Table

PARTITIONS_PER_TOPIC = 12

_TOPICS_TABLE = Table(
    "topics",
    {
        **MESSAGES.columns,
        "record_id": "bigint",
        "event_type": "string",
        "event_timestamp": "timestamp",
        "from_stream": "boolean",
    },
)
_EPOCH = utc("1970-01-01")


class PublishAck(NamedTuple):
    """The message count and highest record id acknowledged for one topic."""

    published: int
    highest_id: int


class Publisher(Protocol):
    """Publishes core records as messages and returns per-topic acks only after all are persisted."""

    def publish(
        self, core_records: DataFrame, now: datetime
    ) -> dict[str, PublishAck]: ...


class FileTopicStore:
    """Stores the three topics under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = CommitLog(spark, root)

    def create(self, existing_df: DataFrame | None = None) -> None:
        """Create empty topics whose offsets and publish times continue after those in ``existing_df``."""
        offsets = {entity.topic: [0] * PARTITIONS_PER_TOPIC for entity in ENTITIES}
        last_micros = 0
        if existing_df is not None:
            is_known = F.col("kafka_topic").isin(*offsets) & F.col(
                "partition_id"
            ).between(0, PARTITIONS_PER_TOPIC - 1)
            max_offsets_df = existing_df.groupBy(
                *(F.when(is_known, F.col(column)) for column in PARTITION_KEY)
            ).agg(F.max("kafka_offset"), F.max(F.unix_micros("published_at")))
            for topic, partition, offset, micros in max_offsets_df.collect():
                last_micros = max(last_micros, micros or 0)
                if topic is not None and offset is not None:
                    offsets[topic][partition] = max(0, offset + 1)
        self._log.commit(
            0, {"next_offsets": offsets, "last_micros": last_micros, "streams": {}}
        )

    def publish(
        self,
        core_records: DataFrame,
        now: datetime,
        batch_ids: Mapping[str, int] | None = None,
    ) -> dict[str, PublishAck]:
        """Append one message per record, partitioned by key and ordered by ``record_id`` within each partition.

        A streaming query passes ``{name: batch_id}`` as ``batch_ids`` to make publishing
        idempotent: a replayed micro-batch is skipped.
        """
        batch_ids = batch_ids or {}
        base = self._log.read(self._log.last())
        if any(
            batch_id <= base["streams"].get(name, -1)
            for name, batch_id in batch_ids.items()
        ):
            return {}
        partition_expr = (
            f"int(pmod(xxhash64(message_key), {PARTITIONS_PER_TOPIC})) AS partition_id"
        )
        keyed_df = with_topic_and_key(core_records).selectExpr(
            "*", partition_expr, f"{bool(batch_ids)} AS from_stream"
        )
        partition_stats = (
            keyed_df.groupBy(*PARTITION_KEY)
            .agg(F.count("*").alias("size"), F.max("record_id"))
            .collect()
        )
        if not partition_stats:
            return {}

        # Keep publish times monotonically increasing so that log order matches offset order.
        micros = max(
            (now - _EPOCH) // timedelta(microseconds=1), base["last_micros"] + 1
        )
        staging_dir = self._write(
            keyed_df,
            base["next_offsets"],
            micros,
            sum(row.size for row in partition_stats),
        )
        acks, next_offsets = {}, {}
        for topic, partition_id, size, highest_id in partition_stats:
            next_offsets.setdefault(topic, list(base["next_offsets"][topic]))[
                partition_id
            ] += size
            previous_ack = acks.get(topic, PublishAck(0, highest_id))
            acks[topic] = PublishAck(
                previous_ack.published + size, max(previous_ack.highest_id, highest_id)
            )
        self._commit(staging_dir, base, next_offsets, micros, batch_ids)
        return acks

    def last_publication(self) -> int:
        """Return the latest publication number (starting at 1), or 0 if nothing has been published."""
        return self._log.last()

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read messages in publications ``(after, through]`` with record id, event type, time and ``from_stream``."""
        through = self.last_publication() if through is None else through
        if through <= after:
            return _TOPICS_TABLE.empty(self._spark)
        paths = map(self._log.folder, range(after + 1, through + 1))
        return (
            self._spark.read.schema(_TOPICS_TABLE.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def stream(self, max_bytes: int) -> DataFrame:
        """Return a streaming DataFrame of all existing and future messages."""
        return stream_parquet(
            self._spark, self._log.root, MESSAGES.schema, max_bytes, recursive=True
        )

    def _write(
        self,
        keyed_df: DataFrame,
        start_offsets: Mapping[str, list[int]],
        micros: int,
        row_count: int,
    ) -> str:
        map_entries = (
            f"'{topic}', array{tuple(offsets)}"
            for topic, offsets in start_offsets.items()
        )
        with_offsets_df = with_row_index(
            keyed_df, PARTITION_KEY, ["record_id"], row_count
        ).selectExpr(
            "*",
            f"map({', '.join(map_entries)})[kafka_topic][partition_id] + row_index AS kafka_offset",
            f"timestamp_micros({micros}) AS published_at",
        )
        partition_columns = {
            "topic": F.col("kafka_topic"),
            "partition": F.col("partition_id"),
        }
        messages_df = _TOPICS_TABLE.conform(with_envelope(with_offsets_df)).withColumns(
            partition_columns
        )
        staging_dir = self._log.hidden_folder()
        # Indexing already sorted the narrow records by offset, so envelopes are written without being buffered.
        messages_df.write.partitionBy(*partition_columns).parquet(staging_dir)
        return staging_dir

    def _commit(
        self,
        path: str,
        base: dict,
        next_offsets: dict,
        micros: int,
        batch_ids: Mapping[str, int],
    ) -> None:
        """Commit the staged directory on top of any concurrent publications to other topics."""
        while True:
            version = self._log.last()
            latest = self._log.read(version)
            if any(
                latest["next_offsets"][topic] != base["next_offsets"][topic]
                for topic in next_offsets
            ):
                raise ConcurrentChange(
                    "Another run published at the same offsets first"
                )
            state = {
                "next_offsets": {**latest["next_offsets"], **next_offsets},
                "last_micros": max(latest["last_micros"], micros),
                "streams": {**latest["streams"], **batch_ids},
            }
            if self._log.commit(version + 1, state, path):
                return

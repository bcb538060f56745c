"""Publish to and consume from a Kafka broker; requires Spark's ``spark-sql-kafka`` package."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import ENTITIES
from tallyrail.operators.envelopes import with_topic_and_key, with_envelope
from tallyrail.operators.ordered import with_row_index
from tallyrail.session import cached
from tallyrail.sources.topics import PublishAck

_KEY_COLUMNS = ["kafka_topic", "message_key"]


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster; ``options`` holds additional Spark Kafka options, such as TLS settings."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_key_and_wave: int = 5_000_000

    def publish(self, core_df: DataFrame, now: datetime) -> dict[str, PublishAck]:
        """Publish one message per record and wait for all replicas to acknowledge; the broker sets the timestamp."""
        with cached(
            with_row_index(with_topic_and_key(core_df), _KEY_COLUMNS, ["record_id"])
        ) as indexed_df:
            topic_stats = (
                indexed_df.groupBy("kafka_topic")
                .agg(F.count("*"), F.max("record_id"), F.max("row_index"))
                .collect()
            )
            for batch_df in self._waves(
                indexed_df,
                max((max_index for *_, max_index in topic_stats), default=-1),
            ):
                self.send(batch_df)
        return {
            topic: PublishAck(message_count, max_id)
            for topic, message_count, max_id, _ in topic_stats
        }

    def send(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(**self.producer_options()).save()

    def stream(self, spark: SparkSession, max_messages: int = 5_000_000) -> DataFrame:
        """Read all three topics as a single stream of messages."""
        reader = spark.readStream.format("kafka").options(
            **self.consumer_options(max_messages)
        )
        return from_kafka_records(reader.load())

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def consumer_options(self, max_messages: int) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(entity.topic for entity in ENTITIES),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(max_messages),
            **self.options,
        }

    def _waves(self, indexed_df: DataFrame, max_index: int) -> Iterator[DataFrame]:
        """Split hot keys into bounded batches, since ordering requires a single task to send each key."""
        batch_size = self.messages_per_key_and_wave
        for start in range(0, max_index + 1, batch_size):
            batch_df = indexed_df.filter(
                F.col("row_index").between(start, start + batch_size - 1)
            )
            yield to_kafka_records(
                with_envelope(
                    batch_df.repartition(*_KEY_COLUMNS).sortWithinPartitions(
                        "record_id"
                    )
                )
            )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink."""
    return messages_df.selectExpr(
        "kafka_topic AS topic", "message_key AS key", "message_value AS value"
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records_df.selectExpr(
        "topic AS kafka_topic",
        "`partition` AS partition_id",
        "`offset` AS kafka_offset",
        "string(key) AS message_key",
        "string(value) AS message_value",
        "`timestamp` AS published_at",
    )

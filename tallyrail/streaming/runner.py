"""Read the layers as streams and run streaming queries with exactly-once semantics.

Each batch id is committed together with the batch's rows. After a restart, Spark replays the
last batch, which is skipped if its id is already committed. No job sets an event-time
watermark, so late events are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyrail.session import default_settings
from tallyrail.sources.catalog import MESSAGES
from tallyrail.sources.folders import Location, stream_parquet
from tallyrail.sources.layers import Installation, Layers
from tallyrail.sources.warehouse import (
    ConcurrentChange,
    Table,
    Write,
    get_added_rows_path,
)

BATCH_BYTES_PER_CORE = 256 << 20
STATE_PARTITIONS = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Use RocksDB to keep state on disk, since it grows unbounded without a watermark.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    _SHUFFLE_PARTITIONS_KEY: str(STATE_PARTITIONS),
}

BatchHandler = Callable[[DataFrame, Layers, Mapping[str, int]], object]


@dataclass(frozen=True)
class Pace:
    """Trigger and sizing options for a streaming query.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query runs until
    stopped; otherwise it processes the available data and exits. ``max_bytes`` limits the input
    size of a micro-batch. ``state_partitions`` cannot change after the query's first run; it
    defaults to the session's shuffle partition count if set, otherwise ``STATE_PARTITIONS``.
    """

    every: str | None = None
    max_bytes: int | None = None
    state_partitions: int | None = None

    def batch_bytes(self, spark: SparkSession) -> int:
        return (
            self.max_bytes
            or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )


CATCH_UP = Pace()


def read_table_stream(deployment: Installation, table: Table, pace: Pace) -> DataFrame:
    """Read each row of a streamed table once, from both its external files and the rows added by commits."""
    added_rows_path = get_added_rows_path(deployment.root, table)
    committed_df = stream_parquet(
        deployment.spark,
        added_rows_path,
        table.schema,
        pace.batch_bytes(deployment.spark),
        recursive=True,
    )
    return _union_external_files(committed_df, deployment, table, pace)


def read_message_stream(deployment: Installation, pace: Pace) -> DataFrame:
    """Read all topics as a single stream, starting from the earliest message."""
    return _union_external_files(
        deployment.topics.stream(pace.batch_bytes(deployment.spark)),
        deployment,
        MESSAGES,
        pace,
    )


def run_stream(
    deployment: Installation,
    name: str,
    rows: DataFrame,
    handler: BatchHandler,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each new micro-batch, the current layers and the progress to commit with it.

    If a concurrent job modifies the same tables first, the batch is retried on the latest snapshot.
    """

    def process_batch(batch_df: DataFrame, progress: Mapping[str, int]) -> None:
        layers = deployment.layers()
        while all(
            batch_id > layers.progress.get(progress_key, -1)
            for progress_key, batch_id in progress.items()
        ):
            with suppress(ConcurrentChange):
                handler(batch_df, layers, progress)
                return
            layers = deployment.layers()
        # Stateful operators commit their state only if the batch is fully consumed.
        batch_df.write.format("noop").mode("append").save()

    run_batches(deployment, name, rows, process_batch, pace, output_mode)


def run_batches(
    deployment: Installation,
    name: str,
    rows: DataFrame,
    on_batch: Callable[[DataFrame, Mapping[str, int]], None],
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Run a stream from its checkpoint; ``on_batch`` must use the progress entry to detect replayed batches."""
    checkpoint_path = f"{deployment.root}/streams/{name}"

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 for a new checkpoint, so include its id to avoid mistaking them for replays.
        checkpoint_id = Location(
            deployment.spark, f"{checkpoint_path}/metadata"
        ).read_json()["id"]
        on_batch(batch_df, {f"stream:{name}:{checkpoint_id}": batch_id})

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(dispatch_batch)
    )
    with _state_settings(deployment.spark, pace):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    deployment: Installation, table: Table, aggregate_df: DataFrame, pace: Pace
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a keyed table, and return the table."""

    def upsert_batch(
        updates_df: DataFrame, layers: Layers, progress: Mapping[str, int]
    ) -> None:
        deployment.commit(layers, [Write(table, updates_df)], progress)

    run_stream(deployment, table.name, aggregate_df, upsert_batch, pace, "update")
    return deployment.read(table)


@contextmanager
def _state_settings(spark: SparkSession, pace: Pace) -> Iterator[None]:
    """Temporarily apply the state store settings that a streaming query captures at startup."""
    with default_settings(spark, _STATE_SETTINGS):
        previous_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, pace.state_partitions or previous_partitions
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_partitions)


def _union_external_files(
    rows: DataFrame, deployment: Installation, table: Table, pace: Pace
) -> DataFrame:
    path = deployment.warehouse.snapshot(0).adopted.get(table.name)
    if path is None:
        return rows
    return stream_parquet(
        deployment.spark, path, table.schema, pace.batch_bytes(deployment.spark)
    ).unionByName(rows)

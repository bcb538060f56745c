"""Spark session configuration and helpers for intermediate results."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Required for correctness: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# These only affect performance, so user-provided values take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# These apply only to sessions that the library starts itself.
STARTUP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_REPARTITION_THRESHOLD_BYTES_PER_CORE = 4 << 20
_REPARTITION_BYTES_PER_TASK = 64 << 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyrail").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session and set it as the current thread's active session.

    Some expressions read their settings from the active session, which is unset in a new thread.
    """
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for any settings that the user has not set."""
    unset_names = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyrail-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyrail-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage, protects against executor loss, and gives the optimizer
    accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_if_small(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Larger inputs are returned unchanged, so this never shuffles more than 4 MB per core.
    A streaming DataFrame has no size estimate, so the size of ``sized_like`` is used instead.
    """
    reference_df = rows if sized_like is None else sized_like
    if reference_df.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    leaves = reference_df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    num_partitions = min(num_cores, size_bytes // _REPARTITION_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1
        and size_bytes < num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
        else rows
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently; a failure is raised only after all have finished."""

    def run_in_session(action: Callable[[], T]) -> T:
        configure(spark)
        return action()

    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run report, without starting Python workers."""
    rows_json = json.dumps(list(rows), default=str)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )

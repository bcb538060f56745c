"""Skew-tolerant joins and helpers for comparing a batch with a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_VALUES = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small, to avoid shuffling the other join side.

    Spark estimates a filtered table's size from its files, and has already shuffled both
    sides by the time runtime statistics are available.
    """
    return F.broadcast(rows) if _is_broadcastable(rows) else rows


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing hot keys to be split across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle. The aggregate is
    already partitioned by the join keys, so the rebalance hint is needed to force that shuffle.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the batch.

    Spark broadcasts the keys if they are small enough, which avoids shuffling the table.
    """
    return join_aggregate(stored, batch.select(*keys).distinct(), keys, "left_semi")


def adaptive_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join wide rows, shuffling them only if neither ``keys`` nor the unmatched rows' keys can be broadcast."""
    if _is_broadcastable(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    non_null_rows = rows.dropna(subset=keys.columns)
    unmatched_keys = non_null_rows.select(keys.columns).join(
        keys, keys.columns, "left_anti"
    )
    if _is_broadcastable(unmatched_keys):
        return non_null_rows.join(
            F.broadcast(unmatched_keys), keys.columns, "left_anti"
        )
    return rows.join(keys, keys.columns, "left_semi")


def filter_newer_than_stored(
    candidates: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return candidates that are new or later by ``order`` than their stored row, adding that row as ``replaced``."""
    existing = stored.select(*keys, F.struct(*stored.columns).alias("replaced"))
    is_newer = F.struct(*order) > F.struct(*(f"replaced.{column}" for column in order))
    return candidates.join(existing, list(keys), "left").filter(
        F.col("replaced").isNull() | is_newer
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    return rows.count() * len(rows.columns) <= MAX_BROADCAST_VALUES

"""Sort documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

No sampling is used. Each pass counts the exact bytes and rows below a set of *probes*, which
are prefixes of the sort key. A *splitter* is resolved once a probe is within tolerance of its
target byte offset; otherwise the key range containing the target is refined in the next
pass. Only the histograms are collected, and the documents are shuffled once, at the end.

Each shard is split into partitions in the same way, so that no task sorts a whole shard. The
row count below each splitter is known, so slots are assigned without another pass. Only
DataFrame functions are used.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrail.llm.columns import make_temp_column_name, encode_utf8
from tallyrail.scratch import ScratchSpace

ROW_OVERHEAD_BYTES = 16
TOLERANCE = 0.002

_DIGITS_PER_PASS = 2
_KEY_UPPER_BOUND = "G"


class SplitterCandidate(NamedTuple):
    """A candidate splitter key, with the cumulative byte and row counts below it."""

    key: str
    bytes_below: int
    rows_below: int


class _KeyRange(NamedTuple):
    """The keys between adjacent probes. ``prefix`` is their common prefix, or None if all keys are equal."""

    lower: SplitterCandidate
    upper: SplitterCandidate
    prefix: str | None


def row_size() -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus a fixed per-row overhead."""
    return F.octet_length(encode_utf8()).cast("bigint") + ROW_OVERHEAD_BYTES


def sort_key(group: str = "text") -> Column:
    """Build a hex sort key that orders groups pseudo-randomly and keeps each group's rows adjacent."""
    return F.concat(
        *(_to_padded_hex(F.xxhash64(column)) for column in (group, "doc_id"))
    )


def shard_documents(
    documents: DataFrame, shards: int, tolerance: float = TOLERANCE, group: str = "text"
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and contiguous zero-based ``slot`` within the shard.

    Every shard boundary is within ``tolerance`` times the mean shard size of its target offset,
    or at the nearest edge of the row spanning that offset. Rows with the same ``group`` value
    are adjacent and are split across shards only when the tolerance requires it; pass
    ``doc_id`` to scatter duplicates instead. If rows that also share a ``doc_id``, null
    or not, prevent a boundary from being placed, the documents are first materialized with a
    unique tiebreaker. With few or very large rows, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = documents.sparkSession
    partitions_per_shard = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / shards
    )
    tolerances = [
        (
            tolerance / shards
            if i % partitions_per_shard == 0
            else 0.1 / (shards * partitions_per_shard)
        )
        for i in range(1, shards * partitions_per_shard)
    ]
    key_col = make_temp_column_name()
    partition_col = make_temp_column_name()
    keyed_df = documents.withColumn(key_col, sort_key(group))
    histogram_cols = [F.col(key_col).alias("key"), row_size().alias("size")]
    with ScratchSpace(spark) as scratch:
        splitters, has_ties = find_splitters(
            scratch.store(keyed_df.select(histogram_cols)), tolerances
        )
        if has_ties:
            # Materialize the tiebreaker so that it is stable across passes and after executor loss.
            keyed_df = scratch.store_result(
                keyed_df.withColumn(
                    key_col,
                    F.concat(key_col, _to_padded_hex(F.monotonically_increasing_id())),
                )
            )
            splitters, _ = find_splitters(
                scratch.store(keyed_df.select(histogram_cols)), tolerances
            )

    shard_starts = [
        SplitterCandidate("", 0, 0),
        *sorted(splitters[partitions_per_shard - 1 :: partitions_per_shard]),
    ]
    partition_starts = sorted({shard_starts[0], *splitters})
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in partition_starts]
    slot_offsets = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(partition_starts, shard_ids)
    ]

    assigned_df = keyed_df.withColumn(
        partition_col,
        _bisect_right([start.key for start in partition_starts[1:]], F.col(key_col)),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    output_cols = {
        "size": row_size(),
        "shard": _array_literal(shard_ids, "int")[F.col(partition_col)],
        "slot": _array_literal(slot_offsets, "bigint")[F.col(partition_col)]
        + row_index,
    }
    return (
        assigned_df.repartitionById(len(partition_starts), partition_col)
        .withColumns(output_cols)
        .drop(key_col, partition_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`shard_documents` as Parquet partitioned by shard, each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    keys: DataFrame, tolerances: Sequence[float]
) -> tuple[list[SplitterCandidate], bool]:
    """Find splitters that divide rows with ``key`` and ``size`` columns into ranges of equal byte size.

    Returns one splitter per entry of ``tolerances``, its allowed error as a fraction of total bytes,
    and a flag indicating whether duplicate keys forced any splitter outside its tolerance.
    """
    total_bytes, total_rows = keys.agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.count("*")
    ).first()
    full_range = _KeyRange(
        SplitterCandidate("", 0, 0),
        SplitterCandidate(_KEY_UPPER_BOUND, total_bytes, total_rows),
        "",
    )
    targets = [
        Fraction(total_bytes * (index + 1), len(tolerances) + 1)
        for index in range(len(tolerances))
    ]
    pending, resolved, has_ties = (
        dict.fromkeys(range(len(tolerances)), full_range),
        {},
        False,
    )
    while True:
        for index, (lower, upper, prefix) in list(pending.items()):
            nearest = min(
                lower, upper, key=lambda probe: abs(probe.bytes_below - targets[index])
            )
            within_tolerance = (
                abs(nearest.bytes_below - targets[index])
                <= tolerances[index] * total_bytes
            )
            if within_tolerance or prefix is None:
                has_ties |= (
                    not within_tolerance and upper.rows_below - lower.rows_below > 1
                )
                resolved[index] = nearest
                del pending[index]
        if not pending:
            return [resolved[index] for index in range(len(tolerances))], has_ties
        subranges = _refine(keys, set(pending.values()))
        start_offsets = [interval.lower.bytes_below for interval in subranges]
        pending = {
            index: subranges[bisect_right(start_offsets, targets[index]) - 1]
            for index in pending
        }


def _refine(keys: DataFrame, intervals: Iterable[_KeyRange]) -> list[_KeyRange]:
    """Split the intervals on the next digits of their keys in one pass, and return the sorted subranges."""
    intervals_by_prefix = {interval.prefix: interval for interval in intervals}
    prefix_matches = (
        F.when(
            F.substring("key", 1, length).isin(list(prefixes)),
            F.substring("key", 1, length),
        )
        for length, prefixes in groupby(sorted(intervals_by_prefix, key=len), len)
    )
    matched_df = keys.withColumn("prefix", F.coalesce(*prefix_matches)).filter(
        "prefix IS NOT NULL"
    )
    histogram = matched_df.groupBy(
        "prefix", F.expr(f"left(key, length(prefix) + {_DIGITS_PER_PASS}) AS probe")
    ).agg(F.sum("size"), F.count("*"), F.min("key"), F.max("key"))
    subranges = []
    for prefix, buckets in groupby(
        sorted(histogram.collect()), lambda bucket: bucket[0]
    ):
        buckets, (lower, upper, _) = list(buckets), intervals_by_prefix[prefix]
        for (_, _, byte_count, row_count, min_key, max_key), end_key in zip(
            buckets, [*(bucket[1] for bucket in buckets[1:]), upper.key]
        ):
            bucket_end = SplitterCandidate(
                end_key, lower.bytes_below + byte_count, lower.rows_below + row_count
            )
            # Skip the common key prefix, so that a large group costs one pass instead of eight.
            subranges.append(
                _KeyRange(
                    lower,
                    bucket_end,
                    None if min_key == max_key else commonprefix([min_key, max_key]),
                )
            )
            lower = bucket_end
    return subranges


def _to_padded_hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def _array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array from a single literal to keep the query plan small."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _bisect_right(bounds: Sequence[str], key: Column) -> Column:
    """Count the ascending bounds that are less than or equal to the key, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = _array_literal(bounds, "string")
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)

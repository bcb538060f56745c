"""Skew-tolerant window functions that stay parallel when one group holds much of the data.

A standard window sends each group to a single task. Here, rows are range-partitioned by their
group keys and order columns into *slices* of roughly equal size, and the window runs within
each slice. Only groups that span a slice boundary are split. Contributions from their other
slices are computed from at most two partial aggregates per slice, so the results are exact.

Boundaries are sampled once and embedded in the plan as literals, so a retried task assigns
every row to the same slice. The input is scanned several times and shuffled once, so cache
or materialize it if it is expensive to compute. The order columns must uniquely identify
each row within a group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAX_SLICES = 16_384
MIN_SLICE_ROWS = 1000
TARGET_SLICE_ROWS = 1_000_000
TARGET_SLICE_BYTES = 128 << 20
MAX_SAMPLED_ROWS = 64 * MAX_SLICES


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression ``value`` over a group's rows strictly before or after the current row.

    ``function`` is ``sum`` (0 for an empty frame), ``min`` or ``max``. For a struct that
    starts with the order columns, ``max`` over the preceding rows is equivalent to ``lag``,
    and ``min`` over the following rows is equivalent to ``lead``.
    """

    function: str
    value: str
    after: bool = False

    def over(self, value: str, keys: Sequence[str], order: Sequence[str]) -> str:
        direction = "DESC" if self.after else "ASC"
        return f"{self.function}({value}) {_build_window_clause(keys, [f'{c} {direction}' for c in order], 'UNBOUNDED')}"

    def combined(self, local_expr: str, carry_expr: str) -> str:
        if self.function == "sum":
            return f"coalesce({local_expr}, 0) + coalesce({carry_expr}, 0)"
        return f"{'greatest' if self.function == 'max' else 'least'}({local_expr}, {carry_expr})"


COUNT_PRECEDING = RunningAggregate("sum", "1")
COUNT_FOLLOWING = RunningAggregate("sum", "1", after=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    row_count: int | None = None,
    byte_count: int = 0,
) -> DataFrame:
    """Add running aggregate columns. Pass ``row_count``, if known, to avoid an extra scan.

    For wide rows, pass the total ``byte_count`` to also limit slice size in bytes.
    Each output partition is sorted by ``keys`` and then by ``order``.
    """
    sliced, slice_count = _slice(rows, keys, order, row_count, byte_count=byte_count)
    local_exprs = (
        f"{agg.over(agg.value, [*keys, '_slice'], order)} AS {name}"
        for name, agg in columns.items()
    )
    # This matches the window's sort order, so it adds no extra sort to the plan.
    result = (
        _repartition_by_slice(sliced, slice_count)
        .selectExpr("*", *local_exprs)
        .sortWithinPartitions(*keys, "_slice", *order)
    )
    if slice_count == 1:
        return result.selectExpr(
            *rows.columns,
            *(f"{agg.combined(n, 'NULL')} AS {n}" for n, agg in columns.items()),
        )

    # At most two rows per slice, so this is small enough to broadcast.
    carryover = (
        sliced.filter("_piece IS NOT NULL")
        .groupBy("_piece", "_group")
        .agg(
            *(
                F.expr(f"{agg.function}({agg.value}) AS {n}")
                for n, agg in columns.items()
            )
        )
        .selectExpr(
            "_piece",
            *(
                f"{agg.over(n, ['_group'], ['_piece'])} AS _{n}"
                for n, agg in columns.items()
            ),
        )
    )
    return result.join(F.broadcast(carryover), "_piece", "left").selectExpr(
        *rows.columns,
        *(f"{agg.combined(n, f'_{n}')} AS {n}" for n, agg in columns.items()),
    )


def with_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    byte_count: int = 0,
) -> DataFrame:
    """Add ``row_index``, a zero-based row number within each group."""
    return with_running_aggregates(
        rows, keys, order, {"row_index": COUNT_PRECEDING}, row_count, byte_count
    )


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_size: int,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Add SQL aggregates over up to ``window_size`` preceding rows in the group, excluding the current row.

    Each slice gets a copy of the previous slice's trailing rows. Looking back one slice is
    enough because that slice has at least ``window_size`` rows.
    """
    sliced, slice_count = _slice(rows, keys, order, None, window_size)
    descending_order = ", ".join(f"{column} DESC" for column in order)
    overlap_rows = (
        sliced.filter("_continued_later")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY _slice ORDER BY {descending_order}) AS _age",
        )
        .filter(f"_age <= {window_size:d}")
        .selectExpr(*rows.columns, "_slice + 1", "false")
    )
    window_clause = _build_window_clause([*keys, "_slice"], order, str(window_size))
    return (
        sliced.selectExpr(*rows.columns, "_slice", "true AS _is_own")
        .union(overlap_rows)
        .transform(_repartition_by_slice, slice_count)
        .selectExpr(
            "*",
            *(
                f"{aggregate} {window_clause} AS {name}"
                for name, aggregate in aggregates.items()
            ),
        )
        .filter("_is_own")
        .drop("_slice", "_is_own")
    )


def _repartition_by_slice(sliced: DataFrame, slice_count: int) -> DataFrame:
    """Give each slice its own partition; hash partitioning would give some tasks several slices and others none."""
    return sliced.repartitionById(slice_count, "_slice") if slice_count > 1 else sliced


def _build_window_clause(
    keys: Sequence[str], order: Sequence[str], preceding: str
) -> str:
    frame = f"ROWS BETWEEN {preceding} PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def _sort_key_expr(rows: DataFrame, columns: Sequence[str]) -> str:
    """Build a struct that sorts like ``columns`` and round-trips through JSON, even if ``columns`` is empty."""
    numeric_converters = {"timestamp": "unix_micros", "date": "unix_date"}
    dtypes = dict(rows.dtypes)
    fields = [
        f"{numeric_converters.get(dtypes[column], '')}({column}) AS {column}"
        for column in columns
    ]
    return f"struct({', '.join(fields) or 'int(NULL) AS nothing'})"


def _slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None,
    min_rows: int = 1,
    byte_count: int = 0,
) -> tuple[DataFrame, int]:
    """Assign each row a ``_slice`` ID and return the rows with the slice count.

    ``_continued_later`` flags the group containing a slice's upper boundary. ``_piece`` is an
    ordered ID for the segments of groups split by a boundary, and is null for other groups.
    """
    keyed_rows = rows.selectExpr(
        "*",
        f"{_sort_key_expr(rows, keys)} AS _group",
        f"{_sort_key_expr(rows, [*keys, *order])} AS _place",
        "0 AS _below",
    )
    bounds = _cuts(
        keyed_rows,
        rows.count() if row_count is None else row_count,
        byte_count,
        min_rows,
    )
    schema = keyed_rows.schema

    def to_array_literal(json_values: Sequence[str], type_column: str) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(json_values)}]"), ArrayType(schema[type_column].dataType)
        )

    # Binary search for the number of boundaries below the row, unrolled to allow code generation.
    # Each step resolves one bit and embeds only the boundaries it can probe, which keeps tasks small.
    for bit in reversed(range(len(bounds).bit_length())):
        keyed_rows = keyed_rows.withColumn(
            "_cuts", to_array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], "_place")
        ).selectExpr(
            "* EXCEPT (_below, _cuts)",
            "2 * _below + IF(get(_cuts, _below) < _place, 1, 0) AS _below",
        )
    spans_lower = "get(_cut_groups, _slice - 1) = _group"
    spans_upper = "get(_cut_groups, _slice) = _group"
    # explode() is an optimizer barrier that stops Spark from inlining the search into downstream filters.
    sliced = keyed_rows.withColumns(
        {
            "_slice": F.expr("explode(array(_below))"),
            "_cut_groups": to_array_literal(bounds, "_group"),
        }
    )
    segment_expr = f"CASE WHEN {spans_upper} THEN 2 * _slice + 1 WHEN {spans_lower} THEN 2 * _slice END"
    slice_columns = [
        "_slice",
        "_group",
        f"{spans_upper} AS _continued_later",
        f"{segment_expr} AS _piece",
    ]
    return sliced.selectExpr(*rows.columns, *slice_columns), len(bounds) + 1


def _cuts(
    keyed_rows: DataFrame, row_count: int, byte_count: int, min_rows: int
) -> list[str]:
    """Return slice boundaries as JSON: evenly spaced sort keys from a sorted sample of bounded size.

    The sample is a subset of the input, so a stride of ``min_rows`` guarantees at least that
    many rows in every slice but the last.
    """
    parallelism = keyed_rows.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(
        max(row_count / TARGET_SLICE_ROWS, byte_count / TARGET_SLICE_BYTES)
        / parallelism
    )
    slice_count = min(task_waves * parallelism, row_count // MIN_SLICE_ROWS, MAX_SLICES)
    if slice_count < 2:
        return []
    sample = keyed_rows.select("_place").sample(
        min(slice_count * MIN_SLICE_ROWS, MAX_SAMPLED_ROWS) / row_count, seed=0
    )
    stride = f"greatest(size(places) DIV {slice_count} + 1, {min_rows})"
    bounds_expr = f"transform(filter(places, (place, i) -> pmod(i + 1, {stride}) = 0), place -> to_json(place))"
    return (
        sample.selectExpr("sort_array(collect_list(_place)) AS places")
        .selectExpr(bounds_expr)
        .first()[0]
    )

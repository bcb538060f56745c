"""Tests comparing sliced window operators with Python loops on skewed data, where one key has half the rows."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyrail.operators.ordered import (
    COUNT_FOLLOWING,
    COUNT_PRECEDING,
    RunningAggregate,
    with_rolling_aggregates,
    with_row_index,
    with_running_aggregates,
)
from tests.building import create_df, minutes_after_noon
from tests.comparing import collect_rows

COLUMN_TYPES = {"name": "string", "at": "timestamp", "id": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(2)
    names = [None, "", '"quoted" \\', "é😀", *map(str, range(40))]
    return [
        {
            "name": "hot" if rng.random() < 0.5 else rng.choice(names),
            "at": minutes_after_noon(rng.choice([0, 0, rng.random()])),
            "id": rng.randrange(-(2**63), 2**63),
            "value": rng.choice([None, rng.randrange(-100, 100)]),
        }
        for _ in range(9000)
    ]


def groups(rows: list[dict]) -> list[list[dict]]:
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row["name"]), row["at"], row["id"])
    )
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["name"])
    ]


@pytest.mark.parametrize("count", [0, 300, 9000])
def test_running_aggregates(spark, rows, count):
    aggregates = {
        "earlier": COUNT_PRECEDING,
        "later": COUNT_FOLLOWING,
        "opening": RunningAggregate("sum", "value"),
        "peak": RunningAggregate("max", "value"),
        "next": RunningAggregate("min", "struct(at, id)", after=True),
    }
    result = collect_rows(
        with_running_aggregates(
            create_df(spark, rows[:count], **COLUMN_TYPES),
            ["name"],
            ["at", "id"],
            aggregates,
        )
    )
    assert len(result) == count
    for group in groups(result):
        running_sum, running_max = 0, None
        for index, (row, next_row) in enumerate(zip(group, [*group[1:], None])):
            assert (row["earlier"], row["later"]) == (index, len(group) - index - 1)
            assert (row["opening"], row["peak"]) == (running_sum, running_max)
            assert row["next"] == (
                next_row and {"at": next_row["at"], "id": next_row["id"]}
            )
            if row["value"] is not None:
                running_sum = running_sum + row["value"]
                running_max = (
                    row["value"]
                    if running_max is None
                    else max(running_max, row["value"])
                )


@pytest.mark.parametrize("depth", [1, 50, 700])
def test_rolling_aggregates_span_slice_boundaries(spark, rows, depth):
    aggregates = {"seen": "count(*)", "total": "sum(coalesce(value, 0))"}
    result = collect_rows(
        with_rolling_aggregates(
            create_df(spark, rows, **COLUMN_TYPES),
            ["name"],
            ["at", "id"],
            depth,
            aggregates,
        )
    )
    assert len(result) == len(rows)
    for group in groups(result):
        for index, row in enumerate(group):
            window_values = [
                preceding_row["value"] or 0
                for preceding_row in group[max(0, index - depth) : index]
            ]
            assert (row["seen"], row["total"] or 0) == (
                len(window_values),
                sum(window_values),
            )


def test_single_group_is_distributed_across_partitions(spark):
    indexed_df = with_row_index(
        spark.range(600_000).selectExpr("id", "sha2(string(id), 256) AS text"),
        [],
        ["id"],
    )
    partition_stats_df = indexed_df.groupBy(F.spark_partition_id()).agg(
        F.count("text"), F.max("text"), F.expr("every(id = row_index)")
    )
    partition_sizes, index_checks = zip(
        *((size, is_correct) for _, size, _, is_correct in partition_stats_df.collect())
    )
    assert all(index_checks)
    assert max(partition_sizes) < sum(partition_sizes) / 3

"""Tests for commit atomicity, isolation and conflict detection."""

from __future__ import annotations

from functools import partial

import pytest

from tallyrail.session import run_concurrently
from tallyrail.sources import warehouse as storage
from tallyrail.sources.folders import CommitLog, check_file_watermark
from tallyrail.sources.warehouse import ConcurrentChange, Table, Warehouse, Write
from tests.building import create_df

LOG_TABLE = Table("log", {"id": "bigint", "name": "string"}, folders=["name"])
KEYED_TABLE = Table("current", LOG_TABLE.columns, key=["id"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    empty_warehouse = Warehouse(spark, str(tmp_path / "with space"))
    empty_warehouse.create({})
    return empty_warehouse


def write(spark, table: Table, replace: bool = False, **ids: int) -> Write:
    return Write(
        table,
        create_df(
            spark, [{"id": i, "name": name} for name, i in ids.items()], **table.columns
        ),
        replace,
    )


def names(warehouse: Warehouse, table: Table, version: int | None = None) -> list[str]:
    return sorted(row.name for row in warehouse.snapshot(version).read(table).collect())


def test_append_upsert_and_replace(spark, warehouse):
    assert names(warehouse, LOG_TABLE) == []
    for ids in ({"a": 1, "b": 2}, {"c": 2, "d": 3}, {}, {"e": 3}):
        warehouse.commit(
            warehouse.snapshot(),
            [write(spark, LOG_TABLE, **ids), write(spark, KEYED_TABLE, **ids)],
        )
    assert (names(warehouse, LOG_TABLE), names(warehouse, KEYED_TABLE)) == (
        list("abcde"),
        list("ace"),
    )
    warehouse.commit(
        warehouse.snapshot(), [write(spark, KEYED_TABLE, replace=True, z=9)]
    )
    assert (
        names(warehouse, KEYED_TABLE),
        names(warehouse, KEYED_TABLE, version=2),
    ) == (["z"], list("acd"))


def test_failed_write_aborts_entire_commit(spark, warehouse):
    failing_write = Write(
        LOG_TABLE,
        spark.range(1).selectExpr("id", "string(raise_error('disk is full')) AS name"),
    )
    with pytest.raises(Exception, match="disk is full"):
        warehouse.commit(
            warehouse.snapshot(),
            [write(spark, KEYED_TABLE, a=1), failing_write],
            {"done": 1},
        )
    assert (names(warehouse, KEYED_TABLE), warehouse.snapshot().progress) == ([], {})


def test_commits_conflict_only_on_same_table_or_progress_key(spark, warehouse):
    base_snapshot = warehouse.snapshot()
    warehouse.commit(base_snapshot, [write(spark, KEYED_TABLE, a=1)], {"first": 1})
    warehouse.commit(base_snapshot, [write(spark, LOG_TABLE, b=1)], {"second": 2})
    with pytest.raises(ConcurrentChange, match="current"):
        warehouse.commit(base_snapshot, [write(spark, KEYED_TABLE, c=1)])
    with pytest.raises(ConcurrentChange, match="first"):
        warehouse.commit(base_snapshot, progress={"first": 3})
    assert (names(warehouse, KEYED_TABLE), warehouse.snapshot().progress) == (
        ["a"],
        {"first": 1, "second": 2},
    )


@pytest.mark.parametrize("merge_first", [True, False])
def test_compaction_does_not_conflict_with_concurrent_write(
    spark, warehouse, merge_first
):
    for ids in ({"a": 1}, {"b": 1, "c": 2}, {"d": 2, "e": 3}):
        warehouse.commit(warehouse.snapshot(), [write(spark, KEYED_TABLE, **ids)])
    base_snapshot = warehouse.snapshot()
    changes = [base_snapshot.merged(KEYED_TABLE), write(spark, KEYED_TABLE, f=3)]
    for change in changes if merge_first else reversed(changes):
        warehouse.commit(base_snapshot, [change])
    assert (
        names(warehouse, KEYED_TABLE),
        len(warehouse.snapshot().later_parts(KEYED_TABLE)),
    ) == (list("bdf"), 2)
    with pytest.raises(ConcurrentChange):
        warehouse.commit(base_snapshot, [base_snapshot.merged(KEYED_TABLE)])


def test_auto_compaction_limits_part_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MERGED_AT_ONCE", 3)
    tables = [KEYED_TABLE, Table("feed", LOG_TABLE.columns, streamed=True)]
    max_part_count = 0
    for i in range(11):
        row = {f"n{i:02}": i % 4}
        warehouse.commit(
            warehouse.snapshot(), [write(spark, table, **row) for table in tables]
        )
        max_part_count = max(
            max_part_count, *map(len, warehouse.snapshot().parts.values())
        )
    assert (
        max_part_count,
        [len(parts) for parts in warehouse.snapshot().parts.values()],
    ) == (5, [3, 3])
    assert (names(warehouse, KEYED_TABLE), len(names(warehouse, tables[1]))) == (
        ["n07", "n08", "n09", "n10"],
        11,
    )


def test_concurrent_writes_to_different_streamed_tables_all_commit(spark, warehouse):
    tables = [Table(f"feed{i}", LOG_TABLE.columns, streamed=True) for i in range(6)]
    base_snapshot = warehouse.snapshot()
    writes_per_table = ([write(spark, table, a=1)] for table in tables)
    run_concurrently(
        spark,
        (
            partial(Warehouse(spark, warehouse.root).commit, base_snapshot, writes)
            for writes in writes_per_table
        ),
    )
    assert [names(warehouse, table) for table in tables] == [["a"]] * 6


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    logs = [CommitLog(spark, str(tmp_path)) for _ in range(8)]
    for version in range(20):
        commit_results = run_concurrently(
            spark,
            (partial(log.commit, version, {"by": i}) for i, log in enumerate(logs)),
        )
        assert commit_results.count(True) == 1
        assert logs[0].read(version)["by"] == commit_results.index(True)
        assert CommitLog(spark, str(tmp_path)).last() == version


def test_single_file_table_watermark_is_valid_until_file_changes(spark, tmp_path):
    file = tmp_path / "table.parquet"
    file.write_text("first")
    watermark, is_valid = check_file_watermark(spark, str(file), None)
    assert not is_valid and check_file_watermark(spark, str(file), watermark) == (
        watermark,
        True,
    )
    file.write_text("second")
    assert not check_file_watermark(spark, str(file), watermark)[1]


def test_snapshot_of_uninitialized_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing is installed"):
        Warehouse(spark, str(tmp_path)).snapshot()

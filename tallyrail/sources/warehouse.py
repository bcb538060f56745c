"""Parquet tables with atomic multi-table commits.

Plain Parquet supports neither updates nor transactions, so a job writes each table's new rows
to a new directory (a *part*), then commits a small manifest listing every table's parts and
the jobs' progress. A job that fails before committing has no visible effect. Files are never
rewritten or deleted, so a run writes only the rows it changes.

Whenever a table's last ``MERGED_AT_ONCE`` parts have been compacted the same number of times,
they are compacted into one. Both the part count and the write amplification therefore grow
only logarithmically with the number of runs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.operators.pruning import build_range_filter
from tallyrail.operators.records import last_per_key, union_all
from tallyrail.session import run_concurrently
from tallyrail.sources.folders import (
    CommitLog,
    FileWatermark,
    Location,
    check_file_watermark,
    newer_than,
)

MERGED_AT_ONCE = 8


class ConcurrentChange(RuntimeError):
    """A concurrent run modified the same data first. Nothing was committed; retry the run."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Writes to a table with a ``key`` are upserts. ``folders`` lists the partition columns.
    Compacted parts are sorted by ``order``, falling back to the key. Rows appended to a
    ``streamed`` table are written inside their commit's directory, so a stream over those
    directories sees only committed rows.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    folders: Sequence[str] = ()
    order: Sequence[str] = ()
    streamed: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their declared types."""
        return rows.selectExpr(
            *(f"CAST({c} AS {sql_type}) AS {c}" for c, sql_type in self.columns.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS {column}"
            for column, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


@dataclass(frozen=True)
class Write:
    """Rows (at most one per key) that are added to a table, overwrite it, or replace the parts in ``instead_of``."""

    table: Table
    rows: DataFrame
    replace: bool = False
    instead_of: Sequence[str] = ()

    @property
    def feeds_streams(self) -> bool:
        return self.table.streamed and not self.replace and not self.instead_of


class NewFiles(NamedTuple):
    """The rows added to an adopted directory since a watermark, and its current watermark (``mark``).

    ``rows`` is None if no files were added. If the earlier files are not ``intact``, it holds all rows.
    """

    rows: DataFrame | None
    mark: FileWatermark | None
    intact: bool


@dataclass(frozen=True)
class Snapshot:
    """All tables as of one commit.

    ``adopted`` maps table names to external Parquet data that is read in place, with parts applied on top.
    External writers may add files to it at any time.
    """

    spark: SparkSession
    root: str
    version: int
    adopted: Mapping[str, str]
    parts: Mapping[str, list[str]]
    progress: Mapping[str, Any]

    def has(self, table: Table) -> bool:
        return table.name in self.adopted or bool(self.parts.get(table.name))

    def read(self, table: Table, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        ``keys_of`` restricts the result to that DataFrame's keys. The key range is pushed down to the
        scans and rows are filtered before the parts are merged, so lookups for a small batch are cheap.
        """
        if not self.has(table):
            return table.empty(self.spark)
        dfs = self._base_and_later(table)
        if keys_of is not None:
            range_filter = build_range_filter(keys_of, table.key)
            join_keys = list(table.key)
            dfs = [
                df.filter(range_filter).join(
                    keys_of.select(join_keys), join_keys, "left_semi"
                )
                for df in dfs
            ]
        if len(dfs) == 1:
            return dfs[0].selectExpr(*table.columns)
        delta_df = _deduplicate_parts(table, dfs[1], self.later_parts(table))
        unchanged_df = (
            dfs[0].join(delta_df, list(table.key), "left_anti") if table.key else dfs[0]
        )
        return unchanged_df.unionByName(delta_df).selectExpr(*table.columns)

    def read_where(self, table: Table, condition: Column) -> DataFrame:
        """Return the current rows matching a selective predicate, looking up only keys that have ever matched it."""
        if not table.key or not self.later_parts(table):
            return self.read(table).filter(condition)
        candidate_keys_df = union_all(
            df.filter(condition).select(*table.key)
            for df in self._base_and_later(table)
        )
        return self.read(table, keys_of=candidate_keys_df).filter(condition)

    def new_files(self, table: Table, since: FileWatermark | None) -> NewFiles:
        """Read the files added to the table's adopted data since the given watermark."""
        if table.name not in self.adopted:
            return NewFiles(None, None, since is None)
        current, is_intact = check_file_watermark(
            self.spark, self.adopted[table.name], since
        )
        if not is_intact:
            return NewFiles(self._read_adopted(table), current, False)
        return NewFiles(
            (
                None
                if current == since
                else self._read_adopted(table).filter(newer_than(since))
            ),
            current,
            True,
        )

    def last_change(self, table: Table) -> str:
        """Return the change id of the last write that modified the table's rows; ids sort in write order."""
        return (
            _parse_change_id(self.parts[table.name][-1])
            if self.parts.get(table.name)
            else ""
        )

    def written_after(self, table: Table, change: str) -> DataFrame:
        """Return the current rows of the parts written after ``change``; compacted parts may include older rows."""
        parts = [
            part
            for part in self.parts.get(table.name, [])
            if _parse_change_id(part) > change
        ]
        return (
            _deduplicate_parts(table, self._read_parts(table, parts), parts)
            if parts
            else table.empty(self.spark)
        )

    def later_parts(self, table: Table) -> list[str]:
        """Return the delta parts applied on top of the base: the adopted data if any, otherwise the first part."""
        return self.parts.get(table.name, [])[0 if table.name in self.adopted else 1 :]

    def merged(self, table: Table, parts: Sequence[str] | None = None) -> Write:
        """Build a write that compacts the trailing ``parts`` (by default, all delta parts) into one sorted part."""
        parts = parts or self.later_parts(table)
        df = _deduplicate_parts(table, self._read_parts(table, parts), parts)
        if sort_columns := table.order or table.key:
            # Salt with a row hash so that the rows of a hot key do not all go to one task.
            df = df.repartitionByRange(
                *sort_columns, F.xxhash64(*df.columns)
            ).sortWithinPartitions(*sort_columns)
        return Write(table, df, instead_of=parts)

    def _base_and_later(self, table: Table) -> list[DataFrame]:
        if table.name in self.adopted:
            base_df = self._read_adopted(table)
        else:
            base_df = self._read_parts(table, self.parts[table.name][:1]).drop("part")
        return (
            [base_df, self._read_parts(table, self.later_parts(table))]
            if self.later_parts(table)
            else [base_df]
        )

    def _read_adopted(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.adopted[table.name])

    def _read_parts(self, table: Table, parts: Sequence[str]) -> DataFrame:
        table_dir = f"{self.root}/{table.name}"
        if not table.streamed:
            reader = self.spark.read.schema(f"{table.schema}, part string").option(
                "basePath", table_dir
            )
            return reader.parquet(*(f"{table_dir}/part={part}" for part in parts))

        def get_path(part: str) -> str:
            match = re.fullmatch(r".*@(\d+)", part)
            return (
                get_added_rows_path(self.root, table, match[1])
                if match
                else f"{table_dir}/part={part}"
            )

        # A single scan of all parts would size its splits from the full history, leaving the newest rows to few tasks.
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return union_all(reader.parquet(get_path(part)) for part in parts)


class Warehouse:
    """Manages the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self._log = CommitLog(spark, f"{self.root}/commits")

    def exists(self) -> bool:
        return self._log.last() >= 0

    def create(self, adopted: Mapping[str, str]) -> None:
        """Initialize the warehouse with the ``adopted`` tables (name to path); all other tables start empty."""
        self._log.commit(0, {"adopted": adopted, "parts": {}, "progress": {}})

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at a commit version, defaulting to the latest."""
        version = self._log.last() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"Nothing is installed in {self.root}")
        manifest = self._log.read(version)
        return Snapshot(
            self.spark,
            self.root,
            version,
            manifest["adopted"],
            manifest["parts"],
            manifest["progress"],
        )

    def commit(
        self,
        base: Snapshot,
        writes: Sequence[Write] = (),
        progress: Mapping[str, Any] | None = None,
    ) -> int:
        """Atomically commit writes computed from the ``base`` snapshot and return the new version.

        A ``progress`` entry set to None is removed. The commit fails if the rows of any table it
        writes, or any progress entry it sets, have changed since ``base``.
        """
        progress, staging_dir = progress or {}, self._log.hidden_folder()
        new_parts = [(write, _build_part_name(write, base)) for write in writes]

        def get_path(write: Write, part: str) -> str:
            name = write.table.name
            return (
                f"{staging_dir}/{name}"
                if write.feeds_streams
                else f"{self.root}/{name}/part={part}"
            )

        run_concurrently(
            self.spark,
            (partial(self.write_part, w, get_path(w, part)) for w, part in new_parts),
        )
        while True:
            latest = self.snapshot()
            conflicts = [
                name
                for name in progress
                if latest.progress.get(name) != base.progress.get(name)
            ]
            conflicts += [
                write.table.name
                for write in writes
                if _has_write_conflict(write, base, latest)
            ]
            if conflicts:
                raise ConcurrentChange(
                    f"Changed by another run: {', '.join(conflicts)}"
                )
            version = latest.version + 1
            manifest = _build_next_manifest(latest, new_parts, progress)
            if self._log.commit(version, manifest, staging_dir):
                self._merge_small_parts(
                    Snapshot(self.spark, self.root, version, **manifest), writes
                )
                return version

    def write_part(self, write: Write, path: str) -> None:
        """Write one table's data files, which stay invisible to readers until the commit."""
        write.table.conform(write.rows).write.partitionBy(*write.table.folders).parquet(
            path
        )

    def _merge_small_parts(self, latest: Snapshot, writes: Sequence[Write]) -> None:
        trailing_parts = {
            write.table: latest.later_parts(write.table)[-MERGED_AT_ONCE:]
            for write in writes
        }
        compactions = [
            latest.merged(table, parts)
            for table, parts in trailing_parts.items()
            if len(parts) == MERGED_AT_ONCE
            and _parse_merge_count(parts[0]) <= _parse_merge_count(parts[-1])
        ]
        if compactions:
            with suppress(ConcurrentChange):
                self.commit(latest, compactions)


def get_added_rows_path(root: str, table: Table, version: str = "*") -> str:
    """Return the path of the rows a commit appended to a streamed table; by default, a glob over all commits."""
    return f"{root}/commits/commit={version}/{table.name}"


def _deduplicate_parts(
    table: Table, rows: DataFrame, parts: Sequence[str]
) -> DataFrame:
    return (
        last_per_key(rows, table.key, ["part"])
        if table.key and len(parts) > 1
        else rows
    ).drop("part")


def _build_part_name(write: Write, base: Snapshot) -> str:
    """Build a name that sorts in the order parts are applied; a compacted part reuses its last change id."""
    if write.instead_of:
        merge_count = max(map(_parse_merge_count, write.instead_of)) + 1
        return (
            f"{_parse_change_id(write.instead_of[-1])}_{merge_count}_{uuid.uuid4().hex}"
        )
    return f"{base.version:012d}-{uuid.uuid4().hex}"


def _parse_change_id(part: str) -> str:
    return part.partition("_")[0]


def _parse_merge_count(part: str) -> int:
    return int(match[1]) if (match := re.search(r"_(\d+)_", part)) else 0


def _has_write_conflict(write: Write, base: Snapshot, latest: Snapshot) -> bool:
    """Check for a conflicting commit. Compaction changes no rows, so it does not conflict with appends or upserts."""
    if write.instead_of:
        return not set(write.instead_of) <= set(latest.parts[write.table.name])
    return latest.last_change(write.table) != base.last_change(write.table)


def _build_next_manifest(
    latest: Snapshot, writes: Sequence[tuple[Write, str]], progress: Mapping[str, Any]
) -> dict:
    adopted = dict(latest.adopted)
    parts = dict(latest.parts)
    for write, part in writes:
        name = write.table.name
        if write.replace:
            adopted.pop(name, None)
            parts.pop(name, None)
        part_entry = f"{part}@{latest.version + 1}" if write.feeds_streams else part
        parts[name] = sorted({*parts.get(name, []), part_entry} - set(write.instead_of))
    merged_progress = {
        name: value
        for name, value in {**latest.progress, **progress}.items()
        if value is not None
    }
    return {"adopted": adopted, "parts": parts, "progress": merged_progress}

"""Read access to the data layers, and the deployment that stores them.

Reports take a *data directory*: either plain Parquet tables named ``<table>.parquet``, or
the root of a deployment. Jobs that write keep their state in a deployment, which reads
its source (*adopted*) tables in place and never modifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import ENTITIES, ENTITY_BY_NAME, NEW, SOURCE_SCHEMA, Entity
from tallyrail.operators.merging import broadcast_if_small, adaptive_semi_join
from tallyrail.operators.pruning import build_range_filter
from tallyrail.operators.records import to_records, union_all
from tallyrail.session import configure, new_scratch_path, run_concurrently
from tallyrail.sources.catalog import (
    ARCHIVE,
    CORE,
    INPUT_TABLES,
    WATERMARKS,
    MESSAGES,
    OUTCOMES,
    RAW,
    STAGE,
    STAGE_TABLES,
    STATE_TYPES,
)
from tallyrail.sources.folders import FileWatermark, Location
from tallyrail.sources.topics import FileTopicStore
from tallyrail.sources.warehouse import NewFiles, Snapshot, Table, Warehouse, Write

IS_PENDING = f"processing_status = '{NEW}'"

# Progress key for the raw file watermark and the id up to which the events in those files are processed.
FINISHED_EVENTS = "finished_events"


@dataclass(frozen=True)
class Layers:
    """A consistent, read-only view of all layers."""

    snapshot: Snapshot
    topics: FileTopicStore | None = None

    @property
    def progress(self) -> Mapping[str, Any]:
        return self.snapshot.progress

    def read(self, table: Table, keys_of: DataFrame | None = None) -> DataFrame:
        return self.snapshot.read(table, keys_of)

    def core(self, entity: Entity) -> DataFrame:
        return self.read(CORE[entity])

    def stage(self, entity: Entity) -> DataFrame:
        return self.read(STAGE[entity])

    def core_records(self, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
        """Union the core tables using the common record schema."""
        return union_all(to_records(self.core(entity), entity) for entity in entities)

    def stage_records(self, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
        """Union the stage tables using the common record schema."""
        return union_all(to_records(self.stage(entity), entity) for entity in entities)

    def stage_records_where(
        self, condition: Column, entities: Sequence[Entity] = ENTITIES
    ) -> DataFrame:
        """Return the stage records matching a selective predicate, which is pushed down to every part's scan."""
        read_tasks = (
            partial(self.snapshot.read_where, STAGE[entity], condition)
            for entity in entities
        )
        return union_all(
            map(to_records, run_concurrently(self.snapshot.spark, read_tasks), entities)
        )

    def marks(self) -> dict[Entity, int]:
        """Return the watermark (highest published id) of each entity that has one."""
        is_known_source = (F.col("source_schema") == SOURCE_SCHEMA) & F.col(
            "source_table"
        ).isin(*ENTITY_BY_NAME)
        rows = (
            self.read(WATERMARKS)
            .filter(is_known_source)
            .select("source_table", "last_processed_id")
            .collect()
        )
        return {ENTITY_BY_NAME[name]: watermark for name, watermark in rows}

    def marked_core_records(self) -> DataFrame:
        """Return the core records with their entity's watermark as ``mark``, or null if it has none."""
        watermarks = self.marks()
        return union_all(
            self.core_records([entity]).withColumn(
                "mark", F.lit(watermarks.get(entity)).cast("bigint")
            )
            for entity in ENTITIES
        )

    def messages(self) -> DataFrame:
        """Return all messages as a consumer receives them, including redeliveries."""
        history_df = self.read(MESSAGES)
        return (
            history_df.union(self.topics.read().select(history_df.columns))
            if self.topics
            else history_df
        )

    def raw_events(self) -> DataFrame:
        """Return the live raw events with their current processing state."""
        return self._with_outcomes(self.read(RAW))

    def raw_history(self) -> DataFrame:
        """Return the union of live and archived raw events."""
        live_df = self.raw_events()
        return (
            live_df.union(self.read(ARCHIVE).select(live_df.columns))
            if self.snapshot.has(ARCHIVE)
            else live_df
        )

    def digested_history(self, func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Transform the live and archived raw events with ``func`` and attach each event's current state.

        The transform runs before the join with outcomes, so only its output is shuffled, not the full
        payloads. ``func`` must pass ``id`` and any state columns through without depending on the state.
        """
        live = self._with_outcomes(func(self.read(RAW)))
        return (
            live.unionByName(func(self.read(ARCHIVE).select(*RAW.columns)))
            if self.snapshot.has(ARCHIVE)
            else live
        )

    def waiting_among(self, ids_df: DataFrame) -> DataFrame:
        """Return the pending raw events with the given ids."""
        raw_df = self.read(RAW).filter(build_range_filter(ids_df, ["id"]))
        if self.snapshot.has(OUTCOMES):
            raw_df = _apply_state_changes(
                raw_df,
                broadcast_if_small(
                    _to_state_changes(self.read(OUTCOMES, keys_of=ids_df))
                ),
            )
        return adaptive_semi_join(raw_df.filter(IS_PENDING), ids_df)

    def backlog(self) -> DataFrame:
        """Return all pending raw events.

        Ids recorded as processed are skipped. That progress only covers the files present when it
        was recorded, so a late-arriving event is still picked up regardless of its id.
        """
        if FINISHED_EVENTS not in self.progress:
            return self.raw_events().filter(IS_PENDING)
        id_watermark = self.progress[FINISHED_EVENTS]["through_id"]
        if (new_events_df := self._added_raw_files.rows) is not None:
            min_pending_id = (
                new_events_df.filter(IS_PENDING).selectExpr("min(id)").first()[0]
            )
            id_watermark = (
                id_watermark
                if min_pending_id is None
                else min(id_watermark, min_pending_id - 1)
            )
        raw_df, outcomes_df = (
            self.read(table).filter(f"id > {id_watermark}") for table in (RAW, OUTCOMES)
        )
        return _apply_state_changes(
            raw_df, broadcast_if_small(_to_state_changes(outcomes_df))
        ).filter(IS_PENDING)

    def backlog_files(self) -> FileWatermark | None:
        """Return the watermark of the adopted raw files; a backlog read after this call covers them all."""
        return self._added_raw_files.mark

    def _with_outcomes(self, raw_df: DataFrame) -> DataFrame:
        return (
            _apply_state_changes(raw_df, _to_state_changes(self.read(OUTCOMES)))
            if self.snapshot.has(OUTCOMES)
            else raw_df
        )

    @cached_property
    def _added_raw_files(self) -> NewFiles:
        return self.snapshot.new_files(
            RAW, self.progress.get(FINISHED_EVENTS, {}).get("files")
        )


class Installation:
    """All persistent job state under one root directory: tables, topics and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.warehouse = Warehouse(spark, root)
        self.root = self.warehouse.root
        self.topics = FileTopicStore(spark, f"{self.root}/topics")

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        tables: Sequence[Table],
    ) -> Installation:
        """Get or create the deployment in ``work_dir``; a new one adopts only ``tables`` from ``data_dir``.

        Without ``work_dir``, it is created in shared scratch space.
        """
        deployment = cls(spark, work_dir or new_scratch_path(spark, "installation"))
        if not deployment.warehouse.exists():
            source = _snapshot_from_parquet(spark, data_dir, tables)
            if missing_paths := [
                path
                for path in source.adopted.values()
                if not Location(spark, path).exists()
            ]:
                raise FileNotFoundError(f"No such table: {', '.join(missing_paths)}")
            offset_dfs = [
                source.read(table)
                for table in (MESSAGES, RAW, *STAGE_TABLES)
                if table in tables
            ]
            may_publish = work_dir or WATERMARKS in tables
            deployment.topics.create(
                union_all([MESSAGES.empty(spark), *offset_dfs])
                if offset_dfs and may_publish
                else None
            )
            deployment.warehouse.create(source.adopted)
        return deployment

    @classmethod
    def resume(
        cls,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        tables: Sequence[Table],
    ) -> Installation:
        """Like :meth:`start`, but without ``work_dir``, reuse ``data_dir`` if it is already a deployment."""
        deployment = cls(spark, work_dir or data_dir)
        return (
            deployment
            if deployment.warehouse.exists()
            else cls.start(spark, data_dir, work_dir, tables)
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        tables: Sequence[Table],
    ) -> Installation:
        """Get or create the deployment for a job.

        Use ``work_dir`` if given, initializing it from all tables in ``data_dir`` if it is new.
        Otherwise use ``data_dir`` if it is a deployment, or else create one in scratch space
        with only the ``tables`` the job requires.
        """
        deployment = cls(spark, work_dir or data_dir)
        if deployment.warehouse.exists():
            return deployment
        if work_dir:
            tables = [
                t
                for t in INPUT_TABLES
                if t in tables
                or Location(spark, f"{data_dir}/{t.name}.parquet").exists()
            ]
        return cls.start(spark, data_dir, work_dir, tables)

    def layers(self, version: int | None = None) -> Layers:
        """Return the layers as of a commit version, defaulting to the latest."""
        return Layers(self.warehouse.snapshot(version), self.topics)

    def read(self, table: Table) -> DataFrame:
        return self.layers().read(table)

    def commit(
        self,
        base: Layers,
        writes: Sequence[Write] = (),
        progress: Mapping[str, Any] | None = None,
    ) -> int:
        """Commit writes and progress atomically; see :meth:`Warehouse.commit`."""
        return self.warehouse.commit(base.snapshot, writes, progress)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self.commit(self.layers(), [Write(table, rows, replace=True)])
        return self.read(table)


def read_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Load the layers from a deployment or a directory of plain Parquet tables."""
    deployment = Installation(spark, data_dir)
    return (
        deployment.layers()
        if deployment.warehouse.exists()
        else Layers(_snapshot_from_parquet(spark, data_dir, INPUT_TABLES))
    )


def _to_state_changes(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.selectExpr("id", f"struct({', '.join(STATE_TYPES)}) AS change")


def _apply_state_changes(raw_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    exprs = (
        f"IF(change IS NULL, {c}, change.{c}) AS {c}" if c in STATE_TYPES else c
        for c in raw_df.columns
    )
    return raw_df.join(changes_df, "id", "left").selectExpr(*exprs)


def _snapshot_from_parquet(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> Snapshot:
    root = Location(spark, data_dir).absolute()
    return Snapshot(
        spark,
        root,
        0,
        {table.name: f"{root}/{table.name}.parquet" for table in tables},
        {},
        {},
    )

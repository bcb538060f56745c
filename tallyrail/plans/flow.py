"""End-to-end pipeline: extract, ingest, then process.

Each step starts after the previous one commits and depends only on persisted state,
so rerunning an interrupted pipeline resumes it from where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    BUSINESS_COLUMNS,
    ENTITIES,
    SUMMARY_COLUMNS,
    RECORD_KEY,
    SOURCE_SCHEMA,
)
from tallyrail.functions.money import total
from tallyrail.functions.times import FIXED_RUN_TIME, resolve_run_time, utc
from tallyrail.operators.records import union_all
from tallyrail.plans.export import export_stage, read_exported_records
from tallyrail.plans.extract import RESULT_SCHEMA, ExtractResult, extract
from tallyrail.plans.ingest import IngestResult, ingest
from tallyrail.plans.process import ProcessResult, process
from tallyrail.session import run_concurrently, create_small_df
from tallyrail.sources.catalog import (
    CORE_TABLES,
    FLOW_TABLES,
    WATERMARKS,
    OUTCOMES,
    QUARANTINE,
    RAW,
)
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Write

MONTHLY_CYCLES = tuple(
    map(utc, ("2025-10-01", "2025-11-01", "2025-12-01", "2026-01-01"))
)


class FlowResult(NamedTuple):
    """Row counts for each step of a pipeline run."""

    extracts: list[ExtractResult]
    ingest: IngestResult
    process: ProcessResult


class LayersDisagree(RuntimeError):
    """Raised when row counts after a load indicate missing or duplicate rows."""


def run_flow(
    site: Installation,
    now: datetime | None = None,
    created_before: datetime | None = None,
) -> FlowResult:
    """Load all new and pending data through to the stage tables and return each step's counts."""
    extract_results = extract(site, now=now, created_before=created_before)
    return FlowResult(extract_results, ingest(site, now), process(site, None, now=now))


def install(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    now: datetime | None = None,
) -> Installation:
    """Initialize a deployment from the core tables in ``data_dir``, with watermarks at 0 and other tables empty."""
    site = Installation.start(spark, data_dir, work_dir, CORE_TABLES)
    layers = site.layers()
    if not layers.snapshot.has(WATERMARKS):
        rows = (
            (SOURCE_SCHEMA, entity.name, entity.id_column, 0, resolve_run_time(now))
            for entity in ENTITIES
        )
        watermarks_df = create_small_df(
            spark,
            (dict(zip(WATERMARKS.columns, row)) for row in rows),
            WATERMARKS.schema,
        )
        site.commit(layers, [Write(WATERMARKS, watermarks_df)])
    return site


def reconcile_initial_load(site: Installation) -> None:
    """Reconcile row counts: expect one message, one raw event, and one stage row or error per core row."""
    layers = site.layers()
    dfs_by_layer = {
        "core": [layers.core_records().filter("record_id > 0")],
        "topics": [site.topics.read()],
        "raw": [layers.read(RAW), layers.read(QUARANTINE)],
        "stage": [
            layers.stage_records(),
            layers.read(OUTCOMES).filter("error_message IS NOT NULL"),
        ],
    }
    count_actions = (
        union_all(df.select() for df in dfs).count for dfs in dfs_by_layer.values()
    )
    counts = dict(zip(dfs_by_layer, run_concurrently(site.spark, count_actions)))
    if len(set(counts.values())) > 1:
        raise LayersDisagree(f"Rows per layer: {counts}")


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Run the pipeline once from the state in ``data_dir`` and return all staged records.

    The last step exports each changed stage table in full to a Parquet directory for
    downstream tools.
    """
    site = Installation.open(spark, data_dir, work_dir, FLOW_TABLES)
    run_flow(site, now)
    return read_exported_records(spark, export_stage(site)).select(
        *RECORD_KEY, *SUMMARY_COLUMNS
    )


def initial_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Load all core history into a new deployment, reconcile row counts, and return the staged records."""
    site = install(spark, data_dir, work_dir, now)
    run_flow(site, now)
    reconcile_initial_load(site)
    return (
        site.layers()
        .stage_records()
        .select("entity", *BUSINESS_COLUMNS, "event_timestamp")
    )


def run_incremental_cycles(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    moments: Sequence[datetime] = MONTHLY_CYCLES,
) -> DataFrame:
    """Run the pipeline on the rows created before each timestamp in ``moments``, and return per-cycle metrics.

    Stage row counts and checksums come from the snapshot committed by each cycle.
    """
    site = install(spark, data_dir, work_dir, moments[0])
    extract_rows, stage_dfs = [], []
    for cycle_no, run_time in enumerate(moments, start=1):
        result = run_flow(site, run_time, created_before=run_time)
        extract_rows += [
            {"cycle_no": cycle_no, **run._asdict()} for run in result.extracts
        ]
        stage_dfs.append(
            site.layers()
            .stage_records()
            .selectExpr(f"{cycle_no} AS cycle_no", "entity", "amount")
        )
    extracts_df = create_small_df(
        spark, extract_rows, f"cycle_no int, entity string, {RESULT_SCHEMA}"
    )
    return (
        union_all([extracts_df, *stage_dfs])
        .groupBy("cycle_no", "entity")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("published", "previous_watermark", "new_watermark")
            ),
            F.count("amount").alias("stage_rows"),
            total("amount").alias("stage_checksum"),
        )
    )

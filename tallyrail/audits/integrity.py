"""Audits for unique keys, check constraints and lineage, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    BUSINESS_COLUMNS,
    ENTITIES,
    OFFSET_KEY,
    RECORD_KEY,
    Entity,
)
from tallyrail.operators.constraints import build_check_constraints
from tallyrail.operators.decoding import decode_events
from tallyrail.operators.records import first_per_key, union_all
from tallyrail.sources.catalog import INSERTS
from tallyrail.sources.layers import read_layers


def audit_stage_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stage values that violate core table constraints, which staging intentionally does not enforce."""
    layers = read_layers(spark, data_dir)
    return union_all(
        find_rule_violations(layers.stage(entity), entity) for entity in ENTITIES
    )


def find_rule_violations(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per value that violates the entity's check constraint for its column."""
    check_exprs = (
        f"'{column}', string({column}), {constraint}"
        for column, constraint in build_check_constraints(entity).items()
    )
    checked_df = rows.selectExpr(
        f"'{entity.name}' AS entity",
        f"{entity.id_column} AS record_id",
        f"stack({len(build_check_constraints(entity))}, {', '.join(check_exprs)}) AS (column_name, bad_value, holds)",
    )
    return checked_df.filter("NOT holds").drop("holds")


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record ids and offset keys, treating pending inserts as already loaded."""
    layers = read_layers(spark, data_dir)
    dfs_by_id_column = {
        e.id_column: union_all([layers.core(e), layers.read(INSERTS[e])])
        for e in ENTITIES
    }
    duplicate_id_dfs = (
        find_duplicate_keys(df, id_column, [id_column])
        for id_column, df in dfs_by_id_column.items()
    )
    offset_dfs = {
        "message_position": layers.messages(),
        "raw_position": layers.raw_history(),
    }
    return union_all(
        [
            *duplicate_id_dfs,
            *(
                find_duplicate_keys(df, name, OFFSET_KEY)
                for name, df in offset_dfs.items()
            ),
        ]
    )


def find_duplicate_keys(
    rows: DataFrame, key_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return key values that occur in multiple rows, ignoring keys that contain a null."""
    duplicates_df = (
        rows.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return duplicates_df.select(
        F.lit(key_name).alias("key_name"),
        F.concat_ws("/", *key_columns).alias("key_value"),
        "copies",
    )


def audit_stage_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stage row to its raw event on the offset key and report whether they match.

    Only events at staged offsets are decoded.
    """
    layers = read_layers(spark, data_dir)
    record_struct = F.struct("entity", *BUSINESS_COLUMNS, "event_timestamp")
    events_df = decode_events(
        layers.raw_history().join(layers.stage_records(), OFFSET_KEY, "left_semi")
    ).select(
        *OFFSET_KEY,
        F.col("id").alias("raw_id"),
        F.when(F.col("well_formed"), record_struct).alias("event"),
    )
    stage_df = layers.stage_records().select(
        *RECORD_KEY, *OFFSET_KEY, record_struct.alias("staged")
    )
    verdict_sql = """CASE WHEN raw_id IS NULL THEN 'no_raw_event'
                      WHEN event IS NULL THEN 'malformed_event'
                      WHEN event.entity != entity OR event.record_id != record_id THEN 'other_record'
                      WHEN event != staged THEN 'values_differ'
                      ELSE 'matches' END"""
    lineage_df = stage_df.join(
        first_per_key(events_df, OFFSET_KEY, ["raw_id"]), OFFSET_KEY, "left"
    )
    return lineage_df.selectExpr(*RECORD_KEY, "raw_id", f"{verdict_sql} AS verdict")

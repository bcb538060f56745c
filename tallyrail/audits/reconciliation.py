"""Reconcile the core tables with the downstream layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    ENTITIES,
    LOG_ORDER_COLUMNS,
    PAYMENTS,
    OFFSET_KEY,
    RECORD_KEY,
    TRANSACTIONS,
    Entity,
)
from tallyrail.functions.money import subtract_exact, total
from tallyrail.functions.sql_text import case_by_entity
from tallyrail.operators.decoding import (
    decode_well_formed_events,
    decode_well_formed_messages,
)
from tallyrail.operators.records import create_entities_df, last_per_key, union_all
from tallyrail.sources.catalog import CORE_TABLES, WATERMARKS, STAGE_TABLES
from tallyrail.sources.layers import Installation, read_layers
from tallyrail.sources.warehouse import Table

FINDINGS = Table(
    "reconciliation_findings",
    {
        "entity": "string",
        "record_id": "bigint",
        "finding": "string",
        "differing_columns": "string",
    },
)


def reconcile_core_with_stage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return all records whose business columns differ between core and stage."""
    deployment = Installation.open(
        spark, data_dir, work_dir, [*CORE_TABLES, *STAGE_TABLES, WATERMARKS]
    )
    layers = deployment.layers()
    watermarks = layers.marks()
    findings_df = union_all(
        find_discrepancies(layers.core(e), layers.stage(e), e, watermarks.get(e))
        for e in ENTITIES
    )
    return deployment.replace(FINDINGS, findings_df)


def find_discrepancies(
    core_df: DataFrame, stage_df: DataFrame, entity: Entity, watermark: int | None
) -> DataFrame:
    """Return an entity's records that are ``not_extracted``, missing on one side, or mismatched."""
    keyed_core_df, keyed_stage_df = (
        df.select(
            F.col(entity.id_column).alias("record_id"),
            F.struct(*entity.fields).alias(layer),
        )
        for layer, df in (("core", core_df), ("stage", stage_df))
    )
    is_extracted_sql = "false" if watermark is None else f"record_id <= {watermark}"
    finding_sql = f"""CASE WHEN core IS NULL THEN 'missing_in_core' WHEN stage IS NOT NULL THEN 'differs'
                       WHEN {is_extracted_sql} THEN 'missing_in_stage' ELSE 'not_extracted' END"""
    diff_columns_sql = ", ".join(
        f"IF(core.{column} <=> stage.{column}, NULL, '{column}')"
        for column in entity.fields
    )
    return (
        keyed_core_df.join(keyed_stage_df, "record_id", "full")
        .filter("NOT core <=> stage")
        .selectExpr(
            f"'{entity.name}' AS entity",
            "record_id",
            f"{finding_sql} AS finding",
            f"IF(core IS NULL OR stage IS NULL, NULL, concat_ws(',', {diff_columns_sql})) AS differing_columns",
        )
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare core and stage control totals for transactions and payments by business date and currency."""
    layers = read_layers(spark, data_dir)
    dated_entities = [TRANSACTIONS, PAYMENTS]
    layer_dfs = {
        "core": layers.core_records(dated_entities),
        "stage": layers.stage_records(dated_entities),
    }
    group_columns = ["entity", "business_date", "currency"]
    totals_df = (
        union_all(
            df.selectExpr(*group_columns, f"amount AS {layer}")
            for layer, df in layer_dfs.items()
        )
        .groupBy(*group_columns)
        .agg(
            *(
                expr
                for layer in layer_dfs
                for expr in (
                    F.count(layer).alias(f"{layer}_count"),
                    total(layer).alias(f"{layer}_amount"),
                )
            )
        )
    )
    return totals_df.withColumns(
        {
            "amount_gap": subtract_exact("core_amount", "stage_amount"),
            "balanced": F.expr(
                "core_count = stage_count AND core_amount = stage_amount"
            ),
        }
    )


def trace_records_through_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each core record's well-formed messages and raw events, and report the furthest layer it reached."""
    layers = read_layers(spark, data_dir)
    layer_dfs = [
        layers.core_records().selectExpr(*RECORD_KEY, "true AS in_core"),
        decode_well_formed_messages(layers.messages())
        .select(*RECORD_KEY, *OFFSET_KEY)
        .distinct(),
        decode_well_formed_events(layers.raw_history()).select(
            *RECORD_KEY, "id", "processing_status"
        ),
        layers.stage_records().selectExpr(*RECORD_KEY, "true AS in_stage"),
    ]
    records_df = (
        union_all(layer_dfs)
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("kafka_offset").alias("messages"),
            F.count("id").alias("raw_rows"),
            F.max_by("processing_status", "id").alias("last_raw_status"),
            F.max("in_core").alias("in_core"),
            F.max("in_stage").alias("in_stage"),
        )
    )
    furthest_layer_sql = """CASE WHEN in_stage THEN 'stage' WHEN raw_rows > 0 THEN 'raw'
                       WHEN messages > 0 THEN 'topic' ELSE 'core' END"""
    return records_df.filter("in_core").selectExpr(
        "* EXCEPT (in_core, in_stage)", f"{furthest_layer_sql} AS furthest_layer"
    )


def audit_missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find core rows whose status or amount changed since they were last published; extracts miss these updates."""
    layers = read_layers(spark, data_dir)
    messages_df = decode_well_formed_messages(layers.messages()).selectExpr(
        *RECORD_KEY,
        *LOG_ORDER_COLUMNS,
        "status AS published_status",
        "amount AS published_amount",
    )
    core_df = layers.core_records().selectExpr(
        *RECORD_KEY, "status AS core_status", "amount AS core_amount", "updated_at"
    )
    comparison_columns = [
        "published_status",
        "core_status",
        "published_amount",
        "core_amount",
        "published_at",
        "updated_at",
    ]
    return (
        core_df.join(
            last_per_key(messages_df, RECORD_KEY, LOG_ORDER_COLUMNS), RECORD_KEY
        )
        .filter(
            "updated_at > published_at AND (core_status != published_status OR core_amount != published_amount)"
        )
        .select(*RECORD_KEY, *comparison_columns)
    )


def audit_extract_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each watermark against the topics, counting rows that are pending, would be republished or were skipped.

    Rows created before the oldest retained message are not counted as skipped, since their
    messages may have expired.
    """
    layers = read_layers(spark, data_dir)
    watermarks = layers.marks()
    min_published_at = layers.messages().agg(F.min("published_at")).scalar()
    is_recent = (F.col("created_at") >= min_published_at).alias("recent")
    layer_dfs = [
        layers.core_records().select(
            *RECORD_KEY, F.lit(True).alias("in_core"), is_recent
        ),
        decode_well_formed_messages(layers.messages()).selectExpr(
            *RECORD_KEY, "true AS published"
        ),
    ]
    flag_exprs = (
        F.expr(f"any({flag}) IS TRUE AS {flag}")
        for flag in ("in_core", "recent", "published")
    )
    records_df = union_all(layer_dfs).groupBy(*RECORD_KEY).agg(*flag_exprs)
    watermark_sql = case_by_entity(
        lambda entity: f"bigint({watermarks.get(entity, 'NULL')})"
    )
    conditions = {
        "pending": "record_id > stored_mark",
        "would_repeat": "record_id > stored_mark AND published",
        "passed_over": "record_id <= stored_mark AND recent AND NOT published",
    }
    count_exprs = (
        f"IF(stored_mark IS NULL, NULL, count_if(in_core AND {sql})) AS {name}"
        for name, sql in conditions.items()
    )
    return (
        union_all([records_df, create_entities_df(spark)])
        .withColumn("stored_mark", F.expr(watermark_sql))
        .groupBy("entity", "stored_mark")
        .agg(
            F.expr("max(IF(published, record_id, NULL)) AS published_mark"),
            *map(F.expr, count_exprs),
        )
    )

"""Operational reports on the scheduled jobs: runs, backlog and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import ENTITIES, ERROR, OFFSET_KEY, PROCESSED
from tallyrail.functions.sql_text import event_type_to_entity
from tallyrail.operators.ordered import (
    RunningAggregate,
    with_row_index,
    with_running_aggregates,
)
from tallyrail.operators.records import create_entities_df, union_all
from tallyrail.operators.staging import validate_events
from tallyrail.plans.ingest import get_pending_messages
from tallyrail.plans.process import BATCH_SIZE
from tallyrail.session import materialize
from tallyrail.sources.layers import IS_PENDING, read_layers

ERROR_KIND_LENGTH = 60


def flow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records at each pipeline step for each of the three entities, without parsing JSON.

    ``not_landed`` counts the offsets in the entity's topic that are in neither the raw
    table nor the quarantine table; messages already read by a batch ingest are not rescanned.
    ``waiting`` and ``failed`` count raw events with the entity's event types.
    """
    layers = read_layers(spark, data_dir)
    pending_df = get_pending_messages(layers).filter(
        F.col("kafka_topic").isin([entity.topic for entity in ENTITIES])
    )
    pending_df = pending_df.select(*OFFSET_KEY).distinct()
    events_df = (
        layers.raw_events()
        .withColumn("entity", F.expr(event_type_to_entity("event_type")))
        .filter("entity IS NOT NULL")
    )
    step_dfs = {
        "core_rows": layers.core_records(),
        "not_extracted": layers.marked_core_records().filter(
            "mark IS NULL OR record_id > mark"
        ),
        "not_landed": pending_df.selectExpr(
            "substring_index(kafka_topic, '.', -1) AS entity"
        ),
        "waiting": events_df.filter(IS_PENDING),
        "failed": events_df.filter(F.col("processing_status") == ERROR),
        "staged": layers.stage_records(),
    }
    labelled = (
        df.selectExpr("entity", f"'{step}' AS step") for step, df in step_dfs.items()
    )
    labelled = union_all([create_entities_df(spark), *labelled])
    return labelled.groupBy("entity").agg(
        *(F.expr(f"count_if(step = '{step}') AS {step}") for step in step_dfs)
    )


def extract_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an extract at every whole minute over the full history, starting from watermarks of 0.

    The watermark is the running maximum of the visible ids, so no run has to be executed.
    ``skipped`` counts late rows that arrived below the watermark and are never published.
    """
    run_key = ["entity", "run_at"]
    records_df = (
        read_layers(spark, data_dir)
        .core_records()
        .selectExpr(
            "entity",
            "date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS run_at",
            "record_id",
        )
    )
    runs_df = materialize(
        records_df.groupBy(*run_key).agg(F.max("record_id").alias("highest_id"))
    )
    watermarks_df = with_running_aggregates(
        runs_df,
        ["entity"],
        ["run_at"],
        {"highest_before": RunningAggregate("max", "highest_id")},
    ).selectExpr(
        *run_key,
        "greatest(highest_before, 0) AS previous_watermark",
        "greatest(highest_before, highest_id, 0) AS new_watermark",
    )
    is_new = F.col("record_id") > F.col("previous_watermark")
    return (
        records_df.join(watermarks_df, run_key)
        .groupBy(*watermarks_df.columns)
        .agg(
            F.count_if(is_new).alias("published"), F.count_if(~is_new).alias("skipped")
        )
        .select(*run_key, "published", "skipped", "previous_watermark", "new_watermark")
    )


def process_run_results(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return per-run counts for a dry run that drains the backlog in batches."""
    layers = read_layers(spark, data_dir)
    validated_df = validate_events(layers.backlog(), layers.stage_records()).selectExpr(
        "raw_id", "error_message IS NULL AS applies"
    )
    return (
        with_row_index(materialize(validated_df), [], ["raw_id"])
        .groupBy(F.expr(f"row_index DIV {batch_size:d} + 1").alias("run_no"))
        .agg(
            F.min("raw_id").alias("first_id"),
            F.max("raw_id").alias("last_id"),
            F.count_if("applies").alias("processed"),
            F.count_if(~F.col("applies")).alias("errors"),
            F.count("*").alias("total"),
        )
    )


def backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrived and finished event counts and the closing backlog for each hour with activity."""
    is_finished = (
        f"processing_status IN ('{PROCESSED}', '{ERROR}') AND processed_at IS NOT NULL"
    )
    transitions_df = (
        read_layers(spark, data_dir)
        .raw_history()
        .filter("received_at IS NOT NULL")
        .selectExpr(
            f"""stack(2, 'arrived', received_at,
                      processing_status, IF({is_finished}, greatest(processed_at, received_at), NULL)) AS (step, at)"""
        )
    )
    step_by_metric = {"arrived": "arrived", "processed": PROCESSED, "errors": ERROR}
    hourly_df = (
        transitions_df.filter("at IS NOT NULL")
        .groupBy(F.date_trunc("hour", "at").alias("hour_start"))
        .agg(
            *(
                F.count_if(F.col("step") == step).alias(metric)
                for metric, step in step_by_metric.items()
            )
        )
    )
    net_change_expr = "arrived - processed - errors"
    opening_backlog_df = with_running_aggregates(
        materialize(hourly_df),
        [],
        ["hour_start"],
        {"opening": RunningAggregate("sum", net_change_expr)},
    )
    return opening_backlog_df.selectExpr(
        *hourly_df.columns, f"opening + {net_change_expr} AS backlog"
    )


def failed_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed events by day, event type and error kind (the message prefix with numbers masked)."""
    error_kind = F.substring(
        F.regexp_replace("error_message", "[0-9]+", "#"), 1, ERROR_KIND_LENGTH
    )
    return (
        read_layers(spark, data_dir)
        .raw_events()
        .filter(F.col("processing_status") == ERROR)
        .groupBy(
            F.to_date("processed_at").alias("error_day"),
            "event_type",
            error_kind.alias("error_kind"),
        )
        .agg(
            F.count("*").alias("events"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )

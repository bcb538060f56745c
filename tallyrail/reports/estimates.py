"""Approximate aggregations using mergeable sketches: a single pass that shuffles sketches instead of rows.

Sketches are merged in two stages, first within buckets of input partitions, so that no
task has to merge a sketch from every partition of a very large table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import (
    LOG_ORDER_COLUMNS,
    PAYMENTS,
    OFFSET_KEY,
    PROCESSED,
    TRANSACTIONS,
)
from tallyrail.functions.times import micros_between
from tallyrail.operators.records import union_all
from tallyrail.sources.layers import read_layers

# These sketch sizes give a standard error of 0.6% for distinct counts, a rank error of
# about 0.02% for quantiles, and a key frequency error below 0.05% of the total row count.
DISTINCT_SKETCH_BITS = 15
QUANTILE_SKETCH_SIZE = 16_384
MAX_TRACKED_KEYS = 10_000

PARTITIONS_PER_BUNDLE = 512


def approx_active_accounts(
    spark: SparkSession, data_dir: str, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct accounts in transactions and payments, per day and over a trailing window."""
    records_df = read_layers(spark, data_dir).core_records([TRANSACTIONS, PAYMENTS])
    activity_df = records_df.selectExpr(
        "to_date(created_at) AS day",
        "explode(array(party_id, creditor_account)) AS account",
    )
    daily_sketches_df = (
        _group_by_partition_bucket(activity_df, ["day"])
        .agg(F.hll_sketch_agg("account", DISTINCT_SKETCH_BITS).alias("accounts"))
        .groupBy("day")
        .agg(F.hll_union_agg("accounts").alias("accounts"))
    )
    return (
        daily_sketches_df.selectExpr(
            "*", f"explode(sequence(day, day + {trailing_days - 1:d})) AS activity_day"
        )
        .groupBy("activity_day")
        .agg(
            F.expr(
                "max(IF(day = activity_day, hll_sketch_estimate(accounts), NULL))"
            ).alias("daily_accounts"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias(
                "monthly_accounts"
            ),
        )
        .filter("daily_accounts IS NOT NULL")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per entity, kind and currency.

    The sketch stores integer cents, so each estimate is an amount present in the data.
    """
    group_columns = ["entity", "kind", "currency"]
    percentiles = (50, 95, 99)
    quantiles_df = _estimate_quantiles(
        read_layers(spark, data_dir).core_records(),
        group_columns,
        "bigint(amount * 100)",
        percentiles,
    )
    amount_exprs = (f"CAST(p{p} * 0.01 AS decimal(18,2)) AS p{p}" for p in percentiles)
    return quantiles_df.selectExpr(*group_columns, "size AS records", *amount_exprs)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles per topic and day, from publication to ``landing`` and landing to ``processing``."""
    layers = read_layers(spark, data_dir)
    events_df = layers.raw_history().drop("published_at")
    publish_times_df = (
        layers.messages().select(*LOG_ORDER_COLUMNS).dropDuplicates(OFFSET_KEY)
    )
    phases = {
        "landing": (
            events_df.join(publish_times_df, OFFSET_KEY),
            "published_at",
            "received_at",
        ),
        "processing": (
            events_df.filter(F.col("processing_status") == PROCESSED),
            "received_at",
            "processed_at",
        ),
    }
    latencies_df = union_all(
        df.select(
            F.lit(phase).alias("leg"),
            "kafka_topic",
            F.to_date("received_at").alias("received_day"),
            micros_between(start_column, end_column).alias("micros"),
        )
        for phase, (df, start_column, end_column) in phases.items()
    )
    group_columns = ["leg", "kafka_topic", "received_day"]
    return _estimate_quantiles(
        latencies_df.filter("micros IS NOT NULL"), group_columns, "micros", (50, 99)
    ).selectExpr(
        *group_columns,
        "size AS events",
        "p50 AS p50_micros",
        "p99 AS p99_micros",
        "highest AS max_micros",
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for at least ``share`` of their topic's keyed message deliveries.

    The threshold is set to 75% of ``share`` to avoid false negatives from estimation error.
    """
    threshold = 0.75 * share
    keyed_df = read_layers(spark, data_dir).messages().filter("message_key IS NOT NULL")
    topic_sketches_df = (
        _group_by_partition_bucket(keyed_df, ["kafka_topic"])
        .agg(
            F.expr("count(*) AS size"),
            F.expr(
                f"approx_top_k_accumulate(message_key, {MAX_TRACKED_KEYS}) AS sketch"
            ),
        )
        .groupBy("kafka_topic")
        .agg(
            F.expr("sum(size) AS topic_rows"),
            F.expr("approx_top_k_combine(sketch) AS sketch"),
        )
    )
    top_keys_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)})) AS (message_key, estimated_rows)"
    key_counts_df = topic_sketches_df.selectExpr(
        "kafka_topic", top_keys_expr, "topic_rows"
    )
    return key_counts_df.filter(
        F.col("estimated_rows") >= threshold * F.col("topic_rows")
    )


def _group_by_partition_bucket(rows: DataFrame, group: Sequence[str]) -> GroupedData:
    return rows.selectExpr(
        "*", f"spark_partition_id() DIV {PARTITIONS_PER_BUNDLE} AS bundle"
    ).groupBy(*group, "bundle")


def _estimate_quantiles(
    rows: DataFrame, group: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's exact count (``size``), exact max (``highest``) and estimated percentiles (``p<N>``)."""
    sketch_expr = f"kll_sketch_agg_bigint({value}, {QUANTILE_SKETCH_SIZE}) AS sketch"
    merge_expr = f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"
    return (
        _group_by_partition_bucket(rows, group)
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"max({value}) AS highest"),
            F.expr(sketch_expr),
        )
        .groupBy(*group)
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("max(highest) AS highest"),
            F.expr(merge_expr),
        )
        .selectExpr(
            "*",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}"
                for p in percentiles
            ),
        )
    )

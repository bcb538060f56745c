"""Statements and totals over the stage tables. Sums are exact, and currencies are never mixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import CREDIT, ENTITIES, PAYMENTS, TRANSACTIONS
from tallyrail.functions.money import TOTAL_TYPE, subtract_exact, total
from tallyrail.operators.ordered import (
    COUNT_PRECEDING,
    RunningAggregate,
    with_running_aggregates,
)
from tallyrail.operators.records import union_all
from tallyrail.sources.layers import read_layers


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed transactions with a running balance per account and currency, computed in booking order."""
    partition_cols = ["account_id", "currency"]
    order_cols = ["booking_date", "event_timestamp", "transaction_id"]
    lines_df = (
        read_layers(spark, data_dir)
        .stage(TRANSACTIONS)
        .filter(
            (F.col("status") == "COMPLETED")
            & F.col("transaction_type").isin(*TRANSACTIONS.kinds)
        )
        .selectExpr(
            *partition_cols,
            *order_cols,
            "IF(transaction_type = 'DEPOSIT', amount, -amount) AS signed_amount",
        )
    )
    aggregates = {
        "lines_before": COUNT_PRECEDING,
        "opening": RunningAggregate("sum", "signed_amount"),
    }
    return with_running_aggregates(
        lines_df, partition_cols, order_cols, aggregates
    ).selectExpr(
        "transaction_id",
        *partition_cols,
        "booking_date",
        "lines_before + 1 AS line_no",
        "signed_amount",
        f"CAST(opening + signed_amount AS {TOTAL_TYPE}) AS balance",
    )


def daily_booking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by booking date and currency, with subtotals by status and by status and type."""
    daily_cols = ["booking_date", "currency"]
    detail_cols = [*daily_cols, "status", "transaction_type"]
    level_expr = """CASE WHEN grouping(status) = 1 THEN 'day'
                    WHEN grouping(transaction_type) = 1 THEN 'status' ELSE 'type' END"""
    return (
        read_layers(spark, data_dir)
        .stage(TRANSACTIONS)
        .groupingSets([daily_cols, [*daily_cols, "status"], detail_cols], *detail_cols)
        .agg(
            F.expr(level_expr).alias("total_level"),
            F.count("*").alias("transactions"),
            F.count_distinct("account_id").alias("accounts"),
            total("amount").alias("total_amount"),
        )
        .select("total_level", *detail_cols, "transactions", "accounts", "total_amount")
    )


def payment_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent, received and net totals of completed payments by account, execution date and currency."""
    legs_df = (
        read_layers(spark, data_dir)
        .stage(PAYMENTS)
        .filter("status = 'COMPLETED'")
        .selectExpr(
            "stack(2, debtor_account, amount, NULL, creditor_account, NULL, amount) AS (account_id, sent, received)",
            "execution_date",
            "currency",
        )
    )
    positions_df = legs_df.groupBy("account_id", "execution_date", "currency").agg(
        F.count("sent").alias("sent_count"),
        total("sent").alias("sent_amount"),
        F.count("received").alias("received_count"),
        total("received").alias("received_amount"),
    )
    return positions_df.withColumn(
        "net_amount", subtract_exact("received_amount", "sent_amount")
    )


def credit_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize credit volumes by type, status and currency, with the interest rate weighted by approved amount."""
    weight = F.expr(
        "IF(interest_rate IS NOT NULL AND approved_amount > 0, approved_amount, NULL)"
    )
    return (
        read_layers(spark, data_dir)
        .stage(CREDIT)
        .groupBy("credit_type", "status", "currency")
        .agg(
            F.count("*").alias("credits"),
            F.count_distinct("customer_id").alias("customers"),
            total("requested_amount").alias("requested_total"),
            F.sum("approved_amount").cast(TOTAL_TYPE).alias("approved_total"),
            (
                F.sum(weight * F.col("interest_rate")).cast("double") / F.sum(weight)
            ).alias("weighted_rate"),
            F.avg("term_months").alias("mean_term"),
        )
    )


def open_records_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize records with an open status by age band, in days as of the latest load date."""
    layers = read_layers(spark, data_dir)
    report_date = layers.stage_records().agg(F.to_date(F.max("loaded_at"))).scalar()
    open_df = union_all(
        layers.stage_records([e]).filter(F.col("status").isin(*e.open_statuses))
        for e in ENTITIES
    )
    band_expr = "CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END"
    return (
        open_df.withColumn("age", F.datediff(report_date, F.to_date("event_timestamp")))
        .groupBy("entity", "status", "currency", F.expr(band_expr).alias("age_band"))
        .agg(
            F.count("*").alias("records"),
            total("amount").alias("total_amount"),
            F.min("event_timestamp").alias("oldest_at"),
        )
    )

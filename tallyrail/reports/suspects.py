"""Reports that flag suspicious core records for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import PAYMENTS, TRANSACTIONS
from tallyrail.functions.money import TOTAL_TYPE
from tallyrail.functions.times import MINUTE_MICROS, micros_between
from tallyrail.operators.ordered import with_rolling_aggregates
from tallyrail.sources.layers import read_layers


def duplicate_payment_suspects(
    spark: SparkSession, data_dir: str, within_minutes: int = 10
) -> DataFrame:
    """Return active payments created at most ``within_minutes`` after one with the same accounts, amount and currency."""
    match_cols = ["debtor_account", "creditor_account", "amount", "currency"]
    order_cols = ["created_at", "payment_id"]
    active_df = (
        read_layers(spark, data_dir)
        .core(PAYMENTS)
        .filter("status NOT IN ('FAILED', 'CANCELLED')")
    )
    return (
        with_rolling_aggregates(
            active_df.select(*match_cols, *order_cols),
            match_cols,
            order_cols,
            1,
            {"previous": "last(struct(created_at, payment_id))"},
        )
        .withColumn("gap_micros", micros_between("previous.created_at", "created_at"))
        .filter(F.col("gap_micros") <= within_minutes * MINUTE_MICROS)
        .selectExpr(
            "payment_id",
            "previous.payment_id AS previous_payment_id",
            *match_cols,
            "gap_micros",
        )
    )


def flag_unusual_transactions(
    spark: SparkSession,
    data_dir: str,
    history: int = 50,
    least_history: int = 10,
    factor: int = 10,
) -> DataFrame:
    """Return transactions above ``factor`` times the rolling mean of prior amounts for the account and currency."""
    partition_cols = ["account_id", "currency"]
    order_cols = ["created_at", "transaction_id"]
    transactions_df = (
        read_layers(spark, data_dir)
        .core(TRANSACTIONS)
        .select(*partition_cols, *order_cols, "amount")
    )
    aggregates = {"history_rows": "count(*)", "history_total": "sum(amount)"}
    return (
        with_rolling_aggregates(
            transactions_df, partition_cols, order_cols, history, aggregates
        )
        .filter(F.col("history_rows") >= least_history)
        .filter(
            F.col("amount") * F.col("history_rows") > F.col("history_total") * factor
        )
        .selectExpr(
            "transaction_id",
            *partition_cols,
            "amount",
            "history_rows",
            f"CAST(history_total AS {TOTAL_TYPE})",
        )
    )

"""Graph analytics on completed payments between accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyrail.entities import PAYMENTS
from tallyrail.functions.times import utc
from tallyrail.operators.graphs import (
    find_connected_components,
    find_earliest_arrivals,
    page_rank,
)
from tallyrail.reports.lookups import DEFAULT_ACCOUNT
from tallyrail.sources.layers import read_layers


def payment_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into weakly connected components; small components are closed payment rings."""
    return find_connected_components(_links(spark, data_dir)).withColumnRenamed(
        "node", "account_id"
    )


def payment_account_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by payment count."""
    edges_df = _links(spark, data_dir).filter("source != target")
    return page_rank(edges_df, iterations, damping).withColumnRenamed(
        "node", "account_id"
    )


def trace_payment_reach(
    spark: SparkSession,
    data_dir: str,
    account: int = DEFAULT_ACCOUNT,
    start: datetime = utc("2025-12-01"),
) -> DataFrame:
    """Return accounts reachable by funds leaving ``account`` from ``start`` onward, with earliest arrival times."""
    return find_earliest_arrivals(_links(spark, data_dir), account, start).selectExpr(
        "node AS account_id",
        "arrival.at AS reached_at",
        "arrival.link_id AS via_payment_id",
    )


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    completed_df = (
        read_layers(spark, data_dir).core(PAYMENTS).filter("status = 'COMPLETED'")
    )
    return completed_df.selectExpr(
        "debtor_account AS source",
        "creditor_account AS target",
        "created_at AS at",
        "payment_id AS link_id",
    )

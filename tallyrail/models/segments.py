"""Segment accounts by transaction behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import TRANSACTIONS
from tallyrail.models.regression import with_features
from tallyrail.session import materialize, create_small_df
from tallyrail.sources.catalog import CORE
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Table

FEATURES = ("ln(transactions)", "mean_log_amount", "deposit_share", "withdrawal_share")

# Each feature is standardized as (value - mean) * factor; segment_means holds its scaled centroid value per segment.
SEGMENT_MODEL = Table(
    "account_segment_model",
    {
        "coordinate": "string",
        "mean": "double",
        "factor": "double",
        "segment_means": "array<double>",
    },
)


def segment_accounts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster accounts with k-means on transaction count, amount and type mix."""
    deployment = Installation.open(spark, data_dir, work_dir, [CORE[TRANSACTIONS]])
    accounts = materialize(
        build_account_profiles(deployment.layers().core(TRANSACTIONS))
    )
    scaling_params = _compute_scaling_params(accounts)
    if scaling_params[0]["mean"] is None:
        return accounts.withColumn("segment", F.lit(0))

    features_df = with_features(
        accounts,
        [
            f"({params['coordinate']} - {params['mean']!r}D) * {params['factor']!r}D"
            for params in scaling_params
        ],
    )
    # Unlike the block solver, the row solver handles having fewer distinct points than segments.
    model = KMeans(
        k=segments, seed=0, maxIter=50, tol=0.01, solver="row", predictionCol="segment"
    ).fit(features_df)
    centers_by_feature = zip(*(center.tolist() for center in model.clusterCenters()))
    rows = (
        {**params, "segment_means": means}
        for params, means in zip(scaling_params, centers_by_feature)
    )
    deployment.replace(
        SEGMENT_MODEL, create_small_df(spark, rows, SEGMENT_MODEL.schema)
    )
    return model.transform(features_df).drop("features")


def build_account_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each account's transaction count, mean log amount, and deposit and withdrawal shares."""
    return transactions.groupBy("account_id").agg(
        F.count("*").alias("transactions"),
        F.expr("avg(log1p(abs(amount)))").alias("mean_log_amount"),
        F.expr("avg(double(transaction_type = 'DEPOSIT'))").alias("deposit_share"),
        F.expr("avg(double(transaction_type = 'WITHDRAWAL'))").alias(
            "withdrawal_share"
        ),
    )


def _compute_scaling_params(accounts: DataFrame) -> list[dict]:
    """Compute parameters that scale each feature to zero mean and unit variance, or to 0 if it is constant."""
    moments = accounts.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}))" for c in FEATURES)
    ).first()
    return [
        {
            "coordinate": feature,
            "mean": mean,
            "factor": 1 / stddev if (stddev or 0) > 1e-12 else 0.0,
        }
        for feature, (mean, stddev) in zip(FEATURES, moments)
    ]

"""Credit decision models. Features use only the application's type, amount and term."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import CREDIT
from tallyrail.models.regression import (
    TRAINING_CUTOFF,
    report_error_metrics,
    score,
    build_amount_features,
    train,
    with_features,
)
from tallyrail.sources.catalog import CORE
from tallyrail.sources.layers import Installation

FEATURES = [
    *build_amount_features(CREDIT),
    "coalesce(log1p(abs(double(term_months))), 0D)",
    "double(term_months IS NULL)",
]


def predict_credit_approval(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict approval probability from the cutoff onward, using logistic regression on earlier applications."""
    deployment = Installation.open(spark, data_dir, work_dir, [CORE[CREDIT]])
    label_expr = "CASE WHEN status IN ('APPROVED', 'ACTIVE', 'CLOSED') THEN 1 WHEN status = 'REJECTED' THEN 0 END"
    scored_df = _train_and_score(
        deployment,
        "credit_approval",
        label_expr,
        cut,
        family="binomial",
        untrained=0.5,
        measure="mse",
    )
    return scored_df.selectExpr(
        "record_id AS credit_id", "label", "prediction AS probability"
    )


def estimate_credit_rate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate interest rates from the cutoff onward, using linear regression on earlier applications."""
    deployment = Installation.open(spark, data_dir, work_dir, [CORE[CREDIT]])
    scored_df = _train_and_score(
        deployment,
        "credit_rate",
        "interest_rate",
        cut,
        family="gaussian",
        untrained=0.0,
        measure="rmse",
    )
    return scored_df.selectExpr(
        "record_id AS credit_id", "interest_rate", "prediction AS estimated_rate"
    )


def with_baseline(applications: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``baseline``: the mean training label by credit type and whether the amount exceeds that type's mean.

    Only the declared types are looked up, so the broadcast tables have a few rows at most.
    """
    known_types_df = train_df.filter(F.col("kind").isin(*CREDIT.kinds))
    mean_amounts = known_types_df.groupBy("kind").agg(
        F.avg("amount").alias("mean_amount")
    )

    def with_amount_bucket(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(mean_amounts), "kind", "left").withColumn(
            "is_large", F.expr("amount > mean_amount")
        )

    bucket_means = (
        with_amount_bucket(known_types_df)
        .groupBy("kind", "is_large")
        .agg(F.avg("label").alias("cell_mean"))
    )
    global_mean = train_df.agg(F.avg("label")).scalar()
    joined_df = with_amount_bucket(applications).join(
        F.broadcast(bucket_means), ["kind", "is_large"], "left"
    )
    return joined_df.withColumn("baseline", F.coalesce("cell_mean", global_mean))


def _train_and_score(
    deployment: Installation,
    model_name: str,
    label_expr: str,
    cut: datetime,
    *,
    family: str,
    untrained: float,
    measure: str,
) -> DataFrame:
    applications = with_features(
        deployment.layers()
        .core_records([CREDIT])
        .withColumn("label", F.expr(label_expr)),
        FEATURES,
    )
    train_df = applications.filter(F.col("created_at") < cut).filter(
        "label IS NOT NULL"
    )
    train(deployment, model_name, train_df, family)
    scored_df = score(
        deployment,
        model_name,
        applications.filter(F.col("created_at") >= cut),
        untrained,
    )
    scored_df = scored_df.withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
    report_error_metrics(
        deployment, F.lit(model_name), with_baseline(scored_df, train_df), measure
    )
    return scored_df

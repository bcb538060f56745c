"""Payment failure prediction model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import PAYMENTS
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
from tallyrail.sources.warehouse import Table

MODEL = "payment_failure"
DEBTOR_ODDS = Table(
    "debtor_failure_odds", {"party_id": "bigint", "odds_factor": "double"}
)

# Prior variance of the log-odds of failure across debtors.
DEBTOR_VARIANCE = 0.5
MAX_LOG_ODDS_SHIFT = 4


def predict_payment_failure(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the failure probability of each payment from the cutoff onward.

    A logistic regression on method and amount gives the base odds. These are multiplied by
    a per-debtor factor, which is shrunk toward 1 when the debtor has little history.
    """
    deployment = Installation.open(spark, data_dir, work_dir, [CORE[PAYMENTS]])
    label = F.expr("CASE status WHEN 'FAILED' THEN 1 WHEN 'COMPLETED' THEN 0 END")
    payments = with_features(
        deployment.layers().core_records([PAYMENTS]).withColumn("label", label),
        build_amount_features(PAYMENTS),
    )
    train_df = payments.filter(F.col("created_at") < cut).filter("label IS NOT NULL")

    train(deployment, MODEL, train_df, "binomial")
    debtor_odds = deployment.replace(
        DEBTOR_ODDS, estimate_debtor_odds(score(deployment, MODEL, train_df, 0.5))
    )

    scored_df = (
        score(deployment, MODEL, payments.filter(F.col("created_at") >= cut), 0.5)
        .join(debtor_odds, "party_id", "left")
        .withColumn("failing", F.expr("prediction * coalesce(odds_factor, 1)"))
        .withColumn("prediction", F.expr("failing / (failing + (1 - prediction))"))
    )
    report_error_metrics(
        deployment, F.lit(MODEL), with_baseline(scored_df, train_df), "mse"
    )
    return scored_df.selectExpr(
        "record_id AS payment_id", "label", "prediction AS probability"
    )


def estimate_debtor_odds(scored_train_df: DataFrame) -> DataFrame:
    """Estimate each debtor's ``odds_factor`` from its payments, using one Newton step from a zero effect."""
    precision_expr = f"sum(prediction * (1 - prediction)) + 1 / {DEBTOR_VARIANCE}D"
    log_odds_shift = f"greatest(-{MAX_LOG_ODDS_SHIFT}, least({MAX_LOG_ODDS_SHIFT}, sum(label - prediction) / ({precision_expr})))"
    return scored_train_df.groupBy("party_id").agg(
        F.expr(f"exp({log_odds_shift}) AS odds_factor")
    )


def with_baseline(payments: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``baseline``: the training failure rate per declared method, falling back to the global rate."""
    known_methods_df = train_df.filter(F.col("kind").isin(*PAYMENTS.kinds))
    method_means = F.broadcast(
        known_methods_df.groupBy("kind").agg(F.avg("label").alias("method_mean"))
    )
    global_mean = train_df.agg(F.avg("label")).scalar()
    return payments.join(method_means, "kind", "left").withColumn(
        "baseline", F.coalesce("method_mean", global_mean)
    )

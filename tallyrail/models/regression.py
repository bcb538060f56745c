"""Shared helpers for the supervised models: features, training, persistence and error metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.entities import Entity
from tallyrail.functions.times import utc
from tallyrail.session import cached, repartition_if_small
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Table, Write

log = logging.getLogger(__name__)

TRAINING_CUTOFF = utc("2025-12-01")

MODEL_ERRORS = Table(
    "model_errors",
    {
        "model": "string",
        "measure": "string",
        "scored_rows": "bigint",
        "model_error": "double",
        "baseline_error": "double",
    },
    key=["model"],
)
_METRIC_EXPRS = {
    "mse": "avg(pow({}, 2))",
    "rmse": "sqrt(avg(pow({}, 2)))",
    "mae": "avg(abs({}))",
}


def build_amount_features(entity: Entity) -> list[str]:
    """Build SQL expressions for an intercept and a log-amount slope per record kind."""
    return [
        f"IF(kind = '{kind}', {value}, 0D)"
        for kind in entity.kinds
        for value in ("1D", "log1p(abs(amount))")
    ]


def with_features(records: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Assemble the SQL expressions into a ``features`` vector column."""
    return records.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )


def train(
    deployment: Installation, model_name: str, train_df: DataFrame, family: str
) -> None:
    """Fit ``label`` on ``features`` and save the result as the deployment's current version of the model.

    Each iteration aggregates small matrices, and a few iterations suffice. If the training
    set is empty or has one distinct label, a constant (None or that label) is stored instead.
    """
    with cached(
        repartition_if_small(train_df).selectExpr("double(label) AS label", "features")
    ) as rows:
        min_label, max_label = rows.selectExpr("min(label)", "max(label)").first()
        metadata = {"constant": min_label}
        if min_label != max_label:
            metadata = {"path": f"models/{model_name}/{uuid.uuid4().hex}"}
            model = GeneralizedLinearRegression(
                family=family, regParam=1e-6, tol=1e-3
            ).fit(rows)
            model.save(f"{deployment.root}/{metadata['path']}")
    deployment.commit(deployment.layers(), progress={f"model:{model_name}": metadata})


def score(
    deployment: Installation,
    model_name: str,
    rows: DataFrame,
    default_prediction: float,
) -> DataFrame:
    """Add ``prediction`` from the saved model, using ``default_prediction`` if it had no training data."""
    metadata = deployment.layers().progress[f"model:{model_name}"]
    if "path" in metadata:
        return GeneralizedLinearRegressionModel.load(
            f"{deployment.root}/{metadata['path']}"
        ).transform(rows)
    return rows.withColumn(
        "prediction",
        F.lit(
            default_prediction if metadata["constant"] is None else metadata["constant"]
        ),
    )


def report_error_metrics(
    deployment: Installation, model_name: Column, scored_df: DataFrame, metric: str
) -> None:
    """Store and log the error of ``prediction`` and ``baseline`` over rows with a non-null ``label``."""
    metrics_df = (
        scored_df.filter("label IS NOT NULL")
        .groupBy(model_name.alias("model"), F.lit(metric).alias("measure"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.expr(_METRIC_EXPRS[metric].format("prediction - label")).alias(
                "model_error"
            ),
            F.expr(_METRIC_EXPRS[metric].format("baseline - label")).alias(
                "baseline_error"
            ),
        )
    )
    with cached(metrics_df):
        for row in metrics_df.collect():
            log.info("%s", row.asDict())
        deployment.commit(deployment.layers(), [Write(MODEL_ERRORS, metrics_df)])

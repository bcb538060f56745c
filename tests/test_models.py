"""Tests that the models outperform simple baselines on holdout data without label leakage."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tallyrail.entities import CREDIT, ENTITIES, PAYMENTS, TRANSACTIONS
from tallyrail.models.credit import estimate_credit_rate, predict_credit_approval
from tallyrail.models.payments import predict_payment_failure
from tallyrail.models.regression import MODEL_ERRORS, TRAINING_CUTOFF
from tallyrail.models.segments import SEGMENT_MODEL, segment_accounts
from tallyrail.models.volume import FORECAST_CUTOFF, forecast_record_volume
from tallyrail.sources.catalog import CORE
from tallyrail.sources.layers import Installation
from tests.building import core_row
from tests.comparing import collect_rows
from tests.crowded import populate_edge_case_data

APPROVAL_LABELS = {"APPROVED": 1, "ACTIVE": 1, "CLOSED": 1, "REJECTED": 0}
SUPERVISED_MODELS = [
    (predict_credit_approval, CREDIT, lambda pdf: pdf.status.map(APPROVAL_LABELS)),
    (estimate_credit_rate, CREDIT, lambda pdf: pdf.interest_rate.astype(float)),
    (
        predict_payment_failure,
        PAYMENTS,
        lambda pdf: pdf.status.map({"FAILED": 1, "COMPLETED": 0}),
    ),
]


@pytest.mark.parametrize(("job", "entity", "label"), SUPERVISED_MODELS)
def test_holdout_error_is_below_baseline_and_reported(
    spark, samples, tmp_path, job, entity, label
):
    data_dir = samples / "sf0.1"
    pdf = pd.read_parquet(data_dir / f"{CORE[entity].name}.parquet").set_index(
        entity.id_column
    )
    pdf = pdf.assign(
        label=label,
        kind=pdf[entity.columns["kind"]],
        amount=pdf[entity.columns["amount"]].astype(float),
    )
    is_training = (pdf.created_at < TRAINING_CUTOFF) & pdf.label.notna()
    is_above_mean = pdf.amount > pdf.kind.map(
        pdf[is_training].groupby("kind").amount.mean()
    )
    group_key = pdf.kind + (is_above_mean.astype(str) if entity is CREDIT else "")
    baseline = group_key.map(pdf.label[is_training].groupby(group_key).mean())

    predictions = (
        job(spark, str(data_dir), str(tmp_path))
        .toPandas()
        .set_index(entity.id_column)
        .iloc[:, -1]
    )
    assert sorted(predictions.index) == sorted(
        pdf.index[pdf.created_at >= TRAINING_CUTOFF]
    )
    mean_squared_errors = [
        ((y_pred - pdf.label)[predictions.index] ** 2).mean()
        for y_pred in (predictions, baseline)
    ]
    assert mean_squared_errors[0] < mean_squared_errors[1]
    [metrics] = collect_rows(Installation(spark, str(tmp_path)).read(MODEL_ERRORS))
    power = 2 if metrics["measure"] == "rmse" else 1
    assert [
        metrics["model_error"] ** power,
        metrics["baseline_error"] ** power,
    ] == pytest.approx(mean_squared_errors)


@pytest.mark.parametrize(("job", "entity"), [case[:2] for case in SUPERVISED_MODELS])
def test_scores_ignore_holdout_labels_and_handle_small_samples_and_outliers(
    bank, job, entity
):
    def make_row(record_id: int, is_positive: bool, **overrides) -> dict:
        status = {CREDIT: ("REJECTED", "ACTIVE"), PAYMENTS: ("COMPLETED", "FAILED")}[
            entity
        ][is_positive]
        return core_row(
            entity,
            record_id,
            status=status,
            interest_rate=Decimal(is_positive),
            **overrides,
        )

    def compute_scores() -> list[float]:
        return [row[-1] for row in sorted(bank.run(job).collect())]

    outlier_fields = {
        entity.columns["kind"]: "UNSEEN",
        entity.columns["amount"]: Decimal("1e15"),
        "term_months": None,
    }
    holdout = {"created_at": TRAINING_CUTOFF}
    bank.add(
        CORE[entity],
        [
            make_row(1, True, **holdout),
            make_row(2, False, **holdout),
            make_row(3, True, **holdout, **outlier_fields),
        ],
    )
    assert compute_scores() == [0 if job is estimate_credit_rate else 0.5] * 3
    bank.add(CORE[entity], [make_row(4, True)])
    assert compute_scores() == [1] * 3
    bank.add(
        CORE[entity], [make_row(5, False, **{entity.columns["amount"]: Decimal(1)})]
    )
    first_score, second_score, outlier_score = compute_scores()
    assert 0.5 < first_score == second_score <= 1.01 and 0 <= outlier_score < 100


def test_forecast_outperforms_recent_mean(spark, samples):
    forecast_pdf = (
        forecast_record_volume(spark, str(samples / "sf0.1")).toArrow().to_pandas()
    )
    hours = pd.date_range(
        FORECAST_CUTOFF - timedelta(weeks=4), periods=6 * 168, freq="h"
    )
    for entity in ENTITIES:
        created_at = pd.read_parquet(
            samples / "sf0.1" / f"{CORE[entity].name}.parquet"
        ).created_at
        hourly_counts = (
            created_at.dt.floor("h")
            .value_counts()
            .reindex(hours, fill_value=0)
            .to_numpy()
            .reshape(6, 168)
        )
        entity_pdf = forecast_pdf[forecast_pdf.entity == entity.name].sort_values(
            "hour_start"
        )
        assert list(entity_pdf.hour_start) == list(hours[4 * 168 :]) and list(
            entity_pdf.actual
        ) == list(hourly_counts[4:].ravel())
        assert (entity_pdf.forecast - entity_pdf.actual).abs().mean() < np.abs(
            hourly_counts[4:] - hourly_counts[:4].mean(axis=0)
        ).mean()


def test_forecast_does_not_leak_data_past_cutoff(bank):
    bank.add(
        CORE[CREDIT],
        [core_row(CREDIT, 1, created_at=FORECAST_CUTOFF - timedelta(microseconds=1))],
    )
    initial_rows = collect_rows(
        bank.run(forecast_record_volume), "entity", "hour_start"
    )
    bank.add(CORE[CREDIT], [core_row(CREDIT, 2, created_at=FORECAST_CUTOFF)])
    assert collect_rows(bank.run(forecast_record_volume), "entity", "hour_start") == [
        {**initial_rows[0], "actual": 1},
        *initial_rows[1:],
    ]
    assert [hour for hour, row in enumerate(initial_rows) if row["forecast"]] == [
        167,
        335,
    ]


def test_forecast_trains_on_full_history(bank):
    ages = (timedelta(weeks=1), timedelta(weeks=60, hours=-5))
    bank.add(
        CORE[CREDIT],
        [
            core_row(CREDIT, i, created_at=FORECAST_CUTOFF - age)
            for i, age in enumerate(ages)
        ],
    )
    rows = collect_rows(bank.run(forecast_record_volume), "entity", "hour_start")
    assert [hour for hour, row in enumerate(rows) if row["forecast"]] == [
        0,
        5,
        168,
        173,
    ]
    assert rows[0]["forecast"] > rows[5]["forecast"]


def test_segmentation_finds_compact_clusters_and_saves_model(spark, samples, tmp_path):
    result_df = segment_accounts(spark, str(samples / "sf0.1"), str(tmp_path))
    accounts_pdf = result_df.toPandas().set_index("account_id").sort_index()
    txn_pdf = pd.read_parquet(samples / "sf0.1" / "core_transactions.parquet")
    txn_features = [
        np.log1p(txn_pdf.amount.astype(float).abs()),
        txn_pdf.transaction_type == "DEPOSIT",
        txn_pdf.transaction_type == "WITHDRAWAL",
    ]
    features = np.column_stack(
        [
            txn_pdf.groupby("account_id").size(),
            *(v.groupby(txn_pdf.account_id).mean() for v in txn_features),
        ]
    )
    np.testing.assert_allclose(accounts_pdf.drop(columns="segment"), features)
    features[:, 0] = np.log(features[:, 0])
    scaled_pdf = pd.DataFrame((features - features.mean(axis=0)) / features.std(axis=0))

    def compute_inertia(labels) -> float:
        return (
            ((scaled_pdf - scaled_pdf.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    segments = accounts_pdf.segment.to_numpy()
    centroids = scaled_pdf.groupby(segments).mean().to_numpy()
    nearest_segments = np.linalg.norm(
        scaled_pdf.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_segments == segments).mean() > 0.98
    assert compute_inertia(segments) < compute_inertia(
        [scaled_pdf[1] > 0, scaled_pdf[3] > 0]
    )
    model_rows = collect_rows(Installation(spark, str(tmp_path)).read(SEGMENT_MODEL))
    np.testing.assert_allclose(
        [row["mean"] for row in model_rows], features.mean(axis=0)
    )
    np.testing.assert_allclose(
        [row["segment_means"] for row in model_rows], centroids.T, atol=0.05
    )


def test_identical_accounts_share_a_segment(bank):
    bank.add(
        CORE[TRANSACTIONS], [core_row(TRANSACTIONS, i, account_id=i) for i in range(3)]
    )
    assert [row.segment for row in bank.run(segment_accounts).collect()] == [0, 0, 0]


@pytest.mark.parametrize(
    "job",
    [
        *(case[0] for case in SUPERVISED_MODELS),
        forecast_record_volume,
        segment_accounts,
    ],
)
def test_predictions_stay_in_range_for_extreme_amounts_and_terms(bank, job):
    populate_edge_case_data(bank)
    upper_bound = {
        predict_credit_approval: 1,
        predict_payment_failure: 1,
        segment_accounts: 3,
    }.get(job, 10_000)
    values = [row[-1] for row in bank.run(job).collect()]
    assert values and all(0 <= value <= upper_bound for value in values)

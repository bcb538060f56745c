"""Tests for the bidirectional GRU and language identification."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyrail.llm import gru, language_id
from tallyrail.llm.language_id import (
    predict_document_probabilities,
    identify_languages,
    train_language_model,
)
from tallyrail.llm.queries import language_predictions
from tests.llm.corpus import (
    LANGUAGES,
    collect_by_id,
    documents,
    prose,
    table,
    write_corpus,
)


@pytest.fixture
def network() -> gru.BidirectionalGRU:
    return gru.init_network(4, 3, np.random.default_rng(0), np.float64)


def test_gradients_match_finite_differences(network):
    token_ids = np.array(
        [[1, 2, 3, 1, 2, 0], [3, 3, 1, gru.PADDING_ID, gru.PADDING_ID, gru.PADDING_ID]]
    ).T
    labels = np.array([2, 0])
    rng = np.random.default_rng(1)
    for weight, gradient in zip(
        network.weights(),
        gru.compute_loss_and_gradients(network, token_ids, labels)[1],
        strict=True,
    ):
        perturbation = 1e-6 * rng.normal(size=weight.shape)
        losses = []
        for step in (1, -2, 1):
            weight += step * perturbation
            losses.append(gru.compute_loss_and_gradients(network, token_ids, labels)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding(network):
    def predict_second_position(*token_ids: int) -> np.ndarray:
        return gru.predict_position_probabilities(
            network, np.array(token_ids)[:, None]
        )[1, :, 0]

    assert predict_second_position(1, 2, 3, gru.PADDING_ID) == pytest.approx(
        predict_second_position(1, 2, 3)
    )
    assert predict_second_position(9, 2, 3) != pytest.approx(
        predict_second_position(1, 2, 3)
    ) and predict_second_position(1, 2, 9) != pytest.approx(
        predict_second_position(1, 2, 3)
    )


def test_model_scores_full_text_and_learns_rare_language(spark):
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 5
    labelled_df = documents(
        spark,
        [prose(i, 60, language) for i, language in enumerate(languages)],
        lang=languages,
    )
    sample_sizes = {
        language: len(excerpts)
        for language, excerpts in language_id._sample_excerpts_by_language(
            labelled_df, 60
        ).items()
    }
    assert (
        sample_sizes["cc"] == 5
        and 10 < sample_sizes["aa"] < 35
        and sum(sample_sizes.values()) <= 60
    )

    model = train_language_model(labelled_df, max_examples=60, steps=60)
    texts = [prose(1000, 8, language) for language in LANGUAGES]
    texts += [prose(1, 5000) + prose(2, 15_000, "cc"), "12 - 3", "", None]
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [language for language, _ in predictions] == [
        *LANGUAGES,
        "cc",
        "und",
        "und",
        "und",
    ]
    assert 0.65 < predictions[3][1] < 0.85 and [
        score for _, score in predictions[4:]
    ] == [0, 0, 0]
    assert predict_document_probabilities(
        model.network, [texts[0].encode()]
    ).max() == pytest.approx(predictions[0][1], abs=1e-3)


def test_held_out_accuracy_with_masked_labels(spark, samples, tmp_path):
    corpus = (
        pq.read_table(samples / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in corpus["doc_id"]
    ]
    masked_table = table(
        **{
            **corpus,
            "lang": [
                "xx" if is_held_out else language
                for is_held_out, language in zip(held_out_mask, corpus["lang"])
            ],
        }
    )
    predictions = collect_by_id(
        language_predictions(spark, write_corpus(tmp_path, documents=masked_table)),
        "held_out",
        "lang_pred",
    )
    assert [is_held_out for is_held_out, _ in predictions] == held_out_mask
    assert (
        np.mean(
            [
                predicted == language
                for (is_held_out, predicted), language in zip(
                    predictions, corpus["lang"]
                )
                if is_held_out
            ]
        )
        > 0.98
    )

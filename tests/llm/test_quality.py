"""Tests for the quality rules and classifier. The low-quality examples are synthetic."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyrail.llm import quality_classifier
from tallyrail.llm.quality_classifier import Ftrl, score_quality, train_quality_model
from tallyrail.llm.quality_rules import (
    apply_quality_rules,
    compute_base_metrics,
    fit_reference_profiles,
    jensen_shannon_distance,
)
from tallyrail.llm.queries import quality_rule_verdicts, quality_scores
from tests.llm.corpus import collect_by_id, documents, prose, table, words, write_corpus


def compute_reference_metrics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    tokens = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for j in range(5)
    }
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_base_metrics_match_reference_on_random_edge_cases():
    rng = Random(0)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "A ",
        "\n",
        " \n",
        "\r\n",
        "é😀",
        "\xa0",
        "\x1c",
        "\x0b",
        "#",
        "<|",
    ]
    for _ in range(500):
        text = "".join(
            rng.choices(parts[: rng.randint(4, len(parts))], k=rng.randrange(60))
        )
        assert compute_base_metrics(text.encode()) == compute_reference_metrics(
            text
        ), repr(text)


def test_base_rules_at_thresholds():
    def fails_rules(n_unique_words: int, repeated_phrase: str = "") -> bool:
        return compute_base_metrics(
            f"{repeated_phrase} {' '.join(map(str, range(n_unique_words)))} {repeated_phrase}".encode()
        ).failed

    assert [
        fails_rules(9),
        fails_rules(10),
        fails_rules(39, "a b c d e"),
        fails_rules(40, "a b c d e"),
    ] == [True, False, True, False]


def test_jensen_shannon_distance_matches_known_values():
    distribution = np.array([0.5, 0.5, 0])
    references = np.array([[0.5, 0.5, 0], [0, 0, 1], [0, 0.5, 0.5]])
    assert jensen_shannon_distance(distribution, references) == pytest.approx(
        [0, 1, 0.5**0.5]
    )


def test_reference_profiles_are_exact_and_only_outliers_are_rejected(spark):
    languages = ["aa", "bb"] * 40
    texts = [prose(i, 300, language) for i, language in enumerate(languages)]
    spam = " ".join(f"{word}$$$" for word in words(0, 300))
    profiles = fit_reference_profiles(
        documents(spark, [*texts, spam], lang=[*languages, "aa"])
    )
    counts = Counter(" ".join(texts[::2]).lower().replace(".", "").split())
    assert profiles.words[0, 1:] == pytest.approx(
        [count / counts.total() for _, count in counts.most_common(40)]
    )

    cases = {
        prose(100, 3000): True,
        prose(101, 60, "bb"): True,
        prose(102, 12).upper(): True,
        prose(103, 300).upper(): False,
        spam: False,
        " ".join(map(str, range(300))): False,
        " ".join(word for word in words(104, 900) if len(word) > 3): False,
        prose(105, 9): False,
    }
    results = collect_by_id(
        apply_quality_rules(documents(spark, list(cases)), profiles),
        "kept",
        "nearest_lang",
    )
    assert [passed for passed, _ in results] == list(cases.values())
    assert [language for _, language in results[:2]] == ["aa", "bb"]


@pytest.fixture(scope="module")
def sample_labels(samples) -> dict[int, int]:
    labels = pq.read_table(samples / "sf0.01" / "labels.parquet")
    return dict(zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist()))


def test_rules_agree_with_sample_labels(spark, samples, sample_labels):
    rows = (
        quality_rule_verdicts(spark, str(samples / "sf0.01"))
        .filter("NOT base_failed")
        .collect()
    )
    pass_rates = [
        np.mean([row.kept for row in rows if sample_labels.get(row.doc_id) == label])
        for label in (0, 1)
    ]
    assert pass_rates[0] < 0.15 and pass_rates[1] > 0.99


def test_held_out_accuracy_is_high_without_label_leakage(
    spark, samples, sample_labels, tmp_path
):
    held_out_ids = {
        doc_id for doc_id in sample_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    scores = sorted(quality_scores(spark, str(samples / "sf0.01")).collect())
    assert {
        row.doc_id for row in scores if row.held_out and row.doc_id in sample_labels
    } == held_out_ids
    assert (
        np.mean(
            [
                scores[doc_id].predicted == sample_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        > 0.95
    )

    flipped_labels = table(
        doc_id=sample_labels,
        quality=[label ^ (i in held_out_ids) for i, label in sample_labels.items()],
    )
    texts = pq.read_table(
        samples / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    )
    assert (
        sorted(
            quality_scores(
                spark, write_corpus(tmp_path, documents=texts, labels=flipped_labels)
            ).collect()
        )
        == scores
    )


def test_sharded_training_separates_classes(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SHARD_EXAMPLES", 50)
    corpus = documents(
        spark, [prose(i, 40, "aa" if i % 2 else "bb") for i in range(240)]
    )
    labels = spark.createDataFrame(
        table(doc_id=[*range(200), None, 0], quality=[0, 1] * 100 + [1, None])
    )
    scores = collect_by_id(
        score_quality(corpus, train_quality_model(corpus, labels)), "score"
    )
    assert max(scores[200::2]) < 0.3 and min(scores[201::2]) > 0.7


def test_single_ftrl_update_matches_manual_calculation():
    weights = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1).fit(
        [((np.array([5, 6]), np.array([1, 0.1])), 1)]
    )
    assert (
        weights[5] == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25))
        and np.count_nonzero(weights) == 1
    )

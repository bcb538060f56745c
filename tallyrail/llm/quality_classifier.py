"""Score document quality with logistic regression over hashed word n-grams, trained with FTRL.

Follow-the-regularised-leader (McMahan et al., 2013) is an online algorithm with per-feature
learning rates, and its L1 penalty keeps most weights at exactly 0. Examples are hash-partitioned
into shards of bounded size, one model is trained per shard in parallel, and the weights are averaged.
Scoring uses the sparse dot product of a document's features with those weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.columns import row_udf, encode_utf8
from tallyrail.llm.hashing import hash_ngrams, hash_words

FEATURE_BITS = 20
LONGEST_NGRAM = 2
MAX_EXAMPLES = 50_000
SHARD_EXAMPLES = 2500

# Matches a word or a run of punctuation.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")
_BIAS = 0
_REPETITION = 1
_FIRST_LENGTH = 2
_RESERVED = 64

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with a per-feature learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 6

    def fit(self, examples: Sequence[tuple[Features, float]]) -> np.ndarray:
        """Train on ``(features, label)`` pairs with labels between 0 and 1, and return the final weights."""
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z, n = np.zeros((2, 1 << FEATURE_BITS))
        for _ in range(self.epochs):
            for (indices, values), label in examples:
                z_prev, n_prev = z[indices], n[indices]
                weights = self._leader(z_prev, n_prev)
                gradient = (_logistic(weights @ values) - label) * values
                n[indices] = n_new = n_prev + np.square(gradient)
                z[indices] = (
                    z_prev
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_prev)) / self.alpha * weights
                )
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimizer: Ftrl = Ftrl(),
) -> np.ndarray:
    """Train on the documents that have ``labels`` (``doc_id``, ``quality`` 0 or 1) and return the weights.

    Samples at most ``max_examples`` labelled ids by hash and uses one full text per id.
    Null ids and null labels are dropped, and conflicting labels are averaged.
    If there are no examples, all weights are 0.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    n_shards = max(1, math.ceil(sampled_labels.count() / SHARD_EXAMPLES))
    texts = documents.select("doc_id", encode_utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("turn", F.xxhash64("text"))
    )
    shard_weights = examples.groupBy(F.pmod("turn", F.lit(n_shards))).applyInArrow(
        lambda shard: _train_shard(optimizer, shard),
        "feature bigint, weighted double, examples bigint",
    )
    totals = (
        shard_weights.groupBy("feature")
        .agg(F.sum("weighted"), F.sum("examples"))
        .toArrow()
    )
    indices, weighted_sums, example_counts = (
        column.to_numpy() for column in totals.columns
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[indices] = weighted_sums / example_counts.max(initial=1)
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1. Null or empty text uses only the bias and length features."""
    weights_broadcast = documents.sparkSession.sparkContext.broadcast(weights)

    def score_text(data: bytes) -> float:
        indices, values = features(data)
        return round(_logistic(weights_broadcast.value[indices] @ values), 6)

    return documents.withColumn("score", row_udf(score_text, "double")(encode_utf8()))


def features(data: bytes) -> Features:
    """Return a text's sparse feature vector as ``(indices, values)``.

    An n-gram's value is the square root of its relative frequency. Three extra features are
    the bias, a log-scale length bucket, and the fraction of highest-order n-grams that
    duplicate an earlier one, which detects repetition even of words unseen in training.
    """
    tokens = hash_words(_TOKEN_PATTERN.findall(data))
    ngrams_by_order = [
        (hash_ngrams(tokens, order) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        for order in range(1, LONGEST_NGRAM + 1)
    ]
    longest_ngrams = np.sort(ngrams_by_order[-1])
    dup_ratio = np.count_nonzero(longest_ngrams[1:] == longest_ngrams[:-1]) / max(
        len(longest_ngrams), 1
    )
    indices, counts = np.unique(
        np.maximum(np.concatenate(ngrams_by_order), _RESERVED), return_counts=True
    )
    return (
        np.concatenate(
            (
                [_BIAS, _REPETITION, _FIRST_LENGTH + len(tokens).bit_length() // 2],
                indices,
            ),
            dtype=np.int32,
        ),
        np.concatenate(([1, dup_ratio, 0.3], np.sqrt(counts / max(counts.sum(), 1)))),
    )


def _train_shard(optimizer: Ftrl, shard: pa.Table) -> pa.Table:
    """Train on one shard and return its weights scaled by its example count.

    The bias row is always emitted, so summing it across shards gives the total example count.
    """
    shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
    examples = [
        (features(text.as_py()), label.as_py())
        for text, label in zip(shard["text"], shard["label"])
    ]
    weighted = optimizer.fit(examples) * len(examples)
    indices = np.union1d(np.flatnonzero(weighted), [_BIAS])
    return pa.table(
        {
            "feature": indices,
            "weighted": weighted[indices],
            "examples": np.full(len(indices), len(examples)),
        }
    )


def _logistic(logit: float) -> float:
    return (1 + math.tanh(logit / 2)) / 2

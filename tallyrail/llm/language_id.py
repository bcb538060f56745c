"""Identify languages with a byte-level bidirectional GRU.

The network classifies every byte of a text, and the probabilities are mean-pooled per
document. Texts are split into segments of ``SEGMENT_BYTES``, each with a fresh hidden state,
so that hundreds of segments can be batched together regardless of document length.

The network can only predict languages it was trained on. To detect other languages, use
trigram coverage: the fraction of a text's byte trigrams that are common in the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.columns import batch_udf, row_udf, encode_utf8, expand_struct
from tallyrail.llm.gru import (
    PADDING_ID,
    BidirectionalGRU,
    init_network,
    predict_position_probabilities,
    train,
)

UNDETERMINED = "und"
MAX_EXAMPLES = 8000
MAX_LANGUAGES = 1000
EXCERPT_CHARACTERS = 512
SEGMENT_BYTES = 128

_INFERENCE_BATCH_SIZE = 768
_TRAINING_SNIPPET_BYTES = 48
_TRAINING_BATCH_SIZE = 64
_COMMON_TRIGRAM_COVERAGE = 0.9
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


class LanguageModel(NamedTuple):
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    network: BidirectionalGRU


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` using backpropagation through time.

    Training uses at most ``max_examples`` documents, sampled by text hash and roughly balanced
    across languages, with one excerpt per document at a pseudorandom offset. Rows with a null
    language or no letters are ignored; if no rows remain, the model has no languages.
    Increase ``hidden_size`` and ``steps`` when training on dozens of languages.
    """
    excerpts = _sample_excerpts_by_language(
        labelled_df.select("lang", "text").filter("lang IS NOT NULL"), max_examples
    )
    rng = np.random.default_rng(seed)
    network = init_network(hidden_size, len(excerpts), rng)
    if len(excerpts) > 1:
        train(network, _generate_training_batches(list(excerpts.values()), rng), steps)
    return LanguageModel(tuple(excerpts), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its probability as ``score``, breaking ties alphabetically.

    Texts without letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    """
    predict_udf = batch_udf(partial(_predict, model), "lang_pred string, score double")
    return expand_struct(
        documents,
        predict_udf(F.when(has_letter(), encode_utf8()).otherwise(F.lit(b""))),
    )


def fit_trigram_profiles(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> dict[str, np.ndarray]:
    """Return the common trigrams for each ``lang``, using the same excerpts as model training."""
    excerpts = _sample_excerpts_by_language(
        labelled_df.select("lang", "text").filter("lang IS NOT NULL"), max_examples
    )
    return {
        language: _select_common_trigrams(samples)
        for language, samples in excerpts.items()
    }


def add_trigram_coverage(
    predictions_df: DataFrame, usual: Mapping[str, np.ndarray]
) -> DataFrame:
    """Add ``familiarity``, the fraction of a text's trigrams in its ``lang_pred`` profile, or 0 if there are none."""
    coverage_udf = row_udf(partial(_compute_trigram_coverage, usual), "double")
    return predictions_df.withColumn(
        "familiarity", coverage_udf(encode_utf8(), "lang_pred")
    )


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict_document_probabilities(
    network: BidirectionalGRU, texts: Sequence[bytes]
) -> np.ndarray:
    """Return each text's class probabilities averaged over its bytes, or zeros for an empty text."""
    lengths = np.array([len(text) for text in texts], np.int64)
    segment_counts = -(-lengths // SEGMENT_BYTES)
    segments = np.full(segment_counts.sum() * SEGMENT_BYTES, PADDING_ID, np.int16)
    for text, start in zip(
        texts, ((np.cumsum(segment_counts) - segment_counts) * SEGMENT_BYTES).tolist()
    ):
        segments[start : start + len(text)] = np.frombuffer(text, np.uint8)
    segments = segments.reshape(-1, SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), segment_counts)

    probability_sums = np.zeros((len(texts), len(network.bias)))
    for batch_start in range(0, len(segments), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        probabilities = predict_position_probabilities(
            network, np.ascontiguousarray(segments[batch].T, np.intp)
        )
        np.add.at(probability_sums, text_indices[batch], probabilities.sum(axis=0).T)
    return probability_sums / np.maximum(lengths, 1)[:, None]


def _predict(model: LanguageModel, texts: Sequence[bytes]) -> list[tuple[str, float]]:
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    # Round because the last digits of single-precision results vary with batch composition.
    probabilities = predict_document_probabilities(model.network, texts).round(4)
    predictions = zip(
        texts, probabilities.argmax(axis=1).tolist(), probabilities.max(axis=1).tolist()
    )
    return [
        (model.languages[index] if text else UNDETERMINED, score)
        for text, index, score in predictions
    ]


def _extract_trigrams(text: bytes) -> np.ndarray:
    """Return the byte trigrams centred on each letter as sorted integers. All non-ASCII bytes count as letters."""
    byte_ids = np.frombuffer(
        b" " + text.translate(_LETTERS_ONLY) + b" ", np.uint8
    ).astype(np.int32)
    trigrams = byte_ids[:-2] << 16 | byte_ids[1:-1] << 8 | byte_ids[2:]
    return np.sort(trigrams[byte_ids[1:-1] != ord(" ")])


def _select_common_trigrams(excerpts: Sequence[bytes]) -> np.ndarray:
    """Select the trigrams with the highest document frequency, to keep mislabelled noise out of the profile.

    Trigrams found in just one excerpt are kept only when the sample is so small that they form the majority.
    """
    trigrams, doc_freqs = np.unique(
        np.concatenate([np.unique(_extract_trigrams(excerpt)) for excerpt in excerpts]),
        return_counts=True,
    )
    min_freq, median_freq = np.quantile(
        np.repeat(doc_freqs, doc_freqs),
        [1 - _COMMON_TRIGRAM_COVERAGE, 0.5],
        method="lower",
    )
    return trigrams[doc_freqs >= max(min_freq, min(median_freq, 2))]


def _compute_trigram_coverage(
    usual: Mapping[str, np.ndarray], text: bytes, language: str
) -> float:
    trigrams = _extract_trigrams(text)
    profile = usual.get(language)
    if profile is None or not len(trigrams):
        return 0.0
    return np.count_nonzero(
        profile.take(profile.searchsorted(trigrams), mode="clip") == trigrams
    ) / len(trigrams)


def _sample_excerpts_by_language(
    labelled_df: DataFrame, max_examples: int
) -> dict[str, list[bytes]]:
    language_counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values")
    if not language_counts:
        return {}
    language_row_count = F.create_map(
        *(F.lit(value) for row in language_counts for value in row)
    )[F.col("lang")]
    # Approximate each row's rank within its language, ordered by text hash.
    approx_rank = (
        F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40) * language_row_count
    )
    start_expr = f"int(pmod(xxhash64(text, 1), greatest(length(text) - {EXCERPT_CHARACTERS}, 0) + 1)) + 1"
    sampled_df = labelled_df.withColumn("place", approx_rank).filter(
        (F.col("place") < max_examples / len(language_counts)) & has_letter()
    )
    sampled_df = sampled_df.selectExpr(
        "place",
        "lang",
        f"binary(substring(text, {start_expr}, {EXCERPT_CHARACTERS})) AS excerpt",
    )
    excerpts: dict[str, list[bytes]] = {}
    for _, language, excerpt in sampled_df.orderBy(*sampled_df.columns).take(
        max_examples
    ):
        excerpts.setdefault(language, []).append(bytes(excerpt))
    return dict(sorted(excerpts.items()))


def _generate_training_batches(
    excerpts: Sequence[Sequence[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random snippets, sampling languages uniformly. Some are very short, to cover short texts."""
    while True:
        labels = rng.integers(len(excerpts), size=_TRAINING_BATCH_SIZE)
        lengths = np.minimum(
            rng.integers(4, 3 * _TRAINING_SNIPPET_BYTES, _TRAINING_BATCH_SIZE),
            _TRAINING_SNIPPET_BYTES,
        )
        byte_ids = np.full(
            (_TRAINING_SNIPPET_BYTES, _TRAINING_BATCH_SIZE), PADDING_ID, np.intp
        )
        for column, label, length, (excerpt_frac, offset_frac) in zip(
            byte_ids.T, labels, lengths, rng.random((_TRAINING_BATCH_SIZE, 2))
        ):
            excerpt = excerpts[label][int(excerpt_frac * len(excerpts[label]))]
            snippet = excerpt[int(offset_frac * max(len(excerpt) - length, 0)) :][
                :length
            ]
            column[: len(snippet)] = np.frombuffer(snippet, np.uint8)
        yield byte_ids, labels

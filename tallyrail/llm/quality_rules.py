"""Assess document quality by comparing character and word distributions with per-language profiles.

A *reference profile* is fitted for each language in the corpus: the relative frequencies of the
character classes and of the most common words, with one extra bin for all other words. A document's
two histograms are compared with each profile by Jensen-Shannon distance, which ranges from 0 to 1.
It passes if both are close to any one language, so an incorrect ``lang`` does not get it rejected.

Sampling noise alone puts short texts far from any distribution. Each threshold is therefore
widened by the noise expected at the text's length, and a check is skipped below its minimum length.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrail.llm.columns import pieces, row_udf, encode_utf8, expand_struct
from tallyrail.llm.hashing import hash_ngrams, hash_words
from tallyrail.llm.language_id import MAX_LANGUAGES, UNDETERMINED

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COMMON_WORDS = 40
MAX_REFERENCE_SYMBOLS_PER_WORD = 0.1
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "exclamation",
    "joiner",
    "symbol",
)

_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, nearest_lang string, character_distance double, word_distance double, kept boolean"""
_PUNCTUATION_TO_SPACE = bytes.maketrans(b'.,;:?!"()[]', b" " * 11)
_MAX_COUNTED_WORDS = 400_000


@dataclass(frozen=True)
class DistanceThresholds:
    """Maximum distances for long texts, minimum lengths for each check, and the sampling noise multiplier."""

    character_distance: float = 0.18
    word_distance: float = 0.33
    min_characters: int = 200
    min_words: int = 50
    noise_allowance: float = 3.0


class ReferenceProfiles(NamedTuple):
    """Character and word distributions, one row per language; ``word_places`` holds ``vocabulary`` indices."""

    languages: tuple[str, ...]
    characters: np.ndarray
    words: np.ndarray
    word_places: np.ndarray
    vocabulary: Mapping[bytes, int]


class BaseMetrics(NamedTuple):
    """Document metrics that need no reference profile. Words are split on ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        return (
            self.n_words < MIN_WORDS
            or 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        )


def fit_reference_profiles(
    documents: DataFrame, n_common_words: int = COMMON_WORDS
) -> ReferenceProfiles:
    """Fit a reference profile for each ``lang`` from exact counts over its plain-prose documents.

    A document counts as plain prose if it passes the base rules and has few symbols. A null
    ``lang`` is treated as ``und``. Ties in word frequency are broken by byte order.
    """
    texts = documents.select(
        encode_utf8().alias("text"),
        F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"),
    )
    partial_counts = texts.mapInArrow(
        _count_partition, "lang string, is_word boolean, item binary, count bigint"
    )
    totals = partial_counts.groupBy("lang", "is_word", "item").agg(
        F.sum("count").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang", "is_word").orderBy(F.desc("count"), "item")
    )
    top_k = max(n_common_words + 1, len(CHARACTER_CLASSES))
    top_items = (
        totals.withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
        .take(2 * top_k * MAX_LANGUAGES + 1)
    )
    languages = tuple(sorted({row.lang for row in top_items}))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values")

    char_counts = np.zeros((len(languages), len(CHARACTER_CLASSES)))
    word_counts = np.zeros((len(languages), n_common_words + 1))
    # The empty word never occurs in text. It is a sentinel for the total count, so it ranks first, and pads unused slots.
    word_ids = np.zeros(word_counts.shape, np.intp)
    vocabulary = {b"": 0}
    for language, is_word, item, count, rank in top_items:
        row = languages.index(language)
        if not is_word:
            char_counts[row, item[0]] = count
        elif rank <= n_common_words + 1:
            word_counts[row, rank - 1], word_ids[row, rank - 1] = (
                count,
                vocabulary.setdefault(bytes(item), len(vocabulary)),
            )
    word_counts[:, 0] -= word_counts[:, 1:].sum(axis=1)
    return ReferenceProfiles(
        languages,
        _normalize_counts(char_counts),
        _normalize_counts(word_counts),
        word_ids,
        vocabulary,
    )


def apply_quality_rules(
    documents: DataFrame,
    references: ReferenceProfiles,
    limits: DistanceThresholds = DistanceThresholds(),
) -> DataFrame:
    """Add the :class:`BaseMetrics` columns, ``base_failed``, ``nearest_lang``, both distances to it, and ``kept``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null or empty
    text) or if over ``MAX_REPEAT_PERCENT`` percent of its words are in repeated n-grams. With no
    words or no reference profiles, the language and distances are null and only the base rules apply.
    """
    return expand_struct(
        documents,
        row_udf(partial(_evaluate_document, references, limits), _RESULT_SCHEMA)(
            encode_utf8()
        ),
    )


def compute_base_metrics(data: bytes) -> BaseMetrics:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return BaseMetrics(
        len(words),
        len(data.translate(None, b" \t\n\v\f\r").decode(errors="replace")),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(words),
    )


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the square root of the base-2 Jensen-Shannon divergence between distributions along the last axis."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(distribution * np.log2(distribution + 1e-300)).sum(axis=-1)

    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _evaluate_document(
    references: ReferenceProfiles, limits: DistanceThresholds, data: bytes
) -> tuple:
    metrics = compute_base_metrics(data)
    if not metrics.n_words or not references.languages:
        return *metrics, metrics.failed, None, None, None, not metrics.failed

    def scale_distances(
        distances: np.ndarray, limit: float, length: int, min_length: int, n_bins: int
    ) -> np.ndarray:
        """Divide distances by the noise-adjusted threshold, or by 1 for texts shorter than ``min_length``."""
        noise = (n_bins - 1) / (8 * np.log(2) * max(length, 1))
        return distances / np.sqrt(
            limit**2 + limits.noise_allowance * noise if length >= min_length else 1
        )

    char_counts = _count_character_classes(data)
    words = _tokenize_words(data)
    char_distances = jensen_shannon_distance(
        _normalize_counts(char_counts), references.characters
    )
    word_distances = jensen_shannon_distance(
        _normalize_counts(_count_words(words, references)), references.words
    )
    max_ratios = np.maximum(
        scale_distances(
            char_distances,
            limits.character_distance,
            char_counts.sum(),
            limits.min_characters,
            len(char_counts),
        ),
        scale_distances(
            word_distances,
            limits.word_distance,
            len(words),
            limits.min_words,
            references.words.shape[1],
        ),
    )
    nearest = max_ratios.argmin()
    distances = (
        round(float(distance[nearest]), 6)
        for distance in (char_distances, word_distances)
    )
    return (
        *metrics,
        metrics.failed,
        references.languages[nearest],
        *distances,
        bool(not metrics.failed and max_ratios[nearest] <= 1),
    )


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial character-class and word counts per language, flushing when the counters grow large."""
    counts: defaultdict[tuple[str, bool], Counter[bytes]] = defaultdict(Counter)

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            (language, is_word), counter = counts.popitem()
            keys = {
                "lang": pa.repeat(language, len(counter)),
                "is_word": pa.repeat(is_word, len(counter)),
            }
            yield pa.record_batch(
                {
                    **keys,
                    "item": pa.array(list(counter), pa.binary()),
                    "count": list(counter.values()),
                }
            )

    for texts, languages in (batch.columns for batch in batches):
        for chunk in pieces(texts):
            for data, language in zip(
                texts[chunk].to_pylist(), languages[chunk].to_pylist()
            ):
                metrics = compute_base_metrics(data)
                if (
                    not metrics.failed
                    and metrics.n_symbols
                    <= MAX_REFERENCE_SYMBOLS_PER_WORD * metrics.n_words
                ):
                    words = _tokenize_words(data)
                    counts[language, True].update(words)
                    counts[language, True][b""] += len(words)
                    counts[language, False].update(
                        {
                            bytes([i]): n
                            for i, n in enumerate(
                                _count_character_classes(data).tolist()
                            )
                        }
                    )
            if sum(map(len, counts.values())) > _MAX_COUNTED_WORDS:
                yield from flush_counts()
    yield from flush_counts()


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    ngram_hashes = hash_ngrams(hash_words(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(ngram_hashes), mode="clip")
        == ngram_hashes
    )
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _tokenize_words(data: bytes) -> list[bytes]:
    return data.lower().translate(_PUNCTUATION_TO_SPACE).split()


def _count_words(words: list[bytes], references: ReferenceProfiles) -> np.ndarray:
    """Return a histogram of each language's common words, with all other words counted in column 0."""
    word_ids = np.fromiter(filter(None, map(references.vocabulary.get, words)), np.intp)
    counts = np.bincount(word_ids, minlength=len(references.vocabulary))[
        references.word_places
    ]
    counts[:, 0] = len(words) - counts.sum(axis=1)
    return counts


def _count_character_classes(data: bytes) -> np.ndarray:
    code_points = np.frombuffer(
        data.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    return np.bincount(
        _CLASS_BY_CODE_POINT.take(code_points, mode="clip"),
        minlength=len(CHARACTER_CLASSES),
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in ".,;:?¿…。、，：？،؟।":
        return "stop"
    if character in "!¡！":
        return "exclamation"
    category = unicodedata.category(character)
    if character in "'\"" or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
        return "joiner"
    fallback_class = {"L": "caseless", "M": "caseless", "N": "digit"}.get(
        category[0], "symbol"
    )
    return {"Ll": "lower", "Lu": "upper"}.get(category, fallback_class)


# Code points beyond the Basic Multilingual Plane, mostly emoji, are clipped to U+FFFF and classified as symbols.
_CLASS_BY_CODE_POINT = np.array(
    [
        CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
        for code_point in range(0x10000)
    ],
    np.uint8,
)

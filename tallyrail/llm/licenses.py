"""Detect licence statements with prioritized pattern rules (:mod:`license_rules`).

Text is normalized to lowercase, single-spaced words, so punctuation, comment markers and
line breaks do not affect matching. Only rules with a keyword present in the text are
evaluated. Detections are then resolved in descending order of priority and length. A detection
is suppressed if an accepted detection contains it, or overlaps it with a higher priority.
For example, the Lesser General Public License is not also detected as the General Public License.

A few *base phrases* are counted wherever they occur, and their labels are never suppressed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyrail.llm.columns import row_udf, encode_utf8, expand_struct
from tallyrail.llm.license_rules import BASE_PHRASE_RULES, MAX_PRIORITY, RULES, Rule

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_DETECTIONS_SCHEMA = (
    "array<struct<first_word bigint, n_words bigint, priority int, label string>>"
)
_RESULT_SCHEMA = f"n_words bigint, base_places {_DETECTIONS_SCHEMA}, detections {_DETECTIONS_SCHEMA}, labels array<string>, score double"


class Detection(NamedTuple):
    """A rule match, located by its zero-based word offset and length in words."""

    first_word: int
    n_words: int
    priority: int
    label: str | None


class RuleMatcher:
    """Match text against compiled rules indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = [
            (rule, re.compile(f" (?:{rule.pattern})(?= )".encode())) for rule in rules
        ]
        self._by_keyword: dict[bytes, list[int]] = defaultdict(list)
        for index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._by_keyword[keyword.encode()].append(index)
        self._keywords = frozenset(self._by_keyword)

    def detect(self, words: Sequence[bytes]) -> Iterator[Detection]:
        """Yield all matches in rule order."""
        rule_indices = sorted(
            {
                index
                for keyword in self._keywords.intersection(words)
                for index in self._by_keyword[keyword]
            }
        )
        normalized_text = b" %b " % b" ".join(words) if rule_indices else b""
        for rule, pattern in (self._rules[index] for index in rule_indices):
            byte_offset = word_offset = 0
            for match in pattern.finditer(normalized_text):
                word_offset = word_offset + normalized_text.count(
                    b" ", byte_offset, match.start()
                )
                byte_offset = match.start()
                yield Detection(
                    word_offset, match[0].count(b" "), rule.priority, rule.label
                )


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``base_places`` and unsuppressed ``detections`` (both in text order), ``labels`` and ``score``.

    Labels are deduplicated and sorted. The score is the highest matched priority divided by
    ``MAX_PRIORITY``. Texts with no matches, including null or empty texts, score 0.
    """
    base_matcher = RuleMatcher(BASE_PHRASE_RULES)
    matcher = RuleMatcher(rules)

    def scan_text(data: bytes) -> tuple:
        words = tokenize_words(data)
        base_detections = sorted(base_matcher.detect(words))
        detections = resolve_detections(matcher.detect(words))
        all_detections = [*base_detections, *detections]
        score = (
            max((detection.priority for detection in all_detections), default=0)
            / MAX_PRIORITY
        )
        return (
            len(words),
            base_detections,
            detections,
            sorted({detection.label for detection in all_detections}),
            score,
        )

    return expand_struct(documents, row_udf(scan_text, _RESULT_SCHEMA)(encode_utf8()))


def tokenize_words(data: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    return data.translate(_NORMALIZATION_TABLE).split()


def resolve_detections(detections: Iterable[Detection]) -> list[Detection]:
    """Resolve overlaps and return the remaining labelled detections in text order. Input order breaks ties."""
    accepted: list[Detection] = []
    accepted_by_offset: dict[int, list[Detection]] = defaultdict(list)
    for candidate in sorted(
        detections, key=lambda detection: (-detection.priority, -detection.n_words)
    ):
        span = range(candidate.first_word, candidate.first_word + candidate.n_words)
        overlapping = (
            other for word_offset in span for other in accepted_by_offset[word_offset]
        )
        if not any(
            other.priority > candidate.priority or _contains(other, span)
            for other in overlapping
        ):
            accepted.append(candidate)
            for word_offset in span:
                accepted_by_offset[word_offset].append(candidate)
    return sorted(detection for detection in accepted if detection.label)


def _contains(detection: Detection, span: range) -> bool:
    return (
        detection.first_word <= span.start
        and span.stop <= detection.first_word + detection.n_words
    )

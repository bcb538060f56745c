"""Tests for license detection, using synthetic license notices."""

from __future__ import annotations

import re
from random import Random

import pytest

from tallyrail.llm.license_rules import RULES
from tallyrail.llm.licenses import (
    Detection,
    RuleMatcher,
    resolve_detections,
    tokenize_words,
)
from tallyrail.llm.queries import license_findings
from tests.llm.corpus import collect_by_id, table, write_corpus

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted if the notice is
    in the materials provided with the distribution."""
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License,\n * Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "the GNU Affero General Public License, version 3": ["agpl-3.0"],
    """the GNU General Public License as published by the Free Software Foundation; either version 2 of the
        License, or (at your option) any later version""": [
        "gpl-2.0-or-later"
    ],
    "GPLv3, or else the MIT licence": ["gpl-3.0", "mit"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-NoDerivatives 4.0 International": ["cc-by-nd-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    f"{BSD} 3. Neither the name of the owner": ["bsd-3-clause"],
    f"{BSD} THIS SOFTWARE IS PROVIDED AS IS": ["bsd-2-clause"],
    "Copyright (c) 2021. Tous droits réservés.": ["copyright", "reserved"],
    "This is not licensed under the MIT License.": [],
    "Er kam mit einem Apache und der Lizenz, to submit license fees.": [],
}


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_keeps_only_most_specific_match(notice):
    assert [
        detection.label
        for detection in resolve_detections(
            RuleMatcher(RULES).detect(tokenize_words(notice.encode()))
        )
    ] == NOTICES[notice]


def test_rule_count_uniqueness_and_keyword_consistency():
    assert len(set(RULES)) == len(RULES) > 250
    for rule in RULES:
        assert all(keyword[:3] in rule.pattern for keyword in rule.keywords), rule


def test_priority_overrides_length_and_equal_priorities_may_overlap():
    long = Detection(0, 5, 60, "long")
    nested = Detection(1, 2, 60, "inner")
    high_priority = Detection(4, 1, 80, "strong")
    overlapping = Detection(3, 4, 60, "crossing")
    negation = Detection(0, 1, 95, None)
    assert resolve_detections([nested, long, overlapping]) == [long, overlapping]
    assert resolve_detections([nested, long, high_priority]) == [nested, high_priority]
    assert resolve_detections([long, negation]) == []


def test_base_findings_match_reference_on_random_texts(spark, tmp_path):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    parts = [
        *phrases,
        "CC",
        "BY",
        "Lesser General",
        "PUBLIC_LICENSE",
        "all",
        "rights\nreserved",
        "é",
        "1",
    ]
    rng = Random(0)
    parts = [
        part + separator for part in parts for separator in (" ", " ", "-", "", "\xa0")
    ]
    texts = ["".join(rng.choices(parts, k=n % 12)) for n in range(300)]

    def compute_expected_findings(text: str) -> tuple:
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        ngrams = (
            (i, " ".join(tokens[i : i + width]))
            for i in range(len(tokens))
            for width in (2, 3)
        )
        matches = {i: phrases[ngram] for i, ngram in ngrams if ngram in phrases}
        labels = ",".join(sorted(set(matches.values())))
        return (
            len(tokens),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    result = license_findings(
        spark, write_corpus(tmp_path, documents=table(doc_id=range(300), text=texts))
    )
    rows = collect_by_id(
        result,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    assert [row[:5] for row in rows] == list(map(compute_expected_findings, texts))
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, base_labels, labels, _ in rows
    )
    assert any("gpl,lgpl" in labels for *_, labels, _ in rows)
    assert all((score > 0) == bool(labels) for *_, labels, score in rows)

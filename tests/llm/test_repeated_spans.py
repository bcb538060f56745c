"""Tests for repeated span removal against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

import pytest

from tallyrail.llm import repeated_spans
from tallyrail.llm.queries import repeated_span_removal
from tallyrail.llm.repeated_spans import remove_repeated_spans, sample_suffixes
from tallyrail.scratch import ScratchSpace
from tests.llm.corpus import collect_by_id, documents, prose, table, write_corpus


def brute_force_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def test_repeats_at_and_around_length_threshold(spark, tmp_path):
    passage = prose(1, 400)
    other_passage = prose(2, 400, "bb")
    texts = [
        None,
        "",
        passage[:399],
        passage[:399],
        "z" * 400,
        "y" * 401,
        "Éa " * 500 + prose(3, 90),
        other_passage,
        other_passage,
    ]
    for i, length in enumerate((399, 400, 401)):
        shared = prose(50 + i, 90)[:length]
        texts += [
            f"{prose(10 * i + variant, 80)}{variant}{shared}{variant}{prose(variant + 7 * i + 99, 5)}"
            for variant in (4, 5)
        ]
    # Each half is duplicated in another document, but no window spanning the midpoint is.
    texts += [
        passage[500:1100],
        passage[500:850] + "#" + prose(60, 50),
        prose(61, 50) + "#" + passage[750:1100],
    ]
    texts += [
        f"{prose(70 + i, 3 * i)} {passage[1200 + 9 * i : 1900 - 7 * i]} {prose(170 + i, 40)}"
        for i in range(25)
    ]
    texts += [
        f"{prose(5, 100)} and again {prose(5, 100)}",
        prose(6, 14_000) + other_passage[100:600],
    ]

    result = repeated_span_removal(
        spark,
        write_corpus(tmp_path, documents=table(doc_id=range(len(texts)), text=texts)),
    )
    assert collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256") == [
        (
            len((text or "").encode()),
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_repeated_spans(texts, 400)
        )
    ]


def test_last_report_column_is_deduplicated_text(spark, tmp_path):
    passage = prose(1, 90)
    short_text = prose(2, 90)[:399]
    unique_text = prose(3, 200, "bb")
    texts = [
        f"One:{passage}!",
        f"Two;{passage}?",
        passage,
        unique_text,
        short_text,
        short_text,
        "",
        None,
    ]
    # Synthetic case: the final characters share a UTF-8 lead byte, so span removal splits them.
    texts += [f"<{passage}ä", f">{passage}ö"]

    result = repeated_span_removal(
        spark,
        write_corpus(tmp_path, documents=table(doc_id=range(len(texts)), text=texts)),
    )
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    expected = [
        "One:!",
        "Two;?",
        "",
        unique_text,
        short_text,
        short_text,
        "",
        "",
        "<\ufffd",
        ">\ufffd",
    ]
    # Compare bytes, because collecting strings would silently replace invalid UTF-8.
    assert collect_by_id(
        result.selectExpr("doc_id", "binary(text) AS bytes"), "bytes"
    ) == [text.encode() for text in expected]


def test_matches_brute_force_on_repetitive_random_texts(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(rng.choice(("ab", "aab", "aé")), k=rng.randrange(120)))
        for _ in range(400)
    ]
    result = collect_by_id(
        remove_repeated_spans(documents(spark, texts), 19), "spans", "kept_bytes"
    )
    assert [
        (list(map(tuple, spans)), kept_bytes) for spans, kept_bytes in result
    ] == brute_force_repeated_spans(texts, 19)


def test_collected_spans_are_deduplicated_per_document(spark):
    occurrences = spark.range(5000).selectExpr(
        "1 AS document", "'one' AS context", "array(0, 900) AS starts"
    )
    context_spans = spark.range(1).selectExpr(
        "'one' AS context", "10 AS start", "420 AS stop"
    )
    (row,) = repeated_spans._collect_spans_by_document(
        occurrences, context_spans
    ).collect()
    assert len(row.spans) == 2 and sorted(map(tuple, row.spans)) == [
        (10, 420),
        (910, 1320),
    ]


def test_whole_characters_option_preserves_partially_matched_characters(spark):
    # In UTF-8, the leading characters share their last byte and the trailing characters share their first.
    texts = ["é" + "0123456789abcdefgh" + "ä", "ĩ" + "0123456789abcdefgh" + "ö"]
    kept_bytes = collect_by_id(
        remove_repeated_spans(documents(spark, texts), 16, whole_characters=True),
        "kept_bytes",
    )
    assert [data.decode() for data in kept_bytes] == ["éä", "ĩö"]


@pytest.mark.parametrize(
    "text", [prose(1, 12_000), "a" * 3000, "abc" * 1000, "x" * 400, "x" * 399], ids=len
)
def test_every_window_belongs_to_exactly_one_context(text):
    samples = sample_suffixes(text.encode(), 400)
    window_starts = sorted(
        start + i
        for *_, length, starts in samples
        for start in starts
        for i in range(length - 399)
    )
    assert window_starts == list(range(len(text) - 399))
    assert len(samples) <= len(text) / 80


def test_prefix_doubling_ranks_lexicographically_and_drops_unique_suffixes(spark):
    texts = [
        "aabbccdd",
        "aabbccda",
        "aabbccdd",
        "aabbccda",
        "aabbccdb",
        "aaaaccdd",
        "aaaaccdd",
    ]
    suffixes = documents(spark, texts).selectExpr(
        "doc_id AS suffix", "1 AS copies", "0 AS lead", "binary(text) AS bytes"
    )
    with ScratchSpace(spark) as scratch:
        ranks = dict(
            repeated_spans._rank_by_prefix_doubling(suffixes, 2, scratch)
            .select("suffix", "rank")
            .collect()
        )
    assert (
        4 not in ranks
        and ranks[5] == ranks[6] < ranks[1] == ranks[3] < ranks[0] == ranks[2]
    )

"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest

from tallyrail.cross_check import load_job_sql
from tallyrail.llm import hyperminhash
from tallyrail.llm.near_duplicates import near_duplicate_groups
from tallyrail.llm.queries import near_duplicate_components
from tests.comparing import diff_tables
from tests.llm.corpus import collect_by_id, documents, words


def brute_force_near_duplicates(
    texts: list[str | None], threshold_percent: int
) -> list[tuple[int, int]]:
    """Return the distinct shingle count and connected component ID of each text."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized
    ]
    components = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and components[i] != components[j]
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(map(len, shingle_sets), components))


def apply_random_edits(original: list[str], n_edits: int, rng: Random) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(([], ["the"], [f"new{rng.random()}"]))
    return edited


def test_groups_match_brute_force_with_tiled_stars(spark):
    rng = Random(0)
    unique_words = [f"w{i}" for i in range(400)]
    token_lists = [
        apply_random_edits(words(1, 150), rng.randrange(5), rng) for _ in range(250)
    ]
    # These documents share only boilerplate.
    token_lists += [
        words(2, 100) + words(1000 + i, rng.randrange(2, 60)) for i in range(120)
    ]
    # Sliding windows: only adjacent documents are near-duplicates.
    token_lists += [words(3, 600)[6 * i : 6 * i + 100] for i in range(40)]
    # Pairs at and just below the threshold, sharing 85 and 84 of 100 shingles.
    token_lists += [
        unique_words[:104],
        unique_words[:89],
        unique_words[200:304],
        unique_words[200:288],
    ]
    texts = [" ".join(tokens) for tokens in token_lists] + [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
    ]
    rng.shuffle(texts)

    groups = near_duplicate_groups(documents(spark, texts), 0.85, block_shingles=15_000)
    assert collect_by_id(
        groups, "n_shingles", "component_id"
    ) == brute_force_near_duplicates(texts, 85)


@pytest.mark.parametrize("bare_excerpts", [0, 10])
def test_links_long_documents_when_pivots_are_too_short_to_match(spark, bare_excerpts):
    rng = Random(0)
    paragraphs = [[f"p{i}w{j}" for j in range(40)] for i in range(15)]

    def make_text(n_paragraphs: int, n_unique_words: int) -> str:
        shared = [
            word
            for i in sorted(rng.sample(range(15), n_paragraphs))
            for word in paragraphs[i]
        ]
        return " ".join(shared + [f"own{rng.random()}" for _ in range(n_unique_words)])

    # The excerpts have the fewest unique words, but still too many to be near-duplicates of each other.
    texts = [make_text(12, 43) for _ in range(300)] + [
        make_text(15, 48) for _ in range(2)
    ]
    # Excerpts with no unique words give some of those pivots a component label from another star.
    texts += [make_text(12, 0) for _ in range(bare_excerpts)]
    expected = brute_force_near_duplicates(texts, 85)
    assert expected[301][1] == 300

    groups = near_duplicate_groups(documents(spark, texts), 0.85, block_shingles=15_000)
    assert collect_by_id(groups, "n_shingles", "component_id") == expected


def test_sample_components_match_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(
            load_job_sql(near_duplicate_components)
        ).to_arrow_table()
    assert (
        diff_tables(near_duplicate_components(spark, str(data_dir)).toArrow(), expected)
        == {}
    )


@pytest.mark.parametrize("size", [20, 500, 20_000])
def test_jaccard_estimates_are_unbiased_and_similar_sets_share_lsh_band(size):
    rng = np.random.default_rng(size)
    band_size = hyperminhash.choose_band_size(0.85)
    estimates = []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        left, right = (
            hyperminhash.compute_sketch(np.sort(subset))
            for subset in (hashes, hashes[: size * 85 // 100])
        )
        estimates.append(hyperminhash.estimate_jaccard(left, right, size, size * 0.85))
        assert (
            hyperminhash.compute_band_keys(left, band_size)
            == hyperminhash.compute_band_keys(right, band_size)
        ).any()
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.01)
    assert min(estimates) > hyperminhash.jaccard_lower_bound(0.85)


@pytest.mark.parametrize("size", [100, 5000])
def test_expected_collisions_match_observed_for_disjoint_sets(size):
    hashes = np.sort(
        np.random.default_rng(1).integers(2**64, size=(600, size), dtype=np.uint64)
    )
    left, right = np.split(
        np.array([hyperminhash.compute_sketch(row) for row in hashes]), 2
    )
    observed = ((left[:, None] == right) & (right > 0)).sum(axis=-1).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(size, size), rel=0.15
    )

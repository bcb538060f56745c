"""Tests for every operator and pipeline stage on edge-case rows and empty input.

The input covers nulls in each column, empty and very long texts, duplicate rows and IDs, and
column names that collide with the operators' internal columns. Cases run in a small thread pool.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import corpus_pipeline
from tallyrail.llm.decontamination import flag_contaminated
from tallyrail.llm.html_extraction import extract_main_text
from tallyrail.llm.language_id import identify_languages, train_language_model
from tallyrail.llm.licenses import scan_licenses
from tallyrail.llm.near_duplicates import near_duplicate_groups
from tallyrail.llm.packing import pack_documents
from tallyrail.llm.quality_classifier import score_quality, train_quality_model
from tallyrail.llm.quality_rules import apply_quality_rules, fit_reference_profiles
from tallyrail.llm.repeated_spans import remove_repeated_spans
from tallyrail.llm.sharding import shard_documents
from tallyrail.llm.tables import read_table
from tests.llm.corpus import prose, table, write_corpus

ITEM, TWICE = prose(9, 24), prose(1, 120)
ROWS = {
    "null": (1, None, "aa"),
    "empty": (2, "", "aa"),
    "blank": (3, " \n", None),
    "long": (4, f"{prose(0, 100_000)} {ITEM} All rights reserved.", "aa"),
    "twice": (5, TWICE, "aa"),
    "same_id": (5, prose(2, 120, "bb"), "bb"),
    "no_id": (None, f"{prose(3, 120, 'bb')} {ITEM}", None),
    "no_id_copy": (None, TWICE, "aa"),
}
CASES = [*ROWS, "twice"]
CONFLICTING_COLUMNS = "document row key group score size spans start length tokens hash label part shard slot kept offset".split()

OPERATORS = {
    "contamination": lambda spark, docs, data_dir: flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    ),
    "main_text": lambda spark, docs, data_dir: extract_main_text(
        docs.selectExpr("*", "'<article>' || text AS html")
    ),
    "rules": lambda spark, docs, data_dir: apply_quality_rules(
        docs, fit_reference_profiles(docs)
    ),
    "classifier": lambda spark, docs, data_dir: score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    ),
    "groups": lambda spark, docs, data_dir: near_duplicate_groups(docs),
    "spans": lambda spark, docs, data_dir: remove_repeated_spans(docs),
    "licenses": lambda spark, docs, data_dir: scan_licenses(docs),
    "pieces": lambda spark, docs, data_dir: pack_documents(docs),
    "languages": lambda spark, docs, data_dir: identify_languages(
        docs, train_language_model(docs, steps=40)
    ),
    "shards": lambda spark, docs, data_dir: shard_documents(docs, 40),
    **dict(corpus_pipeline.STAGES),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[tuple[str, str], Future]]:
    ids, texts, languages = zip(*map(ROWS.get, CASES))
    nulls = [None] * len(CASES)
    extra_columns = dict.fromkeys(["case", *CONFLICTING_COLUMNS], CASES)
    rows = table(
        doc_id=ids,
        text=texts,
        lang=languages,
        source=nulls,
        n_chars=nulls,
        **extra_columns,
    )
    data_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        odd=rows,
        empty=rows[:0],
        benchmark=table(
            item_id=[None, 1, 2], text=[ITEM, None, ""], tokens="abc", doc_id=[1, 2, 3]
        ),
        labels=table(
            doc_id=[1, 4, 4, 5, None], quality=[0, 1, 1, None, 1], text="abcde"
        ),
    )

    def run_operator(name: str, table_name: str) -> list[dict]:
        result = OPERATORS[name](
            spark, read_table(spark, data_dir, table_name), data_dir
        )
        assert len(set(result.columns)) == len(result.columns)
        return result.toArrow().to_pylist()

    pool = ThreadPoolExecutor(4)
    yield {
        (name, table_name): pool.submit(run_operator, name, table_name)
        for table_name in ("odd", "empty")
        for name in OPERATORS
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def values(results):
    def get_values_by_case(name: str, column: str) -> dict:
        """Return the column's values by case, after checking that all rows and their passthrough values are preserved."""
        rows = results[name, "odd"].result()
        assert Counter(row["case"] for row in rows) == Counter(CASES)
        assert all(row["document"] == row["case"] for row in rows)
        return {row["case"]: row[column] for row in rows}

    return get_values_by_case


@pytest.fixture
def kept_by(results):
    def get_retained_cases(stage: str) -> list[str]:
        rows = results[stage, "odd"].result()
        assert all(
            list(row)
            == [
                "doc_id",
                "text",
                "lang",
                "source",
                "n_chars",
                "case",
                *CONFLICTING_COLUMNS,
            ]
            for row in rows
        )
        assert all(
            row[name] == row["case"] for row in rows for name in CONFLICTING_COLUMNS
        )
        return sorted(row["case"] for row in rows)

    return get_retained_cases


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result() == []


def test_contamination(values):
    assert {
        case
        for case, contaminated in values("contamination", "contaminated").items()
        if contaminated
    } == {"long", "no_id"}


def test_main_text_extraction(values):
    assert values("main_text", "text") == {
        case: (text or "").strip() for case, (_, text, _) in ROWS.items()
    }


def test_quality_rules(values):
    assert {
        case for case, failed in values("rules", "base_failed").items() if failed
    } == {"null", "empty", "blank"}
    assert (
        values("rules", "n_words")["long"] == 100_027
        and values("rules", "kept")["long"]
    )


def test_quality_classifier(values):
    scores = values("classifier", "score")
    assert (
        0
        < scores["null"]
        == scores["empty"]
        == scores["blank"]
        < 0.5
        < scores["long"]
        < 1
    )


def test_near_duplicate_groups(results):
    rows = results["groups", "odd"].result()
    row_counts = Counter(
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in rows
    )
    assert {row: count for row, count in row_counts.items() if row[0] != 4} == {
        (1, 0, 1): 1,
        (2, 0, 2): 1,
        (3, 0, 3): 1,
        (5, 116, 5): 3,
        (None, 116, 5): 1,
        (None, 140, None): 1,
    }


def test_repeated_span_removal(values):
    expected = {
        case: (text or "").replace(TWICE, "").encode()
        for case, (_, text, _) in ROWS.items()
    }
    assert values("spans", "kept_bytes") == expected


def test_license_detection(values):
    assert values("licenses", "labels") == {
        **dict.fromkeys(ROWS, []),
        "long": ["reserved"],
    }


@pytest.mark.parametrize("name", ["pieces", "packing"])
def test_sequence_packing(results, name):
    pieces = results[name, "odd"].result()
    first_pieces = [piece for piece in pieces if piece["start"] == 0]
    assert len(first_pieces) == len(CASES) and sum(
        p["doc_tokens"] for p in first_pieces
    ) == sum(p["length"] for p in pieces)
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(
        pieces
    )
    assert [piece["token_ids"] for piece in pieces if piece["doc_id"] in (1, 2)] == [
        b"\1\0\0\0"
    ] * 2


def test_language_identification(values):
    assert values("languages", "lang_pred") == dict(
        zip(ROWS, "und und und aa aa bb bb aa".split())
    )


def test_sharding(results, values):
    assert values("shards", "size")["null"] == 16 and set(
        values("shards", "shard").values()
    ) <= set(range(40))
    shard_slots = {
        (row["shard"], row["slot"]) for row in results["shards", "odd"].result()
    }
    assert len(shard_slots) == len(CASES) and all(
        slot == 0 or (shard, slot - 1) in shard_slots for shard, slot in shard_slots
    )


def test_filtering_stages(kept_by):
    assert kept_by("language_id") == [
        "long",
        "no_id",
        "no_id_copy",
        "same_id",
        "twice",
        "twice",
    ]
    assert kept_by("near_dedup") == [
        "blank",
        "empty",
        "long",
        "no_id",
        "null",
        "same_id",
        "twice",
    ]
    assert kept_by("suffix_array_dedup") == [
        "blank",
        "empty",
        "long",
        "no_id",
        "null",
        "same_id",
    ]
    assert kept_by("decontamination") == [
        "blank",
        "empty",
        "no_id_copy",
        "null",
        "same_id",
        "twice",
        "twice",
    ]

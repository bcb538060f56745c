"""Tests for benchmark contamination detection. The questions are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyrail.llm.decontamination import MAX_BROADCAST_BYTES, find_leaks
from tallyrail.llm.queries import benchmark_contamination
from tallyrail.llm.templates import build_template, tokenize
from tests.llm.corpus import collect_by_id, documents, prose, table

QUESTION = (
    "{0} walks {3} {5} to the market and buys {4} ripe melons for {1}. On the way back {2} drops half of "
    "the melons in the river. How many melons does {1} get in the end?"
)
VERBATIM_QUESTION = QUESTION.format("Ann", "Eve", "Ann", 3, 12, "miles")
SHORT_QUESTION = "Which planet has the tallest volcano?"
GENERIC_QUESTION = "What is 2 and 3?"

# Maps each text to its expected `reparameterised` flag, or None if it must not match.
CASES = {
    VERBATIM_QUESTION: False,
    VERBATIM_QUESTION.upper(): False,
    VERBATIM_QUESTION.lower().replace(" ", ",\n"): False,
    VERBATIM_QUESTION[50:]: False,
    SHORT_QUESTION: False,
    QUESTION.format("Bob", "Tom", "Bob", "4,500.5", "twenty", "km"): True,
    QUESTION.format("Bob", "Tom", "Bob", 1, 2, "m")
    + " "
    + QUESTION.format("Tom", "Bob", "Tom", 5, 6, "m"): True,
    QUESTION.format("Bob", "Tom", "Jim", 3, 12, "miles"): None,
    QUESTION.format("Bob", "Bob", "Bob", 3, 12, "miles"): None,
    "A cart drops half of the melons in the river every day.": None,
    GENERIC_QUESTION: False,
    "What is 7 and 9?": None,
    "": None,
}


def test_template_replaces_numbers_names_and_units_with_placeholders(spark):
    tokens_df = documents(
        spark, ["Zoë paid $1,200.50 for five Kg of RICE in m days", None]
    ).select("doc_id", tokenize(F.col("text")).alias("tokens"))
    assert collect_by_id(
        tokens_df.withColumn("template", build_template(F.col("tokens"))), "template"
    ) == [
        "<name> paid <unit> <number> for <number> <unit> of rice in m days".split(),
        [],
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_items_match_only_with_consistent_substitution(spark, max_broadcast_bytes):
    texts = [
        f"{prose(i, 40)} {text} {prose(100 + i, 40)}" for i, text in enumerate(CASES)
    ]
    items = [
        VERBATIM_QUESTION,
        VERBATIM_QUESTION,
        SHORT_QUESTION,
        GENERIC_QUESTION,
        "",
        None,
    ]
    benchmark_df = spark.createDataFrame(
        table(item_id=[1, 1, None, 3, 4, 5], text=items)
    )
    leaks = find_leaks(
        documents(spark, texts), benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    assert sorted((leak.document.doc_id, leak.reparameterised) for leak in leaks) == [
        (i, reparameterised)
        for i, reparameterised in enumerate(CASES.values())
        if reparameterised is not None
    ]
    assert [leak.document.doc_id for leak in leaks if leak.share < 1] == [3]


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_verbatim_copies_fully_match_regardless_of_numbers_names_and_case(
    spark, max_broadcast_bytes
):
    items = [
        "What is the mean of 12, 15, 18, 22, 27, 31, 35, 40, 44 and 51?",
        "Which of these cities lies furthest north: Oslo, Helsinki, Stockholm, Tallinn, Saint Petersburg, Riga or "
        "New York?",
        VERBATIM_QUESTION,
    ]
    copies = [
        (i, convert_case(item))
        for i, item in enumerate(items)
        for convert_case in (str, str.title, str.upper, str.lower)
    ]
    unrelated = [
        "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14 and 15",
        prose(0, 40).title(),
    ]
    texts = [
        f"{prose(1, 40)} {text} {prose(2, 40)}"
        for text in [copy for _, copy in copies] + unrelated
    ]
    benchmark_df = spark.createDataFrame(table(item_id=range(len(items)), text=items))
    leaks = find_leaks(
        documents(spark, texts), benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    assert sorted(
        (leak.document.doc_id, leak.item_id, leak.share, leak.reparameterised)
        for leak in leaks
    ) == [(doc_id, item_id, 1, False) for doc_id, (item_id, _) in enumerate(copies)]


def test_sample_contamination_matches_substring_search_without_python_udfs(
    spark, samples, capsys
):
    data_dir = samples / "sf0.01"
    texts, items = (
        pq.read_table(data_dir / f"{t}.parquet")["text"].to_pylist()
        for t in ("documents", "benchmark")
    )
    result_df = benchmark_contamination(spark, str(data_dir))
    casefolded_items = [item.casefold() for item in items]
    assert collect_by_id(result_df, "contaminated") == [
        any(item in text for item in casefolded_items)
        for text in map(str.casefold, texts)
    ]
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and plan.count("regexp_extract_all") == 1

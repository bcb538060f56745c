"""Queries that run each operator on a full corpus table and return a compact report for comparison.

The corpus directory contains ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.llm.columns import encode_utf8
from tallyrail.llm.decontamination import flag_contaminated
from tallyrail.llm.html_extraction import extract_main_text
from tallyrail.llm.language_id import identify_languages, train_language_model
from tallyrail.llm.licenses import scan_licenses
from tallyrail.llm.near_duplicates import near_duplicate_groups
from tallyrail.llm.packing import pack_pieces, tokenize_into_pieces
from tallyrail.llm.quality_classifier import score_quality, train_quality_model
from tallyrail.llm.quality_rules import apply_quality_rules, fit_reference_profiles
from tallyrail.llm.repeated_spans import remove_repeated_spans
from tallyrail.llm.sharding import shard_documents
from tallyrail.llm.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its character count."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, distances to the nearest language profile, and ``kept`` flag."""
    references = fit_reference_profiles(read_table(spark, data_dir, "documents"))
    return apply_quality_rules(
        _read_document_texts(spark, data_dir), references
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("nearest_lang", "character_distance", "word_distance"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality using a model trained with one of five folds held out."""
    documents = _read_document_texts(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    weights = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(documents, weights).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate cluster; the one with that id is ``kept``."""
    components = near_duplicate_groups(_read_document_texts(spark, data_dir), threshold)
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def repeated_span_removal(
    spark: SparkSession, data_dir: str, min_length: int = 400
) -> DataFrame:
    """Return each document's span removal counts, plus the digest and ``text`` of the remaining bytes.

    ``n_bytes`` is the original size. Removal can split a character; its invalid bytes become U+FFFD in ``text``.
    """
    return remove_repeated_spans(
        _read_document_texts(spark, data_dir), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "make_valid_utf8(string(kept_bytes)) AS text",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of base phrase matches and all licences detected in each document."""
    return scan_licenses(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base_places)) AS n_base",
        "array_min(base_places.first_word) AS first_word",
        "array_max(base_places.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base_places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and token id checksum."""
    pieces = tokenize_into_pieces(_read_document_texts(spark, data_dir), tokenizer_path)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with one of three folds held out."""
    is_held_out = _in_fold(1, of=3)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_languages(_read_document_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes.

    ``grown_shard`` is null: boundaries depend on byte counts, so adding a shard would move all of them.
    """
    return shard_documents(_read_document_texts(spark, data_dir), n_shards).select(
        "doc_id",
        "size",
        F.crc32(encode_utf8()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``; null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

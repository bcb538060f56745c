"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last preserves its input columns, regardless of their names. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.llm.decontamination import drop_contaminated
from tallyrail.llm.language_id import (
    has_letter,
    identify_languages,
    train_language_model,
    fit_trigram_profiles,
    add_trigram_coverage,
)
from tallyrail.llm.near_duplicates import drop_near_duplicates
from tallyrail.llm.packing import pack_documents
from tallyrail.llm.repeated_spans import remove_repeated_spans
from tallyrail.llm.tables import read_table
from tallyrail.scratch import ScratchSpace

# Low enough to accept text that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.4
# The score is always at least 1 / (number of languages), so it cannot reject unknown languages on its own.
MIN_TRIGRAM_COVERAGE = 0.25
NEAR_DUPLICATE_THRESHOLD = 0.8
# A span qualifies if it meets either threshold; both are well above the length of common phrases.
MIN_REPEATED_SPAN_BYTES = 240
MIN_REPEATED_SPAN_WORDS = 51


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a corpus language.

    If there are no ``lang`` labels to train on, only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    scored_df = add_trigram_coverage(
        identify_languages(_boxed(docs), model), fit_trigram_profiles(docs)
    )
    meets_thresholds = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("familiarity") >= MIN_TRIGRAM_COVERAGE
    )
    return _unpack_columns(scored_df.filter(meets_thresholds), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Identical rows are deduplicated. Null and empty texts never match other documents.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated spans and drop documents that are left with only whitespace as a result.

    ``n_chars`` is updated to match. Documents without repeated spans, including null and empty ones, are unchanged.
    """
    deduped_df = remove_repeated_spans(
        _boxed(docs),
        MIN_REPEATED_SPAN_BYTES,
        whole_characters=True,
        min_words=MIN_REPEATED_SPAN_WORDS,
    )
    has_repeats = F.size("spans") > 0
    deduped_df = deduped_df.withColumn(
        "text",
        F.when(has_repeats, F.col("kept_bytes").cast("string")).otherwise(
            F.col("text")
        ),
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(has_repeats, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(
        deduped_df.filter(~has_repeats | F.col("text").rlike(r"\S")), docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence.

    Null or empty text yields one chunk containing only the EOS token. Duplicate rows are packed separately.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.drop(previous_docs)
        return scratch.keep(docs)


def _boxed(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack non-text columns into an ``others`` struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in original_df.columns
        )
    )

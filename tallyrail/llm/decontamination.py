"""Detect benchmark contamination in documents, even when numbers, names and units were changed.

Items and documents are converted to templates with typed placeholders (:mod:`templates`) and
joined on the hashes of their token windows (n-grams). Matching windows that place an item at the
same offset in a document form an *alignment*. Its slots are *consistent* if a single substitution
maps the item's values to the document's: Ann cannot map to both Bob and Tom, nor can Ann and Eve
both map to Bob. Consistent alignments count towards a document's token coverage of the item.

Every window is also joined on its lowercased tokens, so a verbatim span matches regardless
of case or how many numbers and names it contains.

Only built-in DataFrame functions are used. Documents are matched during the scan, and only
matching windows are shuffled, unless the benchmark is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.columns import document_key, join_results
from tallyrail.llm.templates import (
    NAME,
    PLACEHOLDERS,
    count_literals,
    lowercase_tokens,
    build_template,
    tokenize,
)
from tallyrail.scratch import ScratchSpace

MAX_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 400
_MATCH_EXPRS = (
    "document",
    "start",
    "slice(template, start, width) AS found_entries",
    "slice(tokens, start, width) AS found",
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows have ``window`` tokens, or span the whole item if it is shorter. A window with fewer
    than ``min_literals`` literal words is too generic as a template and matches only verbatim.
    A document must cover ``min_tokens`` tokens of the item or ``min_share`` of them. Numbers
    and units can be equal by chance, so only ``min_agreement`` of those slots must follow a
    single substitution; all names must.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.8
    min_agreement: float = 0.5


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per ``document`` key and matching item of ``benchmark`` (``item_id``, ``text``).

    ``matched_tokens`` and ``share`` measure coverage of the item, and ``reparameterised``
    indicates whether any slot value differs. Punctuation and line breaks are ignored, and
    verbatim matching is case-insensitive. Null items and those with fewer than
    ``min_literals`` tokens never match, and duplicate items count once.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        estimated_bytes = F.sum(
            F.octet_length(F.array_join(F.concat("entries", "values"), ""))
            + _ROW_OVERHEAD_BYTES
        )
        index_stats = F.struct(
            F.coalesce(estimated_bytes, F.lit(0)),
            F.sort_array(F.collect_set(F.size("entries"))),
        )
        index = scratch.store_result(_build_item_windows(benchmark, config))
        index_bytes, widths = index.agg(index_stats).first()[0]
    windows = _build_document_windows(documents, widths or [config.window])
    if index_bytes <= max_broadcast_bytes:
        matches = windows.join(F.broadcast(index), "hash").selectExpr(
            *_MATCH_EXPRS, *index.columns
        )
    else:
        matches = windows.selectExpr(*_MATCH_EXPRS, "hash").join(index, "hash")
    alignments = _aggregate_alignments(matches.filter("found_entries = entries"))
    return _filter_by_coverage(
        alignments.filter(_is_consistent(F.col("slots"), config.min_agreement)), config
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the ``leaked_items`` count, the maximum ``leaked_share`` and ``reparameterised``.

    Null or empty text is never flagged, and duplicate rows get the same result.
    """
    leaks = (
        find_leaks(documents, benchmark, config)
        .groupBy("document")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("leaked_items"),
            F.max("share").alias("leaked_share"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    defaults = {
        "contaminated": False,
        "leaked_items": 0,
        "leaked_share": 0.0,
        "reparameterised": False,
    }
    return join_results(documents, leaks).withColumns(
        {c: F.coalesce(c, F.lit(value)) for c, value in defaults.items()}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain any benchmark item."""
    return join_results(
        documents,
        find_leaks(documents, benchmark, config).select("document"),
        "left_anti",
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows: verbatim, and templated with and without name placeholders.

    Both templates are needed because names cannot be detected in an all-lowercase or all-uppercase copy.
    """
    variants = [
        lowercase_tokens(F.col("tokens")),
        *(build_template(F.col("tokens"), mask_names) for mask_names in (True, False)),
    ]
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("*", tokenize(F.col("text")).alias("tokens"))
    )
    items = items.filter(F.size("tokens") >= max(config.min_literals, 1)).select(
        F.struct(
            "item_id",
            F.xxhash64("text").alias("text_hash"),
            F.size("tokens").alias("length"),
        ).alias("item"),
        "tokens",
        F.least(F.size("tokens"), F.lit(config.window)).alias("width"),
        F.explode(F.array(*variants)).alias("template"),
    )
    windows = items.selectExpr(
        "*", "explode(sequence(1, size(tokens) - width + 1)) AS item_start"
    ).selectExpr(
        "item",
        "item_start",
        "slice(template, item_start, width) AS entries",
        "transform(slice(tokens, item_start, width), token -> lower(token)) AS values",
    )
    is_verbatim = F.col("entries") == F.col("values")
    selective_windows = windows.filter(
        is_verbatim | (count_literals(F.col("entries")) >= config.min_literals)
    )
    return selective_windows.distinct().withColumn("hash", F.xxhash64("entries"))


def _build_document_windows(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    # The explode calls prevent Spark from recomputing the tokens at every reference.
    tokenized = documents.select(
        document_key(), F.explode(F.array(tokenize(F.col("text")))).alias("tokens")
    )
    variants = F.array(
        lowercase_tokens(F.col("tokens")), build_template(F.col("tokens"))
    )
    templated = tokenized.select("*", F.explode(variants).alias("template"))
    with_widths = templated.select(
        "*", F.explode(F.lit(list(widths))).alias("width")
    ).filter("size(tokens) >= width")
    windows = with_widths.selectExpr(
        "*", "explode(sequence(1, size(tokens) - width + 1)) AS start"
    )
    return windows.withColumn("hash", F.expr("xxhash64(slice(template, start, width))"))


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Collect each alignment's ``covered`` item positions and its ``slots``, with item and document values."""
    entries = F.expr(
        """transform(entries, (entry, i) ->
        struct(item_start + i AS position, entry AS kind, values[i] AS given, lower(found[i]) AS found))"""
    )
    tokens = matches.select(
        "document",
        "item",
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.inline(entries),
    )
    slot = F.when(
        F.col("kind").isin(*PLACEHOLDERS),
        F.struct("position", "kind", "given", "found"),
    )
    return tokens.groupBy("document", "item", "shift").agg(
        F.collect_set("position").alias("covered"), F.collect_set(slot).alias("slots")
    )


def _is_consistent(slots: Column, min_agreement: float) -> Column:
    def count_distinct(subset: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    subset, lambda slot: F.concat_ws(" ", *(slot[f] for f in fields))
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    num_pairs = count_distinct(name_slots, "given", "found")
    is_one_to_one = (count_distinct(name_slots, "given") == num_pairs) & (
        count_distinct(name_slots, "found") == num_pairs
    )
    quantity_slots = F.filter(slots, lambda slot: slot["kind"] != NAME)
    return is_one_to_one & (
        count_distinct(quantity_slots, "given")
        >= min_agreement * count_distinct(quantity_slots, "given", "found")
    )


def _filter_by_coverage(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    positions = alignments.selectExpr(
        "document",
        "item",
        "exists(slots, slot -> slot.given != slot.found) AS changed",
        "explode(covered) AS position",
    )
    coverage = positions.groupBy("document", "item").agg(
        F.size(F.collect_set("position")).alias("matched_tokens"),
        F.bool_or("changed").alias("reparameterised"),
    )
    coverage = coverage.selectExpr(
        "document",
        "item.item_id",
        "matched_tokens",
        "matched_tokens / item.length AS share",
        "reparameterised",
    )
    return coverage.filter(
        (F.col("matched_tokens") >= config.min_tokens)
        | (F.col("share") >= config.min_share)
    )

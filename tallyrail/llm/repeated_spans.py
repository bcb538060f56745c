"""Remove long repeated substrings using prefix doubling over a sparse suffix array.

A *window* is a substring of ``min_length`` bytes. Sorting the suffixes at every position would
shuffle a hundred times the corpus size, so each window is represented by one suffix: the one
starting at the window's minimizer, a content-defined position in its first half. Identical
windows select the same position, so no duplicate is missed, and about a hundred consecutive
windows share a suffix. Together those windows form the suffix's *context*.

1. Drop suffixes with a unique prefix, and deduplicate identical contexts into one suffix
   with a ``copies`` count. This step shuffles only fingerprints.
2. Sort and rank blocks of one eighth of a window. Prefix doubling then pairs each rank with
   the rank one width ahead, re-ranks the pairs, and drops those that have become unique,
   until the ranks cover half a window or no candidates remain.
3. The final doubling reaches ``min_length``. The other half of a window lies on both sides of
   the ranked prefix, so a window is keyed by that rank, its offset and a hash of its bytes.

If ``min_words`` is set, word n-grams of that size which are shorter than a window are counted
by digest. Longer ones are already covered by the windows.

All counts use map-side partial aggregation, so even a passage shared by a third of the
documents does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.columns import (
    document_key,
    row_udf,
    encode_utf8,
    expand_struct,
    join_results,
    join_texts,
)
from tallyrail.llm.hashing import GOLDEN_RATIO_64
from tallyrail.operators.merging import join_aggregate
from tallyrail.scratch import ScratchSpace

MIN_LENGTH = 400

_BLOCKS_PER_WINDOW = 8
_RANKED_BLOCKS = 4
_SEED_BLOCKS = 2
_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

_SAMPLES_SCHEMA = "array<struct<context binary, seed bigint, lead int, length int, starts array<int>>>"
_WORD_NGRAMS_SCHEMA = "array<struct<context binary, length int, starts array<int>>>"
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start int, stop int>>, kept_bytes binary"
)


def remove_repeated_spans(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap. All of them are removed, so a
    duplicated row that is long enough is emptied, while shorter or null text loses nothing.
    Adds ``n_bytes`` (the UTF-8 size of the text), the maximal removed ``spans`` as byte offsets,
    and ``kept_bytes``. With ``whole_characters``, partially covered characters are preserved
    so that ``kept_bytes`` stays valid UTF-8. With ``min_words``, repeated n-grams of that many
    words are also removed, regardless of byte length; words are split on ASCII whitespace.
    """
    if min_length < 2 * _BLOCKS_PER_WINDOW:
        raise ValueError(f"min_length must be {2 * _BLOCKS_PER_WINDOW} or more")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be 1 or more")
    with ScratchSpace(documents.sparkSession) as scratch:
        occurrences = _find_suffixes_with_shared_seeds(documents, min_length, scratch)
        with ScratchSpace(documents.sparkSession) as ranking_scratch:
            suffixes = ranking_scratch.store(
                _deduplicate_suffixes(occurrences, documents)
            )
            ranks = _rank_by_prefix_doubling(
                suffixes, min_length // _BLOCKS_PER_WINDOW, ranking_scratch
            )
            ranked_suffixes = scratch.store(suffixes.join(ranks, "suffix"))
        context_spans = _find_repeated_spans(ranked_suffixes, min_length)
        if min_words is not None:
            ngrams_udf = row_udf(
                partial(_extract_short_ngrams, words=min_words, min_length=min_length),
                _WORD_NGRAMS_SCHEMA,
            )
            ngrams = documents.select(
                document_key(), ngrams_udf(encode_utf8()).alias("runs")
            )
            ngrams = scratch.store(ngrams.select("document", F.inline("runs")))
            occurrences, context_spans = occurrences.drop("lead").unionByName(
                ngrams
            ), context_spans.unionByName(_find_repeated_ngrams(ngrams))
        document_spans = scratch.store_result(
            _collect_spans_by_document(occurrences, context_spans)
        )
    remove_spans_udf = row_udf(
        partial(_remove_spans, whole_characters=whole_characters), _RESULT_SCHEMA
    )
    return expand_struct(
        join_results(documents, document_spans),
        remove_spans_udf(encode_utf8(), "spans"),
    )


def sample_suffixes(data: bytes, min_length: int) -> list[tuple]:
    """Sample a text's suffixes at its minimizers and return their distinct contexts.

    Each tuple holds the context's digest, a hash of the suffix's prefix (the seed), the suffix's
    offset in the context, the context's length, and its start offsets in the text.
    """
    seed_length = _SEED_BLOCKS * (min_length // _BLOCKS_PER_WINDOW)
    samples_by_digest: dict[bytes, tuple] = {}
    for start, n_windows, minimizer_offset in _iter_minimizer_runs(data, min_length):
        context = data[start : start + n_windows - 1 + min_length]
        digest = xxhash.xxh3_128_digest(context)
        if digest in samples_by_digest:
            samples_by_digest[digest][-1].append(start)
        else:
            seed = (
                xxhash.xxh3_64_intdigest(
                    context[minimizer_offset : minimizer_offset + seed_length]
                )
                >> 1
            )
            samples_by_digest[digest] = (
                digest,
                seed,
                minimizer_offset,
                len(context),
                [start],
            )
    return list(samples_by_digest.values())


def _iter_minimizer_runs(
    data: bytes, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, window count, minimizer offset)`` for each run of windows that share a minimizer."""
    n_candidates = min_length - _RANKED_BLOCKS * (min_length // _BLOCKS_PER_WINDOW) + 1
    total_windows = len(data) - min_length + 1
    for batch_start in range(0, total_windows, _WINDOW_BATCH_SIZE):
        n_windows = min(_WINDOW_BATCH_SIZE, total_windows - batch_start)
        byte_ngrams = np.ndarray(
            n_windows + n_candidates - 1, "<u8", data, batch_start, strides=1
        )
        minimizers = (byte_ngrams * GOLDEN_RATIO_64) & ~_POSITION_MASK | np.arange(
            len(byte_ngrams), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        bounds = np.concatenate(
            ([0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [n_windows])
        )
        run_starts = bounds[:-1]
        offsets = (minimizers[run_starts] & _POSITION_MASK).astype(
            np.int64
        ) - run_starts
        yield from zip(
            (batch_start + run_starts).tolist(),
            (bounds[1:] - run_starts).tolist(),
            offsets.tolist(),
        )


def _find_suffixes_with_shared_seeds(
    documents: DataFrame, min_length: int, scratch: ScratchSpace
) -> DataFrame:
    sample_udf = row_udf(
        partial(sample_suffixes, min_length=min_length), _SAMPLES_SCHEMA
    )
    document_samples = documents.select(
        document_key(), sample_udf(encode_utf8()).alias("samples")
    )
    samples = scratch.store(document_samples.select("document", F.inline("samples")))
    shared_seeds = (
        samples.groupBy("seed")
        .agg(F.sum(F.size("starts")).alias("copies"))
        .filter("copies > 1")
    )
    occurrences = scratch.store(
        join_aggregate(samples, shared_seeds, ["seed"], "left_semi").drop("seed")
    )
    scratch.drop(samples)
    return occurrences


def _deduplicate_suffixes(occurrences: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per context with a unique ``suffix`` id, the context's ``bytes`` and its ``copies`` count."""
    contexts = occurrences.groupBy("context").agg(
        F.expr("sum(size(starts)) AS copies"),
        F.expr("min(struct(document, starts[0] AS start, lead, length)) AS place"),
    )
    contexts_by_document = contexts.groupBy("place.document").agg(
        F.expr(
            "collect_list(struct(context, copies, place.start, place.lead, place.length)) AS wanted"
        )
    )
    contexts_with_text = join_texts(contexts_by_document, documents).select(
        "text", F.inline("wanted")
    )
    return contexts_with_text.selectExpr(
        "monotonically_increasing_id() AS suffix",
        *("context", "copies", "lead", "length"),
        "substring(text, start + 1, length) AS bytes",
    )


def _rank_by_prefix_doubling(
    suffixes: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Rank suffixes by their first ``_RANKED_BLOCKS`` blocks, dropping those whose prefix is unique."""
    full_width = _RANKED_BLOCKS * width
    positions = suffixes.selectExpr(
        "*", f"explode(sequence(0, {full_width - width}, {width})) AS position"
    )
    key_expr = f"substring(bytes, lead + position + 1, {width}) AS key"
    ranks, n_tied_keys = _rerank(
        positions.selectExpr("suffix", "copies", "position", key_expr), scratch
    )
    while n_tied_keys and width < full_width:
        ranks, n_tied_keys = _rerank(
            scratch.store(_build_rank_pairs(ranks, width)), scratch
        )
        width *= 2
    return ranks.select("suffix", "rank", "holders")


def _build_rank_pairs(ranks: DataFrame, width: int) -> DataFrame:
    """Build the next sort ``key`` for every second position from its rank and the rank ``width`` bytes ahead."""
    offset = F.col("position") % (2 * width)
    pairs = ranks.groupBy(
        "suffix", "copies", (F.col("position") - offset).alias("position")
    ).agg(
        F.max(F.when(offset == 0, F.col("rank"))).alias("own"),
        F.max(F.when(offset > 0, F.col("rank"))).alias("next"),
    )
    return pairs.dropna().selectExpr(
        "suffix", "copies", "position", "struct(own, next) AS key"
    )


def _rerank(positions: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, int]:
    """Return the positions with non-unique keys, ranked in key order, and the number of distinct ranks.

    ``holders`` is the number of positions sharing a rank, not weighted by ``copies``.
    """
    key_counts = positions.groupBy("key").agg(
        F.sum("copies").alias("total"), F.count("*").alias("holders")
    )
    sorted_keys = key_counts.filter("total > 1").orderBy("key")
    ranked_keys = sorted_keys.select(
        "key", "holders", F.monotonically_increasing_id().alias("rank")
    )
    ranked_keys, n_tied_keys = scratch.store_and_measure(ranked_keys, F.count("*"))
    return positions.join(ranked_keys, "key").drop("key"), n_tied_keys


def _find_repeated_spans(ranked_suffixes: DataFrame, min_length: int) -> DataFrame:
    """Return the byte range covered by each context's repeated windows, which overlap to form a single span.

    If a rank belongs only to copies of one context, all its windows are repeated and need not be hashed.
    """
    window_starts = f"sequence(0, length - {min_length})"
    windows = ranked_suffixes.filter("holders > 1").selectExpr(
        "*", f"explode({window_starts}) AS start"
    )
    window_hash = F.expr(
        f"xxhash64(lead - start, substring(bytes, start + 1, {min_length}))"
    )
    unique_windows = (
        windows.groupBy("rank", window_hash)
        .agg(
            F.sum("copies").alias("total"),
            F.min("suffix").alias("suffix"),
            F.min("start").alias("start"),
        )
        .filter("total = 1")
        .groupBy("suffix")
        .agg(F.collect_list("start").alias("unique"))
    )
    repeated_windows = (
        ranked_suffixes.select("suffix", "context", "length")
        .join(unique_windows, "suffix", "left")
        .selectExpr(
            "context",
            f"IF(unique IS NULL, array(0, length - {min_length}), array_except({window_starts}, unique)) AS starts",
        )
    )
    return repeated_windows.filter("size(starts) > 0").selectExpr(
        "context",
        "array_min(starts) AS start",
        f"array_max(starts) + {min_length} AS stop",
    )


def _extract_short_ngrams(data: bytes, words: int, min_length: int) -> list[tuple]:
    """Return ``(digest, length, starts)`` for each distinct n-gram of ``words`` words under ``min_length`` bytes."""
    is_space = _IS_SPACE.take(np.frombuffer(b" " + data + b" ", np.uint8))
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
    stops = word_bounds[2 * words - 1 :: 2]
    starts = word_bounds[: 2 * len(stops) : 2]
    is_short = stops - starts < min_length
    offsets_by_ngram: dict[tuple[bytes, int], list[int]] = {}
    for start, stop in zip(starts[is_short].tolist(), stops[is_short].tolist()):
        offsets_by_ngram.setdefault(
            (xxhash.xxh3_128_digest(data[start:stop]), stop - start), []
        ).append(start)
    return [(*ngram, offsets) for ngram, offsets in offsets_by_ngram.items()]


def _find_repeated_ngrams(ngrams: DataFrame) -> DataFrame:
    """Return a span covering the whole context for each word n-gram that occurs more than once."""
    ngram_counts = ngrams.groupBy("context", "length").agg(
        F.sum(F.size("starts")).alias("copies")
    )
    return ngram_counts.filter("copies > 1").selectExpr(
        "context", "0 AS start", "length AS stop"
    )


def _collect_spans_by_document(
    occurrences: DataFrame, context_spans: DataFrame
) -> DataFrame:
    """Collect each document's distinct ``spans``; their count is bounded by its length, even with duplicate rows."""
    span_occurrences = occurrences.join(context_spans, "context").selectExpr(
        "document", "start", "stop", "explode(starts) AS at"
    )
    return span_occurrences.groupBy("document").agg(
        F.expr("collect_set(struct(at + start AS start, at + stop AS stop)) AS spans")
    )


def _remove_spans(
    data: bytes, covered: list[Mapping[str, int]] | None, whole_characters: bool
) -> tuple:
    spans = _merge_spans((span["start"], span["stop"]) for span in covered or ())
    if whole_characters:
        spans = [
            (_find_utf8_boundary(data, start, 1), _find_utf8_boundary(data, stop, -1))
            for start, stop in spans
        ]
        spans = [(start, stop) for start, stop in spans if start < stop]
    bounds = [0, *(offset for span in spans for offset in span), len(data)]
    return (
        len(data),
        spans,
        b"".join(data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])),
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _find_utf8_boundary(data: bytes, position: int, direction: int) -> int:
    """Return the nearest UTF-8 character boundary from ``position`` in the given direction."""
    while 0 < position < len(data) and data[position] & 0xC0 == 0x80:
        position += direction
    return position

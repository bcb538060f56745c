"""Pack tokenised documents into training sequences with little padding.

Documents are split into pieces that fit in a sequence. Only the histogram of piece lengths
is collected to the driver, where :mod:`packing_plan` builds a packing plan from it. The n-th
piece of each size is then assigned to the plan's n-th slot for that size. The assignment is
distributed, so no single task has to process all pieces of one size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrail.llm.columns import row_udf, make_temp_column_name, encode_utf8
from tallyrail.llm.packing_plan import Combination, build_packing_plan
from tallyrail.llm.tokenizing import load_encoder, read_tokenizer
from tallyrail.operators.ordered import with_row_index
from tallyrail.scratch import ScratchSpace
from tallyrail.session import create_small_df

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
MAX_PACKING_DEPTH = 3
# Lengths are rounded up into at most this many size buckets, which bounds the plan size for any corpus.
MAX_SIZES = 256

_PIECES_SCHEMA = (
    "array<struct<start bigint, length bigint, doc_tokens bigint, token_ids binary>>"
)
_PLACEMENT_SCHEMA = "size bigint, first_index bigint, last_index bigint, first_sequence bigint, each bigint"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into pieces of at most ``length`` tokens.

    Returns one row per piece with ``doc_id``, its ``start`` offset, its ``length``, the document's
    token count ``doc_tokens``, and ``token_ids`` as little-endian 32-bit integers. Null or empty
    text yields only the EOS token. The tokenizer file is read on the driver and broadcast.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    encode = None

    def tokenize_and_split(data: bytes) -> list[tuple]:
        nonlocal encode
        encode = encode or load_encoder(tokenizer_broadcast.value)
        token_ids = np.append(encode(data.decode(errors="replace")), eos_id).astype(
            "<u4"
        )
        pieces = (
            (start, token_ids[start : start + length])
            for start in range(0, len(token_ids), length)
        )
        return [
            (start, len(piece), len(token_ids), piece.tobytes())
            for start, piece in pieces
        ]

    tokenized = documents.select(
        "doc_id",
        row_udf(tokenize_and_split, _PIECES_SCHEMA)(encode_utf8()).alias("pieces"),
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame, length: int = SEQUENCE_TOKENS, max_depth: int = MAX_PACKING_DEPTH
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    The input needs ``doc_id``, ``start`` and ``length``. Each row is placed exactly once and never
    split, so duplicate rows are packed separately. A sequence has no gaps and at most ``length``
    tokens. Pieces in the same size bucket are assigned in order of a hash of ``doc_id`` and ``start``.
    """
    bucket_width = -(-length // MAX_SIZES)
    capacity = length // bucket_width
    piece_id_col = make_temp_column_name()
    with ScratchSpace(pieces.sparkSession) as scratch:
        pieces = scratch.store_result(
            pieces.withColumn(piece_id_col, F.monotonically_increasing_id())
        )
    bucketed = pieces.select(
        F.col(piece_id_col).alias("piece"),
        "length",
        F.greatest(
            F.least(F.ceil(F.col("length") / bucket_width), F.lit(capacity)), F.lit(1)
        ).alias("size"),
        F.xxhash64("doc_id", "start").alias("turn"),
    )
    bucket_stats = bucketed.groupBy("size").agg(F.count("*"), F.max("length")).collect()
    if any((max_length or 0) > length for _, _, max_length in bucket_stats):
        raise ValueError(f"A piece has more than {length} tokens")
    histogram = {size: count for size, count, _ in bucket_stats}

    placements = create_small_df(
        pieces.sparkSession,
        _places(build_packing_plan(histogram, capacity, max_depth)),
        _PLACEMENT_SCHEMA,
    )
    indexed = with_row_index(
        bucketed, ["size"], ["turn", "piece"], sum(histogram.values())
    )
    assigned = indexed.join(F.broadcast(placements), "size").filter(
        "row_index BETWEEN first_index AND last_index"
    )
    assigned = assigned.withColumn(
        "sequence_id", F.expr("first_sequence + (row_index - first_index) DIV each")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "row_index"
    )
    preceding_rows = sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    assigned = assigned.select(
        F.col("piece").alias(piece_id_col),
        "sequence_id",
        F.coalesce(F.sum("length").over(preceding_rows), F.lit(0)).alias("offset"),
    )
    return (
        pieces.drop("sequence_id", "offset")
        .join(assigned, piece_id_col)
        .drop(piece_id_col)
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise and pack documents, returning each piece with its token ids, sequence id and offset."""
    return pack_pieces(tokenize_into_pieces(documents, tokenizer_path, length), length)


def assemble_sequences(
    packed: DataFrame, length: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``token_ids`` padded to ``length``, ``n_tokens``, and ordered ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("members"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.expr(
        "aggregate(members, binary(''), (ids, member) -> concat(ids, member.token_ids))"
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            concatenated_ids, 4 * length, F.lit(padding_id.to_bytes(4, "little"))
        ).alias("token_ids"),
        "n_tokens",
        F.transform("members", lambda member: member.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _places(plan: Mapping[Combination, int]) -> Iterator[dict[str, int]]:
    """Yield the piece index range for each size in each combination; ``each`` is the count per sequence."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for combination, repeats in plan.items():
        for size, group in groupby(combination):
            per_sequence = len(list(group))
            first_index = assigned_counts[size]
            assigned_counts[size] += per_sequence * repeats
            yield {
                "size": size,
                "first_index": first_index,
                "last_index": assigned_counts[size] - 1,
                "first_sequence": first_sequence,
                "each": per_sequence,
            }
        first_sequence += repeats

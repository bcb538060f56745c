"""Tests for sequence packing: planning, tokenization and reconstructing documents from sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyrail.llm.packing import assemble_sequences, pack_documents
from tallyrail.llm.packing_plan import (
    best_fit_decreasing,
    iter_integer_partitions,
    non_negative_least_squares,
    build_packing_plan,
)
from tallyrail.llm.queries import packed_pieces
from tallyrail.llm.tokenizing import DEFAULT_FILE, load_encoder, read_tokenizer
from tests.llm.corpus import documents, prose


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("file", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(file):
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    encode = load_encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = Random(0)
    parts = [
        *" \n\t\r\x00\x0b\x1c\x85\xa0\xad ",
        *"aeé1²٣ß中😀́.!'",
        "  ",
        "'s",
        "'LL",
        " the",
        "ing",
        "----",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        "",
        "a<|endoftext|>b",
        "x" * 50_000,
        " " * 50_000 + "a",
        prose(0, 3000, "bb"),
    ]
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text[:50])


def test_enumerates_all_integer_partitions_within_part_limit():
    assert list(iter_integer_partitions(6, 3)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


def test_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    for shape in ((12, 5), (8, 30)):
        matrix = rng.random(shape)
        target = rng.normal(1, 2, shape[0])
        solution = non_negative_least_squares(matrix, target)
        neg_gradient = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and neg_gradient.max() < 1e-6
            and np.abs(neg_gradient * solution).max() < 1e-6
        )


def test_least_squares_needs_fewer_sequences_than_best_fit_decreasing():
    histogram = {4: 10**9, 3: 2 * 10**9}
    assert build_packing_plan(histogram, 10, 3) == {(4, 3, 3): 10**9}
    assert best_fit_decreasing(histogram, 10).total() > 1.1 * 10**9


def test_plan_allocates_exactly_one_slot_per_piece():
    rng = Random(0)
    for _ in range(100):
        histogram = {
            rng.randint(1, 24): rng.choice((1, 7, 1000, 10**11))
            for _ in range(rng.randrange(12))
        }
        slot_counts = Counter()
        for combination, n_sequences in build_packing_plan(histogram, 24, 3).items():
            assert 0 < sum(combination) <= 24 and n_sequences > 0
            slot_counts.update(
                {size: n_sequences * combination.count(size) for size in combination}
            )
        assert slot_counts == histogram


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        None,
        "",
        prose(0, 2000),
        *(prose(i, i % 70) for i in range(100)),
        *["the same text"] * 2500,
    ]
    pieces_by_doc = defaultdict(dict)
    packed = pack_documents(documents(spark, texts), length=100)
    for sequence in assemble_sequences(packed, 100, padding_id=7).collect():
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert token_ids[sequence.n_tokens :] == [7] * (100 - sequence.n_tokens)
        for offset, length, doc_id, start in sequence.pieces:
            assert (
                pieces_by_doc[doc_id].setdefault(
                    start, piece := token_ids[offset : offset + length]
                )
                is piece
            )
    assert [
        sum(dict(sorted(pieces_by_doc[i].items())).values(), [])
        for i in range(len(texts))
    ] == list(map(ids_of, texts))


def test_sample_documents_are_packed_without_gaps_and_with_little_padding(
    spark, samples, ids_of
):
    texts = (
        pq.read_table(samples / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    token_ids_by_doc = [np.array(ids_of(text), "<u4") for text in texts]
    sequences = defaultdict(list)
    for piece in (
        packed_pieces(spark, str(samples / "sf0.001")).orderBy("offset").collect()
    ):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= 2048
    n_tokens = sum(piece.length for pieces in sequences.values() for piece in pieces)
    assert sorted(sequences) == list(range(len(sequences)))
    assert n_tokens == sum(map(len, token_ids_by_doc)) > 0.97 * 2048 * len(sequences)

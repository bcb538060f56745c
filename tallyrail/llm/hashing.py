"""64-bit word and n-gram hashes that are deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``width`` words; empty if there are too few words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = np.full(num_ngrams, width, np.uint64)
    for offset in range(width):
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
    return ngram_hashes

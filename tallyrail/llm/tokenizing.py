"""Encode text as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# The regex that a byte-level pre-tokenizer uses to split text.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_UNBROKEN_RUN_CHARS = 2048


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return Path(path).read_text(encoding="utf-8")


def load_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Return an encoder that produces the same ids as ``tokenizers``, without adding special tokens.

    Plain byte-level BPE runs on ``tiktoken``, which is several times faster. The fast path does
    not apply to text containing an added token or a run of thousands of consecutive space or
    non-space characters, so such text falls back to ``tokenizers``.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    fast_encoder = _to_tiktoken_encoding(config) if _is_plain_byte_bpe(config) else None

    def encode(text: str) -> np.ndarray:
        if (
            fast_encoder
            and not any(token in text for token in added_tokens)
            and not _has_long_unbroken_run(text)
        ):
            return fast_encoder.encode_to_numpy(text, disallowed_special=())
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _has_long_unbroken_run(text: str) -> bool:
    chunk_ends = range(_UNBROKEN_RUN_CHARS, len(text), _UNBROKEN_RUN_CHARS)
    return any(
        " " not in text[end - _UNBROKEN_RUN_CHARS : end].strip() for end in chunk_ends
    )


def _is_plain_byte_bpe(config: Mapping) -> bool:
    """Check for a byte-level BPE that applies merges in token id order, with no other text processing."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or "merges" not in model
        or any(map(model.get, unsupported_options))
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _to_tiktoken_encoding(config: Mapping) -> tiktoken.Encoding:
    # A byte-level vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    added_token_ids = {token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if rank not in added_token_ids
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

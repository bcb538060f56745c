"""Parse a shallow JSON object with a single regular expression.

One pass validates the syntax and each value's format, and captures values verbatim. Only
single-line objects match: requested fields must have the expected format and all others
must be scalars, in any order. A match guarantees valid JSON. A failed match is
inconclusive, so the caller must fall back to a full parser.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence

UNESCAPED_CHAR = r'[^"\\\x00-\x1f]'

_STRING = (
    rf'"{UNESCAPED_CHAR}*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){UNESCAPED_CHAR}*+)*+"'
)
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
# Fast path for codes and timestamps: Java matches enumerated characters faster than ranges.
_SIMPLE_STRING = f'"[-+.:_{string.digits}{string.ascii_letters}]*"'
SCALAR = f"(?>{_SIMPLE_STRING}|{_STRING}|{_NUMBER}|true|false|null)"


def build_object_pattern(field_patterns: Mapping[str, str]) -> str:
    """Build a regex for an object in which each listed field, if present, matches its pattern.

    A capture group retains its last match, so duplicate keys resolve to the last value.
    """
    known_fields = (f'{name}": ?{pattern}' for name, pattern in field_patterns.items())
    unknown_field = f'(?!(?:{"|".join(field_patterns)})"){UNESCAPED_CHAR}*": ?{SCALAR}'
    return rf'\{{(?:"(?:{"|".join(known_fields)}|{unknown_field})(?:, ?(?=")|(?=\}})))*+\}}'


def build_nested_object_pattern(field_patterns: Mapping[str, str]) -> str:
    """Build a regex for a nested object. No other object may follow it, as their captures would mix."""
    return build_object_pattern(field_patterns) + r"(?=[^{]*\z)"


def group(name: str, pattern: str) -> str:
    """Build a named capture group for a value, which must have no escapes; null is captured as empty."""
    return f"(?:null)?+(?<{name}>(?<!null)(?:{pattern})|(?<=null))"


def extract_groups(json: str, pattern: str, group_names: Sequence[str]) -> str:
    """Return SQL for an array of the named groups' unquoted values, with empty strings for missing ones.

    An extra final element is the match flag. It is empty unless the pattern matched the entire
    input; when it is empty, the other elements must be ignored.
    """
    full_pattern = rf"(?s)\A(?:{pattern}\z(?<=(?<matched>.))|.*)"
    group_indexes = {
        name: index
        for index, name in enumerate(re.findall(r"\(\?<(\w+)>", full_pattern), start=1)
    }
    replacement = r"\t".join(
        f"${group_indexes[name]}" for name in [*group_names, "matched"]
    )
    numbered_pattern = re.sub(r"\(\?<\w+>", "(", full_pattern)
    return rf"""split(replace(regexp_replace({json}, r'{numbered_pattern}', '{replacement}'), '"'), '\t')"""

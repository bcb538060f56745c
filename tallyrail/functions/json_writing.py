"""Serialize JSON in the exact format that topic consumers expect.

``to_json`` cannot be used: it omits spaces after separators, writes decimals as
numbers and always writes a fixed number of fractional digits. All functions take and
return SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping


def build_json_object(fields: Mapping[str, str]) -> str:
    """Build a JSON object from already encoded values, preserving field order."""
    entries = (
        f"""'{", " if i else ""}"{name}": ', {value}"""
        for i, (name, value) in enumerate(fields.items())
    )
    return f"concat('{{', {', '.join(entries)}, '}}')"


def encode_json_value(column: str, sql_type: str) -> str:
    """Encode integers as numbers, null as null, and everything else as strings to keep amounts exact."""
    match sql_type:
        case "bigint" | "int":
            encoded = f"string({column})"
        case "string":
            encoded = quote_string(_escape_string(column))
        case "timestamp":
            iso_timestamp = (
                f"""date_format({column}, 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSxxx')"""
            )
            encoded = quote_string(f"replace({iso_timestamp}, '.000000')")
        case _:
            encoded = quote_string(f"string({column})")
    return f"coalesce({encoded}, 'null')"


def quote_string(text: str) -> str:
    """Quote text as a JSON string. The text must not need escaping."""
    return f"""concat('"', {text}, '"')"""


def _escape_string(text: str) -> str:
    """Apply only the escapes that JSON requires, leaving other characters unchanged."""
    escaped_char = r"""CASE WHEN instr('"\\\b\u000C\n\r\t', c) > 0
                         THEN concat('\\', translate(c, '\b\u000C\n\r\t', 'bfnrt'))
                         WHEN ascii(c) < 32 THEN format_string(r'\u%04x', ascii(c))
                         ELSE c END"""
    escaped_text = f"array_join(transform(split({text}, ''), c -> {escaped_char}), '')"
    return rf"""IF({text} RLIKE r'["\\\x00-\x1f]', {escaped_text}, {text})"""

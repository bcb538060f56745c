"""Parse JSON strictly and losslessly, using built-in expressions that never raise.

Spark's parsers alone are not exact enough for monetary amounts: ``from_json`` does not
distinguish strings from numbers, both it and VARIANT convert some numbers through a
double, and both ignore text after the first value. Where that matters, values are parsed
as *tokens*:

====================  ==========================================
JSON value            token
====================  ==========================================
string                ``|`` followed by its content
number                its literal, followed by ``|``
true, false           ``true``, ``false``
object, array         JSON text starting with ``{`` or ``[``
null or absent        SQL null
====================  ==========================================

Object keys are strings too, so they also start with ``|``. All functions take and
return SQL expressions.
"""

from __future__ import annotations

from tallyrail.functions.sql_text import let

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER = rf'"({_STRING_CONTENT})"|(-?[0-9][0-9.eE+-]*+)'


def parse_tokens(json: str, token_schema: str) -> str:
    """Parse valid JSON into a struct of tokens with ``token_schema``; return null if it is not an object."""
    tagged_json = f"""regexp_replace({json}, r'{_STRING_OR_NUMBER}', '"$2|$1"')"""
    return (
        f"try_variant_get(try_parse_json({tagged_json}), '$', 'struct<{token_schema}>')"
    )


def parse_variant(json: str) -> str:
    """Parse the text as a VARIANT; return null unless it is a single JSON value with no trailing content."""
    return let(
        "parsed",
        f"try_parse_json({_wrap_with_hash(json)})",
        f"""IF(try_variant_get(parsed, '$.items[1].seal', 'bigint') = xxhash64({json}),
               try_variant_get(parsed, '$.items[0]'), NULL)""",
    )


def is_json(json: str) -> str:
    """Return true if the text is a single JSON value with no trailing content, otherwise false."""
    return f"({parse_variant(json)} IS NOT NULL)"


def unwrap_json_string(json: str) -> str:
    """Decode a JSON string to its content; return any other value unchanged."""
    return f"""IF(startswith({json}, '{{') OR NOT {json} RLIKE r'^\\s*"',
                  {json}, try_variant_get(try_parse_json({json}), '$', 'string'))"""


def shape(json: str) -> str:
    """Empty a valid object's string values and truncate its numbers to one digit; leave non-objects unchanged."""
    key_pattern = rf'("{_STRING_CONTENT}"\s*+:)'
    masked = rf"""regexp_replace({json}, r'{key_pattern}|("){_STRING_CONTENT}(")|([0-9])[0-9.eE+-]*+', '$1$2$3$4')"""
    return f"IF(startswith({json}, '{{'), {masked}, {json})"


def _wrap_with_hash(json: str) -> str:
    """Wrap the text in an array followed by its hash, which is at index 1 only if the text is a single value."""
    return f"""concat('{{"items":[', {json}, ',{{"seal":', string(xxhash64({json})), '}}]}}')"""

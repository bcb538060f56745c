"""Convert JSON values to column types, returning null for invalid values.

Spark's casts are more lenient than the stage tables ('2026-9' as a date, a tab around a
number), so the format is validated first. Values matching a *fast-path* pattern are known
to be valid and need only a cast. All others are converted from their tokens, described in
:mod:`tallyrail.functions.json_tokens`. The functions take and return SQL expressions.
"""

from __future__ import annotations

from tallyrail.entities import Field
from tallyrail.functions.json_patterns import UNESCAPED_CHAR
from tallyrail.functions.sql_text import let

_NUMBER_PATTERN = r"^-?[0-9]"
_INTEGER_PATTERN = r"^-?[0-9]+\|"
_INTEGER_STRING_PATTERN = r"^\| *[+-]?[0-9]+ *\z"
_SHORT_DECIMAL_PATTERN = r"-?[0-9]{1,18}(\.[0-9]{1,3})?"
_SHORT_NUMERIC_PATTERN = rf"^(\|{_SHORT_DECIMAL_PATTERN}|{_SHORT_DECIMAL_PATTERN}\|)\z"
_NUMERIC_PATTERN = (
    r"^\|? *(?:\+|(-))?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    r"^\|(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"([T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)

_SAFE_DATE_PATTERN = (
    "[12][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_SAFE_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?(?:[+-][01][0-7]:[0-5][0-9]|Z)?"


def get_fast_path_pattern(field: Field) -> str:
    """Return the regex for JSON values that :func:`convert_fast_path` can convert."""
    match field.sql_type:
        case "bigint" | "int":
            max_digits = 18 if field.sql_type == "bigint" else 9
            return (
                f'[1-9][0-9]{{0,{max_digits - 1}}}|" *[+-]?[0-9]{{1,{max_digits}}} *"'
            )
        case "string":
            return f'"{UNESCAPED_CHAR}{{1,{field.max_length}}}+ *"'
        case "date" | "timestamp":
            return f'"{_SAFE_DATE_PATTERN}(?:[T ]{_SAFE_TIME_PATTERN})?"'
        case decimal_type:
            # Allow one fewer integer digit than the type holds, so rounding cannot overflow.
            max_digits = {"decimal(18,2)": 15, "decimal(5,2)": 2}[decimal_type]
            number_pattern = (
                rf"-?(?:0|[1-9][0-9]{{0,{max_digits - 1}}})(?:\.[0-9]{{1,9}})?"
            )
            return f'" *{number_pattern} *"|{number_pattern}'


def convert_fast_path(text: str, field: Field) -> str:
    """Cast the unquoted text of a JSON value that matched the fast-path pattern to the field's type."""
    cast_inputs = {
        "string": f"substring({text}, 1, {field.max_length})",
        "date": f"substring({text}, 1, 10)",
        "timestamp": f"replace({text}, '+00:00')",
    }
    return f"CAST({cast_inputs.get(field.sql_type, text)} AS {field.sql_type})"


def convert_token(token: str, number: str, field: Field) -> str:
    """Convert a token to the field's type; ``number`` is the result of :func:`as_number` for the token.

    A bigint accepts numbers (truncated toward zero), integer strings and booleans. An int accepts
    integer strings and numbers, and a decimal any numeric string or number; both round half away
    from zero. A date uses the date part as written, regardless of any time and offset.
    """
    is_int_string_or_number = (
        f"{token} RLIKE r'{_INTEGER_STRING_PATTERN}|{_NUMBER_PATTERN}'"
    )
    match field.sql_type:
        case "bigint":
            return f"""CASE WHEN {is_int_string_or_number} THEN try_cast({number} AS bigint)
                            WHEN {token} = 'true' THEN 1L WHEN {token} = 'false' THEN 0L END"""
        case "int":
            return f"CASE WHEN {is_int_string_or_number} THEN try_cast(round({number}) AS int) END"
        case "string":
            return let(
                "text", as_text(token), enforce_max_length("text", field.max_length)
            )
        case "date":
            date_expr = f"try_cast(substring({token}, 2, 10) AS date)"
            return f"CASE WHEN {token} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {date_expr} END"
        case "timestamp":
            return f"CASE WHEN {token} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {_parse_timestamp(token)} END"
        case decimal_type:
            return f"try_cast({number} AS {decimal_type})"


def as_number(token: str) -> str:
    """Parse a number or numeric string, truncated to the three decimal places needed for later rounding.

    The decimal point is shifted with string operations, so no precision is lost and an exponent
    such as ``e-999999999`` cannot make a task compute a huge power.
    """
    text = f"IF({token} RLIKE r'{_NUMBER_PATTERN}', replace({token}, '|'), {token})"
    parts = f"split(regexp_replace({text}, r'{_NUMERIC_PATTERN}', '$1,$2,$3,$4'), ',')"
    point_position = "length(part[1]) + coalesce(try_cast(part[3] AS double), 0D) + 3"
    width = f"int(greatest(0, least({point_position}, length({token}) + 40)))"
    thousandths = (
        f"concat(part[0], '0', rpad(concat(part[1], part[2]), {width}, '0'), 'e-3')"
    )
    value = let("part", parts, f"try_cast({thousandths} AS decimal(38,3))")
    return f"""CASE WHEN {token} RLIKE r'{_SHORT_NUMERIC_PATTERN}'
                    THEN CAST(replace({token}, '|') AS decimal(38,3))
                    WHEN {text} RLIKE r'{_NUMERIC_PATTERN}' THEN {value} END"""


def as_text(token: str) -> str:
    """Convert a string or integer token to text; return null for any other token."""
    return f"""CASE WHEN startswith({token}, '|') THEN substring({token}, 2)
                    WHEN {token} = '-0|' THEN '0'
                    WHEN {token} RLIKE r'{_INTEGER_PATTERN}' THEN replace({token}, '|') END"""


def enforce_max_length(text: str, max_length: int) -> str:
    """Truncate to ``max_length`` characters, or return null if that would drop more than trailing spaces."""
    truncated = f"substring({text}, 1, {max_length})"
    return f"CASE WHEN length(rtrim({text})) <= {max_length} THEN {truncated} END"


def is_blank(token: str) -> str:
    """Check whether the value is missing, null, "", zero, false, [] or {}."""
    return (
        rf"({token} RLIKE r'^(\||false|\[]|\{{}}|-?0[.0]*([eE].*)?\|)\z') IS NOT FALSE"
    )


def _parse_timestamp(token: str) -> str:
    """Parse a timestamp token, manually applying UTC offsets beyond the cast's 18-hour limit."""
    local_timestamp = (
        f"try_cast(substring({token}, 2, length({token}) - 7) AS timestamp)"
    )
    offset = f"try_cast(substring({token}, -6) AS interval hour to minute)"
    return f"coalesce(try_cast(substring({token}, 2) AS timestamp), {local_timestamp} - {offset})"

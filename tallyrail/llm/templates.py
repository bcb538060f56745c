"""Tokenize text and build templates with typed placeholders, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

# Matches a word, a number with its separators, or a currency or percent sign. Other punctuation is ignored.
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,:/][0-9]++){0,8}|[\p{Sc}%]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*+\p{Ll}"

_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
_UNIT_SYMBOLS = list("$€£¥₹¢%")
# These count as units only when they directly follow a number.
_UNIT_WORDS = """mm cm m km ft yd mi mg g kg t oz lb lbs ml cl l gal ms s sec min h hr hrs mph kph kmh kb mb gb tb
    w kw kwh v hz usd eur gbp chf yen pence percent foot feet inch inches century centuries celsius
    fahrenheit""".split()
_COUNTABLE_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram kilo ton tonne ounce pound milliliter millilitre liter litre gallon pint quart cup
    second minute hour day week month year decade dollar cent euro franc peso rupee degree watt volt byte""".split()
_UNITS = [*_UNIT_WORDS, *_COUNTABLE_UNITS, *(f"{unit}s" for unit in _COUNTABLE_UNITS)]


def tokenize(text: Column) -> Column:
    """Split text into tokens, preserving case. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 0)


def lowercase_tokens(tokens: Column) -> Column:
    """Lowercase each token without substituting placeholders."""
    return F.transform(tokens, lambda token: F.lower(token))


def build_template(tokens: Column, mask_names: bool = True) -> Column:
    """Replace each token with its placeholder, or lowercase it if none applies.

    With ``mask_names``, every capitalised word is treated as a name, even at the start of a
    sentence, where names are indistinguishable from other words. ``tokens`` should be a plain
    column reference, because it is evaluated once per token.
    """

    def is_number(word: Column) -> Column:
        return F.ascii(word).between(ord("0"), ord("9")) | word.isin(_NUMBER_WORDS)

    def mask_token(word: Column, index: Column) -> Column:
        original = F.get(tokens, index)
        is_unit = F.when(word.isin(_UNIT_SYMBOLS), True).otherwise(
            is_number(F.lower(F.get(tokens, index - 1)))
        )
        placeholder = F.when(is_number(word), NUMBER).when(
            word.isin(*_UNIT_SYMBOLS, *_UNITS) & is_unit, UNIT
        )
        if mask_names:
            placeholder = placeholder.when(
                (word != original) & original.rlike(_CAPITALISED_PATTERN), NAME
            )
        return placeholder.otherwise(word)

    return F.transform(lowercase_tokens(tokens), mask_token)


def count_literals(template: Column) -> Column:
    """Count the template tokens that are not placeholders."""
    return F.size(F.filter(template, lambda token: ~token.isin(*PLACEHOLDERS)))

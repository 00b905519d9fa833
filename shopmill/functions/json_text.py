"""Strict validation and normalization of JSON strings."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    to_json,
    transform,
    try_parse_json,
    when,
)

_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?\d[\d.eE+-]*+"

# Matches empty (falsy) JSON values: [], {}, null, "", false and zero.
EMPTY_VALUE_PATTERN = (
    rf'^{_WHITESPACE}(?:\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}|null|""|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?)'
    rf"{_WHITESPACE}\z"
)

_END_SENTINEL = "end of document"
_STRICT_PARSING = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_empty_value(text: Column) -> Column:
    """Return true if the text is the JSON value ``[]``, ``{}``, null, ``""``, false or 0."""
    return text.rlike(EMPTY_VALUE_PATTERN)


def strict_array_length(text: Column) -> Column:
    """Return the array length if the entire text is one valid JSON array, otherwise null.

    ``json_array_length`` accepts single quotes, and all of Spark's JSON parsers ignore trailing
    content after the first value. Instead, the text is wrapped in an array ending with a sentinel,
    which is the second element only if the text is exactly one value.
    """
    wrapped = concat(lit("["), text, lit(f',[{{"{_END_SENTINEL}":true}}]]'))
    # This schema skips the elements' content. from_json is faster but fails on non-object
    # elements, so those inputs fall back to the variant parser.
    schema = f"array<array<struct<`{_END_SENTINEL}`: boolean>>>"
    parsed = coalesce(
        from_json(wrapped, schema, _STRICT_PARSING),
        try_parse_json(wrapped).try_cast(schema),
    )

    def get_length(wrapper: Column) -> Column:
        is_single_value = get(get(wrapper, 1), 0)[_END_SENTINEL]
        return when(is_single_value, array_size(get(wrapper, 0)))

    # The one-element array binds the result to a lambda variable, so the text is parsed only once.
    return transform(array(parsed), get_length)[0]


def quote_numbers(text: Column, key: str) -> Column:
    """Convert numeric values of ``key`` to JSON strings, so that ``12.90`` stays ``12.90``."""
    hex_codes = [f"{ord(character):04x}" for character in key]
    literal_pattern = "".join(rf"\x{{{code}}}" for code in hex_codes)
    escape_aware_pattern = "".join(
        rf"(?:\x{{{code}}}|\\u(?i:{code}))" for code in hex_codes
    )
    replacement = json.dumps(key).replace("\\", "\\\\").replace("$", "\\$") + ':"$1"'

    def quote_values(column: Column) -> Column:
        escaped, literal = (
            regexp_replace(
                column,
                rf'"{pattern}"{_WHITESPACE}:{_WHITESPACE}({_NUMBER})',
                replacement,
            )
            for pattern in (escape_aware_pattern, literal_pattern)
        )
        # Matching the literal key is several times faster, and keys are rarely escaped.
        return when(column.rlike(rf"\\u(?i:{'|'.join(hex_codes)})"), escaped).otherwise(
            literal
        )

    return transform(array(text), quote_values)[0]


def canonical_json(variant: Column) -> Column:
    """Serialize a variant so that two strings are equal if and only if their JSON values are.

    Serializing a variant sorts its keys and normalizes whitespace, escapes and decimals. Numbers
    parsed from scientific notation are still written as doubles, so any output that may contain
    one is rewritten in plain decimal notation.
    """

    def to_plain_decimal(token: Column) -> Column:
        fixed_point = format_string("%.330f", token.cast("double") + 0.0)
        trimmed = regexp_replace(fixed_point, r"\.?0++$", "")
        return when(token.rlike(r"^-?\d++\.(?:0$|\d++E)"), trimmed).otherwise(token)

    def normalize_doubles(text: Column) -> Column:
        tokens = regexp_extract_all(text, lit(rf'"(?:[^"\\]++|\\.)*+"|{_NUMBER}|.'), 0)
        has_double = text.rlike(r"\d(?:\.0\b|E-?\d)")
        return when(
            has_double, array_join(transform(tokens, to_plain_decimal), "")
        ).otherwise(text)

    return transform(array(to_json(variant)), normalize_doubles)[0]

"""Strict parsing of a string as exactly one JSON object.

By default, `from_json` accepts single quotes and NaN, ignores content after the first value, and
cannot distinguish malformed JSON from an object with a type mismatch in one field. This module
inserts an end marker before the final closing brace. The parser finds the marker at the top level
only if the entire input is a single object:

    {"a": 1}          becomes  {"a": 1,"<end>":true}          marker found
    {"a": 1}{"b": 2}  becomes  {"a": 1}{"b": 2,"<end>":true}  the parser stops before it
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Use random sentinels to avoid collisions with payload content.
_END, _REJECTED, _NUMBER_TAG = (f"_{secrets.token_hex(8)}" for _ in range(3))

_END_MARKER = f'"{_END}":true'
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_EMPTY_OBJECT_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
)
_CLOSING_BRACE_PATTERN = rf"\}}{_WHITESPACE_PATTERN}\z"

# The parser rejects the entire input if a number exceeds this length.
_MAX_NUMBER_LENGTH = 1000
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_OVERLONG_NUMBER_LOOKAHEAD = rf"(?=[-+.\deE]{{{_MAX_NUMBER_LENGTH}}})"
# A double preserves at least 15 significant digits.
_PRECISION_LOSS_LOOKAHEAD = rf"(?:(?=-?(?:\d{{4,}}+\.|\d++\.\d{{13}}|[\d.]++[eE]))|{_OVERLONG_NUMBER_LOOKAHEAD})"


def is_object(text: Column) -> Column:
    """Check that the text is exactly one well-formed JSON object."""
    return _parse(text, StructType())[_END].isNotNull()


def with_parsed_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse the text into a new struct column, which is null unless the text is one JSON object.

    A type mismatch nulls only the affected field. Valid input is parsed only once.
    """

    def is_single_object(parsed: Column) -> Column:
        return parsed[_END].isNotNull() & (parsed[_REJECTED].isNull() | is_object(text))

    # Use a generator so Catalyst does not inline the parse expression into each downstream filter.
    valid_objects = F.filter(F.array(_parse(text, schema)), is_single_object)
    return df.withColumn(output_col, F.explode_outer(valid_objects))


def has_type_mismatch(parsed: Column) -> Column:
    """Check whether `with_parsed_object` nulled a value that did not match its field's type."""
    return parsed[_REJECTED].isNotNull()


def get_string_field(parsed: Column, name: str, text: Column) -> Column:
    """Return a parsed string field, preserving the original digits of a numeric value.

    The parser converts floating-point literals to doubles, which can lose precision. Only values
    that appear to have been converted are re-extracted from the raw text.
    """
    value = parsed[name]
    literals = F.regexp_extract_all(
        text,
        F.lit(
            rf'"{name}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({_NUMBER_PATTERN})'
        ),
        1,
    )
    rounded = F.btrim(value, F.lit('"')).try_cast("double")
    last, first = (F.try_element_at(literals, F.lit(index)) for index in (-1, 1))
    original = F.coalesce(
        *(
            F.when(literal.cast("double") == rounded, literal)
            for literal in (last, first)
        ),
        value,
    )
    return F.when(
        value.contains(".") | value.endswith('Infinity"'), original
    ).otherwise(value)


def escape_numbers(text: Column) -> Column:
    """Convert numbers that could lose precision during parsing to tagged strings."""
    needs_escaping = text.rlike(
        rf"[:,\[]{_WHITESPACE_PATTERN}(?=[-\d]){_PRECISION_LOSS_LOOKAHEAD}"
    )
    escaped = _quote_numbers(text, _PRECISION_LOSS_LOOKAHEAD, _NUMBER_TAG)
    return F.when(needs_escaping, escaped).otherwise(text)


def unescape_numbers(text: Column) -> Column:
    """Restore the numeric literals in any fragment of `escape_numbers` output."""
    restored = F.regexp_replace(text, f'"{_NUMBER_TAG}([^"]*)"', "$1")
    return F.when(text.contains(_NUMBER_TAG), restored).otherwise(text)


def _quote_numbers(text: Column, lookahead: str, tag: str = "") -> Column:
    """Quote the numbers that match `lookahead`, ignoring any inside string literals."""
    skip_pattern = rf'"(?:[^"\\]++|\\.)*+"|[^-"\d]++|(?!{lookahead}){_NUMBER_PATTERN}'
    not_key_lookahead = rf"(?!{_WHITESPACE_PATTERN}:)"
    return F.regexp_replace(
        text,
        rf"\G((?:{skip_pattern})*+)({_NUMBER_PATTERN}){not_key_lookahead}",
        f'$1"{tag}$2"',
    )


def _parse(text: Column, schema: StructType) -> Column:
    internal_fields = [
        StructField(_END, BooleanType()),
        StructField(_REJECTED, StringType()),
    ]
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _REJECTED}
    # Quote overlong numbers: string fields accept them, and other types null only that field.
    is_long = F.octet_length(text) > _MAX_NUMBER_LENGTH
    marked = F.when(
        is_long, _quote_numbers(_add_end_marker(text), _OVERLONG_NUMBER_LOOKAHEAD)
    ).otherwise(_add_end_marker(text))
    return F.from_json(marked, StructType([*schema, *internal_fields]), options)


def _add_end_marker(text: Column) -> Column:
    """Insert the end marker. Nearly all inputs take the first branch, avoiding a costly regex."""
    suffix = f",{_END_MARKER}}}"
    prefix = F.substr(text.cast("binary"), F.lit(1), F.octet_length(text) - 1).cast(
        "string"
    )
    return (
        F.when(
            text.startswith('{"') & text.endswith("}"), F.concat(prefix, F.lit(suffix))
        )
        .when(text.rlike(_EMPTY_OBJECT_PATTERN), f"{{{_END_MARKER}}}")
        .otherwise(F.regexp_replace(text, _CLOSING_BRACE_PATTERN, suffix))
    )

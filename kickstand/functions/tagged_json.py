"""Type-preserving parsing of JSON values whose types are not known in advance.

`from_json` can read any value as a string, but then "12" is indistinguishable from 12. An explicit
type does not work for arrays, as one mismatched element nulls the whole array, and variants turn
7.0 into 7. This module instead inserts a space after every quote before parsing. The space is
ignored after a closing quote; after an opening quote it tags the value as a string:

    {"a": ["12", 12]}  becomes  {" a" : [" 12" , 12]}  and parses as  " a" -> [" 12", "12"]
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from kickstand.functions.strict_json import STRICT_JSON_OPTIONS

_TAG = " "


def tag(text: Column) -> Column:
    """Tag every string and key in the JSON text."""
    tagged = F.replace(text, F.lit('"'), F.lit(f'"{_TAG}'))
    # Tag Unicode-escaped quotes too, because `as_string` strips the space after every quote.
    with_tagged_escapes = F.regexp_replace(
        tagged, r"(?<!\\)(?:\\\\)*+\\u0022", f"$0{_TAG}"
    )
    return F.when(text.contains("\\u0022"), with_tagged_escapes).otherwise(tagged)


def schema(**fields: DataType) -> StructType:
    """Build the schema for a tagged object with the given fields."""
    return StructType(
        [StructField(_TAG + name, data_type) for name, data_type in fields.items()]
    )


def parse(text: Column, data_type: StructType | str) -> Column:
    """Tag and parse text that is known to be valid JSON."""
    return F.from_json(tag(text), data_type, STRICT_JSON_OPTIONS)


def get_field(parsed: Column, *path: str) -> Column:
    """Return the value at the given field path in a tagged object."""
    for name in path:
        parsed = parsed[_TAG + name]
    return parsed


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, string, object, array, boolean or number."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the untagged text of a string or key, or null for any other type."""
    untagged = F.replace(F.substr(value, F.lit(2)), F.lit(f'"{_TAG}'), F.lit('"'))
    return F.when(value.startswith(_TAG), untagged)


def as_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to `data_type`; return null for non-numbers or if the cast fails."""
    return F.when(~value.startswith(_TAG), value.try_cast(data_type))

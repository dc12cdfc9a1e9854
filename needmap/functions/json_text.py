"""Strict, typed JSON parsing that does not depend on session settings.

By default, Spark's parser accepts single quotes, NaN and trailing content. Its ``variant`` type fails on duplicate
keys, and its ``string`` type cannot distinguish 7 or [1] from "7" or "[1]". To preserve types, every string value is
prefixed with a tag before parsing. A field parsed as ``string`` is then a *tagged value*: null, a tagged string, or the
JSON text of any other type. The functions below decode these values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from needmap.functions.nested import let

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "needmap_end_of_text"
_STRING_TAG = "'"
_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"'
# Matches everything up to and including the opening quote of the next string that is not a key.
_UP_TO_STRING_VALUE = rf'(?s)\G((?:[^"]++|"{_STRING_TAIL}(?=\s*+:))*+")'


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Call ``from_json`` with its non-standard syntax extensions disabled."""
    return F.from_json(text, schema, _STRICT_OPTIONS)


def tag_json(text: Column | str) -> Column:
    """Convert the JSON text of an object or array to a tagged value."""
    return F.regexp_replace(
        text, f"{_UP_TO_STRING_VALUE}({_STRING_TAIL})", f"$1{_STRING_TAG}$2"
    )


def untag_json(value: Column | str) -> Column:
    """Convert a tagged object or array back to plain JSON text."""
    return F.regexp_replace(
        value, f"{_UP_TO_STRING_VALUE}{_STRING_TAG}({_STRING_TAIL})", "$1$2"
    )


def parse_json_object(text: Column | str, *field_names: str) -> Column:
    """Extract the given fields as tagged values, or return null unless ``text`` is exactly one complete JSON object.

    The text is parsed as the first element of a two-element array that ends with a sentinel. The parser finds the
    sentinel in that position only if the text is not truncated and has no trailing content. The sentinel holds a hash
    of the text so that the input cannot forge it. For duplicate keys, the last value is used.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        tag_json(text),
        F.lit(f',{{"{_END_SENTINEL}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    parsed = parse_strict_json(
        wrapped, f"array<{_string_struct_schema(*field_names, _END_SENTINEL)}>"
    )
    return let(
        parsed,
        lambda pair: F.when(
            F.get(pair, 1)[_END_SENTINEL] == checksum.cast("string"), F.get(pair, 0)
        ),
    )


def parse_json_fields(value: Column, *field_names: str) -> Column:
    """Extract the given fields as tagged values, or return null if ``value`` is not an object."""
    return parse_strict_json(
        F.when(value.startswith("{"), value), _string_struct_schema(*field_names)
    )


def json_entries(value: Column) -> Column:
    """Return an object's ``key``/``value`` entries in document order, including duplicates; null for non-objects."""
    return F.map_entries(
        parse_strict_json(F.when(value.startswith("{"), value), "map<string, string>")
    )


def json_elements(value: Column) -> Column:
    """Return an array's elements as tagged values, or null if ``value`` is not an array."""
    return parse_strict_json(F.when(value.startswith("["), value), "array<string>")


def parse_json_records(value: Column, *field_names: str) -> Column:
    """Apply ``parse_json_fields`` to each array element. Arrays containing only objects are parsed in a single pass."""
    fast_path = parse_strict_json(
        F.when(value.startswith("["), value),
        f"array<{_string_struct_schema(*field_names)}>",
    )
    return F.coalesce(
        fast_path,
        F.transform(
            json_elements(value),
            lambda element: parse_json_fields(element, *field_names),
        ),
    )


def parse_json_number(value: Column) -> Column:
    """Parse a JSON number as a double. Strings and booleans are not coerced and yield null."""
    return value.try_cast("double")


def parse_json_integer(value: Column) -> Column:
    """Parse a JSON number as a bigint, or return null if it has a fractional part or overflows."""
    decimal_value = value.try_cast("decimal(38, 18)")
    return F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))


def json_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2)))


def json_value_to_text(value: Column) -> Column:
    """Return the content of a JSON string, or the JSON text of any other value."""
    return F.coalesce(
        json_string(value),
        F.when(value.contains(_STRING_TAG), untag_json(value)),
        value,
    )


def _string_struct_schema(*field_names: str) -> str:
    return f"struct<{', '.join(f'`{name}` string' for name in field_names)}>"

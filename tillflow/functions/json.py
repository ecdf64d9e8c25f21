"""Strict JSON parsing that rejects malformed messages Spark's own parser would accept."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_values,
    regexp_extract,
    replace,
    size,
    substring,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_SENTINEL = f"s{secrets.token_hex(8)}"


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Each filter pushed through a plain projection would re-evaluate the expression.
    """
    return explode(array(expr))


def parse_object(text: Column, schema: str, sentinel_field: str) -> Column:
    """Parse text containing exactly one complete JSON object, or return null otherwise.

    ``from_json`` ignores trailing content and returns partial results for malformed input. To
    detect both, the text is parsed as the first element of an array, followed by a sentinel object
    with only the string field ``sentinel_field``. The array's key and the sentinel's value are a
    random secret, so input that closes the array can neither forge the sentinel nor reopen it.
    """
    sentinel_json = json.dumps({sentinel_field: _SENTINEL})
    envelope = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    parsed = from_json(
        envelope, f"{_SENTINEL} array<{schema}>, fault string", _STRICT_JSON_OPTIONS
    )

    def unwrap(parsed_envelope: Column) -> Column:
        elements = parsed_envelope[_SENTINEL]
        has_sentinel = (size(elements) == 2) & (
            get(elements, 1)[sentinel_field] == _SENTINEL
        )
        return when(has_sentinel & parsed_envelope["fault"].isNull(), elements[0])

    # Bind the result to a lambda variable via a one-element array so the text is parsed only once.
    return transform(array(parsed), unwrap)[0]


def extract_integer_field(text: Column, field: str, max_digits: int) -> Column:
    """Extract a field that is an unsigned JSON integer of up to ``max_digits`` digits, or null."""
    # Replace -0 because the parser would drop its sign.
    marked = replace(_with_marked_strings(text), lit("-0"), lit("-1"))
    value = parse_object(marked, f"struct<` {field}`: string>", f" {field}")[
        f" {field}"
    ]
    return regexp_extract(value, rf"\A\d{{1,{max_digits}}}\z", 0).try_cast("bigint")


def field_types(text: Column) -> Column:
    """Return the JSON type of each top-level value in order, or null if not a valid object."""

    def infer_type(value: Column) -> Column:
        first_char = substring(value, 1, 1)
        return (
            when(first_char == " ", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    fields = parse_object(_with_marked_strings(text), "map<string, string>", "seal")
    return transform(map_values(fields), infer_type)


def _with_marked_strings(text: Column) -> Column:
    """Prefix the contents of every JSON string with a space to distinguish it from other types.

    ``"7"`` and ``7`` are identical when parsed as strings. Adding a space after every double quote
    distinguishes them and keeps the document valid.
    """
    return replace(text, lit('"'), lit('" '))

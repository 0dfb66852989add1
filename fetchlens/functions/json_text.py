"""Strict parsers for JSON and its numbers, dates and timestamps. Malformed input returns null."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark ignores trailing content after the first JSON value. To detect it, the input is parsed as
# the first element of an array and accepted only if this sentinel is the second element.
# The key is random so that the input cannot spoof it.
_SENTINEL_KEY = f"end_{secrets.token_hex(16)}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":""}}'

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNQUOTED_NUMBER_PATTERN = (
    r'("(?<=\w")\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
)
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\s*\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z"


def _first_if_complete(items: Column, is_sentinel) -> Column:
    # Transforming a single-element array binds the value to a variable, so it is parsed only once.
    def extract_first(parsed: Column) -> Column:
        return when((size(parsed) == 2) & is_sentinel(get(parsed, 1)), get(parsed, 0))

    return transform(array(items), extract_first)[0]


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse one complete JSON object into a struct of strings, preserving numbers as written."""
    quoted_json = regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    wrapped_json = concat(lit("["), quoted_json, lit(f",{_SENTINEL_OBJECT}]"))
    schema_with_sentinel = StructType(
        [*schema.fields, StructField(_SENTINEL_KEY, StringType())]
    )
    items = from_json(
        wrapped_json, ArrayType(schema_with_sentinel), _STRICT_JSON_OPTIONS
    )
    return _first_if_complete(items, lambda item: item[_SENTINEL_KEY].isNotNull())


def parse_object_array(text: Column) -> Column:
    """Parse one complete JSON array into an array of string maps; non-object items become null.

    Unlike a struct, a map distinguishes a missing key from a null value.
    """
    wrapped_json = concat(lit("["), text, lit(f",[{_SENTINEL_OBJECT}]]"))
    # One non-object item makes from_json fail for the whole array, so fall back to per-item parsing.
    bulk_parsed = from_json(
        wrapped_json, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )
    items = coalesce(bulk_parsed, _parse_items_individually(wrapped_json))
    return _first_if_complete(
        items, lambda item: get(item, 0)[_SENTINEL_KEY].isNotNull()
    )


def _parse_items_individually(wrapped_json: Column) -> Column:
    def split_items(text: Column) -> Column:
        return from_json(text, "array<array<string>>", _STRICT_JSON_OPTIONS)

    def parse_item(item: Column, masked_item: Column) -> Column:
        return when(
            masked_item.startswith("{"),
            from_json(item, "map<string,string>", _STRICT_JSON_OPTIONS),
        )

    # A string item can look like an object once unquoted, so check a copy with all strings emptied.
    masked_items = split_items(regexp_replace(wrapped_json, _STRING_PATTERN, '""'))
    return zip_with(
        split_items(wrapped_json),
        masked_items,
        lambda raw, masked: zip_with(raw, masked, parse_item),
    )


def parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent. A plain cast would also accept ``1f``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``YYYY-MM-DD`` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z`` format."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))

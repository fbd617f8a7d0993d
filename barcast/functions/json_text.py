"""Strict JSON parsing with Spark's built-in parser."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    lit,
    map_keys,
    sha1,
    size,
    when,
)

from barcast.functions.columns import let

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_with_sentinel(text: Column, sentinel: Column, data_type: str) -> Column:
    """Parse ``[text, sentinel]`` as a JSON array, returning null unless it has two elements.

    ``from_json`` ignores trailing content after the first value, but rejects it inside an array.
    The input could close the array itself, so callers must check that the sentinel is last. The
    sentinel contains the input's hash, so the input cannot forge it.
    """
    json_array = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed = from_json(json_array, f"array<{data_type}>", _STRICT)
    return let(parsed, lambda items: when(size(items) == 2, items))


def object_keys(text: Column) -> Column:
    """Return the keys if ``text`` is exactly one JSON object, otherwise null."""
    parsed = _parse_with_sentinel(
        text, format_string('{"%s":""}', sha1(text)), "map<string,string>"
    )
    return let(
        parsed, lambda items: when(items[1][sha1(text)].isNotNull(), map_keys(items[0]))
    )


def parse_string(text: Column) -> Column:
    """Parse a single JSON string, returning null if there is trailing content."""
    parsed = _parse_with_sentinel(text, format_string('"%s"', sha1(text)), "string")
    return let(parsed, lambda items: when(items[1] == sha1(text), items[0]))


def parse_number_array(text: Column) -> Column:
    """Parse a non-empty JSON array of numbers, which may be double-encoded as a JSON string."""
    unquoted = when(text.rlike(r'\A\s*+"'), parse_string(text)).otherwise(text)
    is_numeric_array = unquoted.rlike(r"\A\s*+\[\s*+[-0-9][-+0-9.eE,\s]*+\]\s*+\z")
    return when(is_numeric_array, from_json(unquoted, "array<double>", _STRICT))

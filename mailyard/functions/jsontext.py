"""Strict checks and last-value-wins reading of JSON text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often it is used, also inside functions over arrays."""
    return F.element_at(F.transform(F.array(value), use), 1)


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value (null for a missing text).

    Spark's readers ignore what follows the first value. Inside an object and
    inside an array of length one, only a text without such a rest can be read.
    """
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, broken string", STRICT)
    length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return inside["broken"].isNull() & (F.coalesce(length, F.lit(0)) == 1)


def json_map(text: Column) -> Column:
    """A JSON object's values as text by key; of a repeated key the last value counts.

    Anything else gives an empty map.
    """
    empty = F.create_map().cast("map<string,string>")

    def last_values(parsed: Column) -> Column:
        entries, keys = F.map_entries(parsed), F.array_distinct(F.map_keys(parsed))
        last = F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"])
        return F.when(F.size(keys) == F.size(entries), parsed).otherwise(F.map_from_arrays(keys, last))

    return once(F.coalesce(F.from_json(text, "map<string,string>"), empty), last_values)

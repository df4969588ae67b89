"""Strict JSON parsing. Spark's built-in parsers stop after the first value and ignore trailing content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    is_variant_null,
    lit,
    size,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value with no duplicate object keys.

    The text is parsed inside both an array and an object, as trailing content can close either wrapper but not both.
    """
    parsed_array = try_parse_json(concat(lit("["), text, lit("]"))).try_cast(
        "array<variant>"
    )
    parsed_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    single_value = transform(
        array(parsed_array), lambda values: when(size(values) == 1, values[0])
    )[0]
    return when(parsed_object.isNotNull(), single_value)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    first_char = substring(to_json(value), 1, 1)
    type_expr = when(is_variant_null(value), "null")
    for start_chars, type_name in (
        ("{", "object"),
        ("[", "array"),
        ('"', "string"),
        ("tf", "boolean"),
    ):
        type_expr = type_expr.when(first_char.isin(*start_chars), type_name)
    return type_expr.when(first_char.isNotNull(), "number")

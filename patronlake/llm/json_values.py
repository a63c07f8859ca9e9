"""Strict JSON parsing and JSON Schema validation as column expressions over variants."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    length,
    lit,
    map_filter,
    map_values,
    parse_json,
    rint,
    size,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Possible first characters of a serialised value of each JSON type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
# Maps each bound keyword to the JSON type it applies to and its comparison operator.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_strict_json(text: Column | str) -> Column:
    """Parse exactly one JSON value, returning null if the text is invalid or has duplicate keys.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    sentinel_matches = try_variant_get(parsed_array, "$[1]", "bigint") == sentinel
    return when(sentinel_matches, try_variant_get(parsed_array, "$[0]", "variant"))


def matches_schema(value: Column, schema: Mapping | bool) -> Column:
    """Check whether a variant conforms to a JSON Schema. A missing value (SQL null) is invalid.

    Supports ``type``, ``enum``, ``const``, ``anyOf``, ``properties``, ``required``,
    ``additionalProperties``, ``items``, ``pattern`` and numeric and length bounds. Any other
    validation keyword raises a ValueError rather than being silently ignored.
    """
    if isinstance(schema, bool):
        return value.isNotNull() & lit(schema)
    return reduce(operator.and_, _schema_conditions(value, schema), value.isNotNull())


def _schema_conditions(value: Column, schema: Mapping) -> Iterator[Column]:
    properties = try_variant_get(value, "$", "map<string, variant>")
    items = try_variant_get(value, "$", "array<variant>")
    text = try_variant_get(value, "$", "string")
    operands_by_type = {
        "number": _as_double(value),
        "string": length(text),
        "array": size(items),
    }

    def check_if_type(json_type: str, condition: Column) -> Column:
        return when(_has_type(value, json_type), condition).otherwise(True)

    for keyword, constraint in schema.items():
        if keyword == "type":
            allowed_types = [constraint] if isinstance(constraint, str) else constraint
            yield _any_of(_has_type(value, json_type) for json_type in allowed_types)
        elif keyword in ("enum", "const"):
            choices = constraint if keyword == "enum" else [constraint]
            serialised_choices = (
                to_json(parse_json(lit(json.dumps(choice)))) for choice in choices
            )
            yield _any_of(to_json(value) == choice for choice in serialised_choices)
        elif keyword == "anyOf":
            yield _any_of(matches_schema(value, subschema) for subschema in constraint)
        elif keyword == "required":
            yield from (
                check_if_type("object", properties[name].isNotNull())
                for name in constraint
            )
        elif keyword == "properties":
            for name, subschema in constraint.items():
                yield properties[name].isNull() | matches_schema(
                    properties[name], subschema
                )
        elif keyword == "additionalProperties":
            declared_names = list(schema.get("properties", ()))
            additional_values = map_values(
                map_filter(properties, lambda name, _: ~name.isin(declared_names))
            )
            yield check_if_type(
                "object", _all_match_schema(additional_values, constraint)
            )
        elif keyword == "items":
            yield check_if_type("array", _all_match_schema(items, constraint))
        elif keyword == "pattern":
            yield check_if_type("string", text.rlike(constraint))
        elif keyword in _BOUND_KEYWORDS:
            json_type, compare = _BOUND_KEYWORDS[keyword]
            yield check_if_type(
                json_type, compare(operands_by_type[json_type], constraint)
            )
        elif keyword not in _ANNOTATION_KEYWORDS:
            raise ValueError(f"the JSON Schema keyword {keyword!r} is not supported")


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (
            rint(_as_double(value)) == _as_double(value)
        )
    return to_json(value).substr(1, 1).isin(list(_FIRST_CHARS_BY_TYPE[json_type]))


def _as_double(value: Column) -> Column:
    return try_variant_get(value, "$", "double")


def _all_match_schema(values: Column, schema: Mapping | bool) -> Column:
    return forall(values, lambda element: matches_schema(element, schema))


def _any_of(conditions: Iterator[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))

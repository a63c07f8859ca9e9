"""Strict parsing of JSON Lines into customer records, entirely inside the JVM.

A line is *blank* if it contains only spaces and tabs. It is *valid* if it is standard JSON for one
object, or an array of only objects, in which every known field is absent, null or of the expected
type; each object is one record. Any other line is *invalid*.

The functions take any batch or streaming DataFrame with a ``line_text`` column. Its other columns
are passed through as lineage.

Spark's parser is more permissive in two ways, both handled here. It coerces any value to a string,
so text fields are read as variants and type-checked. It also ignores content after the first
value, so each line is parsed with a *sentinel*, a hash of the line, appended as a second array
element: the line held exactly one value if the sentinel is parsed as the second element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    json_object_keys,
    transform,
    when,
)
from pyspark.sql.types import VariantType

from patronlake.schema import RECORD_FIELDS, TEXT_FIELDS, build_ddl

NOT_JSON = "not_json"
NOT_RECORDS = "not_records"
WRONG_TYPE = "wrong_type"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""

_IS_BLANK = r"ltrim(' \t', line_text) = ''"
_STARTS_WITH_OBJECT = r"startswith(ltrim(' \t\r\n', line_text), '{')"

# {"parts": [[the line's objects], [{"orders": sentinel}]]}. The sentinel is wrapped in a record so
# that both parts share one element type.
_OBJECTS_WITH_SENTINEL = f"""concat(
    '{{"parts":[', if({_STARTS_WITH_OBJECT}, concat('[', line_text, ']'), line_text),
    ',[{{"orders":', xxhash64(line_text), '}}]]}}')"""

# [the line's value, sentinel], as a variant.
_VALUE_WITH_SENTINEL = (
    "try_parse_json(concat('[', line_text, ',', xxhash64(line_text), ']'))"
)

# Non-object elements are cast to null, and nulls sort first.
_IS_ARRAY_OF_OBJECTS = f"""get(
    sort_array(try_variant_get({_VALUE_WITH_SENTINEL}, '$[0]', 'array<struct<orders: string>>')),
    0) IS NOT NULL"""

_REJECTION_REASON = f"""CASE
    WHEN records IS NOT NULL OR {_IS_BLANK} THEN NULL
    WHEN try_variant_get({_VALUE_WITH_SENTINEL}, '$[1]', 'bigint') IS DISTINCT FROM xxhash64(line_text)
        THEN '{NOT_JSON}'
    WHEN {_STARTS_WITH_OBJECT} OR {_IS_ARRAY_OF_OBJECTS} THEN '{WRONG_TYPE}'
    ELSE '{NOT_RECORDS}' END"""


def parse_lines(lines: DataFrame, *, text_ids: bool = False) -> DataFrame:
    """Add ``records`` for valid lines and a rejection ``reason`` for invalid ones.

    Valid lines are parsed once; only invalid ones are reparsed to classify the error. With
    ``text_ids``, ``customer_id`` may be a string, or an integer treated as a string of its digits.
    """
    text_fields = [*TEXT_FIELDS, "customer_id"] if text_ids else TEXT_FIELDS
    # The generator blocks predicate pushdown, so Spark does not repeat the parse in filters.
    parsed = lines.select(
        "*", explode(array(parse_line_records(text_fields))).alias("records")
    )
    return parsed.withColumn("reason", F.expr(_REJECTION_REASON))


def parse_line_records(
    text_fields: Sequence[str] = TEXT_FIELDS, **type_overrides: str
) -> Column:
    """Parse a line's records, returning null for an invalid structure or a type mismatch.

    Keyword arguments override a field's default type. ``text_fields`` are returned as variants.
    """
    types = type_overrides | dict.fromkeys(text_fields, "variant")
    type_checks = [
        f"nvl(schema_of_variant(record.{name}), 'VOID') IN "
        + (
            "('STRING', 'BIGINT', 'VOID')"
            if name == "customer_id"
            else "('STRING', 'VOID')"
        )
        for name in text_fields
    ]
    return _parse_objects(f"struct<{build_ddl(RECORD_FIELDS, **types)}>", type_checks)


def has_text_id() -> Column:
    """Check whether a line parsed with ``text_ids`` has a record whose id is a JSON string."""
    is_string = "record -> schema_of_variant(record.customer_id) = 'STRING'"
    return F.expr(f"exists(records, {is_string}) IS TRUE")


def extract_field_names() -> Column:
    """Extract the field names of each record in a valid line, including null-valued fields."""
    return when(
        F.expr(_STARTS_WITH_OBJECT), array(json_object_keys("line_text"))
    ).otherwise(transform(from_json("line_text", "array<string>"), json_object_keys))


def _parse_objects(record_type: str, conditions: Sequence[str] = ()) -> Column:
    """Parse a line's objects if every ``record`` matches ``record_type`` and ``conditions``."""
    schema = f"parts array<array<{record_type}>>, corrupt string"
    record_predicate = " AND ".join(["record IS NOT NULL", *conditions])
    is_valid = f"""parse.corrupt IS NULL
        AND try_cast(get(get(parse.parts, 1), 0).orders AS bigint) = xxhash64(line_text)
        AND (size(get(parse.parts, 0)) = 1 OR NOT {_STARTS_WITH_OBJECT})
        AND forall(get(parse.parts, 0), record -> {record_predicate})"""
    # A single-element transform binds the parse result to a variable that all checks reuse.
    return F.expr(
        f"""transform(array(from_json({_OBJECTS_WITH_SENTINEL}, '{schema}', {_STRICT_JSON_OPTIONS})),
                      parse -> if({is_valid}, get(parse.parts, 0), NULL))[0]"""
    )


def get_lineage_columns(parsed: DataFrame) -> list[str]:
    """Return the columns that identify the source of each parsed line."""
    return [
        name
        for name in parsed.columns
        if name not in ("line_text", "records", "reason")
    ]


def build_field_exprs(parsed: DataFrame) -> dict[str, str]:
    """Build SQL for each field of a ``record`` in ``records``, casting variants to strings."""
    return {
        field.name: (
            f"string(record.{field.name})"
            if isinstance(field.dataType, VariantType)
            else f"record.{field.name}"
        )
        for field in parsed.schema["records"].dataType.elementType
    }


def records(parsed: DataFrame, lineage_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per record: ``lineage_cols``, a 1-based ``record_no``, then all fields."""
    fields = (f"{expr} AS {name}" for name, expr in build_field_exprs(parsed).items())
    exploded = parsed.selectExpr(
        *lineage_cols, "posexplode(records) AS (place, record)"
    )
    return exploded.selectExpr(*lineage_cols, "place + 1 AS record_no", *fields)


def bad_lines(parsed: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Return one row per invalid line: ``lineage_cols``, ``reason`` and the raw text."""
    invalid_lines = parsed.filter(f"records IS NULL AND NOT {_IS_BLANK}")
    return invalid_lines.select(*lineage_cols, "reason", "line_text")


def named_fields(parsed: DataFrame, lineage_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per record with its field ``names``, including null-valued fields."""
    names = explode(extract_field_names()).alias("names")
    return parsed.filter("records IS NOT NULL").select(*lineage_cols, names)


def parse_untyped_objects(lines: DataFrame) -> DataFrame:
    """Return one row per object, without type checks; ``fields`` maps each name to a variant."""
    return lines.select(explode(_parse_objects("map<string, variant>")).alias("fields"))

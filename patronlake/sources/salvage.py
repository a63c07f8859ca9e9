"""Recover quarantined records whose mistyped values can be coerced unambiguously.

Ingestion is strict so that upstream errors are visible. Afterwards, a quoted number such as "3"
or "1,204.50", an integer written as 3.0 and a payment flag given as true can be safely coerced.
A record with any other invalid value, such as 2.5 items, stays in quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_extract, translate, when

from patronlake.schema import FIELD_TYPES, PAYMENT_FLAGS, TEXT_FIELDS
from patronlake.sources import json_lines

_NUMERIC_FIELDS = [name for name in FIELD_TYPES if name not in TEXT_FIELDS]
_INTEGER_PATTERN = r"-?(?:\d+|[1-9]\d{0,2}(?:,\d{3})+)"
# The first capture group holds the number.
_NUMBER_PATTERNS = {
    "bigint": rf"^ *({_INTEGER_PATTERN})(?:\.0+)? *\z",
    "double": rf"^ *({_INTEGER_PATTERN}(?:\.\d+)?(?:[eE][-+]?\d{{1,2}})?) *\z",
}


def salvage_records(quarantined: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Recover records from invalid lines, using the same schema as ``json_lines.records``."""
    mistyped = quarantined.filter(col("reason") == json_lines.WRONG_TYPE)
    records_col = json_lines.parse_line_records(
        **dict.fromkeys(_NUMERIC_FIELDS, "string")
    )
    string_records = json_lines.records(
        mistyped.select(*lineage_cols, records_col.alias("records")), lineage_cols
    )
    non_null_count_sql = f"size(array_compact(array({', '.join(_NUMERIC_FIELDS)})))"
    return (
        string_records.withColumn("given", expr(non_null_count_sql))
        .withColumns({name: _parse_number(name) for name in _NUMERIC_FIELDS})
        .filter(f"given = {non_null_count_sql}")
        .drop("given")
    )


def _parse_number(name: str) -> Column:
    """Parse a string field as its declared numeric type, returning null if it is invalid."""
    text, data_type = col(name), FIELD_TYPES[name]
    if name in PAYMENT_FLAGS:
        text = when(text == "true", "1").when(text == "false", "0").otherwise(text)
    return translate(
        regexp_extract(text, _NUMBER_PATTERNS[data_type], 1), ",", ""
    ).try_cast(data_type)

"""Detect exact duplicates and conflicting rows per key. Nulls equal nulls and 0.0 equals -0.0.

These are all plain aggregations, so partial aggregation merges duplicates before the shuffle and
a row repeated millions of times causes no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in ``n_copies``."""
    return df.groupBy(*(f"`{name}`" for name in df.columns)).agg(
        count("*").alias("n_copies")
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their counts in ``n_copies``."""
    return count_copies(df).filter("n_copies > 1")


def differing_columns(columns: list[str]) -> Column:
    """Build an aggregate that lists the ``columns`` that vary within a group, comma-separated."""
    diff_exprs = (
        f"if(min(`{c}`) < max(`{c}`) OR count(`{c}`) NOT IN (0, count(*)), '{c}', NULL)"
        for c in columns
    )
    return expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS differing_columns")


def find_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that still have multiple rows after exact deduplication.

    ``row_count`` includes exact duplicates; ``version_count`` does not.
    """
    return (
        count_copies(df.filter(col(key).isNotNull()))
        .groupBy(key)
        .agg(
            F.sum("n_copies").alias("row_count"),
            count("*").alias("version_count"),
            differing_columns([name for name in df.columns if name != key]),
        )
        .filter("version_count > 1")
    )

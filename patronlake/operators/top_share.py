"""Select the top decile, or any other fraction, of a table too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    percentile_approx,
)

from patronlake.operators.ordering import (
    get_group_key,
    add_row_numbers,
    lookup_by_group,
)
from patronlake.workspace import pin

# The quantile sketch has a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 250


def select_top_fraction(
    df: DataFrame,
    score_column: str,
    tie_breakers: Sequence[Column | str],
    fraction: Fraction,
    by: str | None = None,
    *,
    pinned: bool = False,
) -> DataFrame:
    """Return exactly the top ``fraction`` of rows, rounded down, with a 1-based ``position``.

    Rows are ranked by ``score_column`` descending with nulls last, then by ``tie_breakers``. With
    ``by``, which must have low cardinality, each group is ranked separately. Output partitions are
    in rank order. Set ``pinned`` if ``df`` derives from a pinned DataFrame without a shuffle.

    ``orderBy().limit()`` would send the whole result through one task. Instead, one pass counts the
    rows and computes an approximate percentile guaranteed to be at or below the cutoff. Only rows
    that meet this threshold, slightly more than the final result, are sorted and numbered.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be from 0 to 1, not {fraction}")
    df = df if pinned else pin(df)
    non_null_score = coalesce(col(score_column).cast("double"), lit(float("-inf")))
    threshold_quantile = max(0.0, 1 - float(fraction) - 2 / _PERCENTILE_ACCURACY)
    group_stats = (
        df.groupBy(get_group_key(by))
        .agg(
            count("*"),
            percentile_approx(non_null_score, threshold_quantile, _PERCENTILE_ACCURACY),
        )
        .collect()
    )
    min_score = lookup_by_group(
        by, {group: threshold for group, _, threshold in group_stats}
    )
    row_limit = lookup_by_group(
        by, {group: int(size * fraction) for group, size, _ in group_stats}
    )
    order = [desc_nulls_last(score_column), *tie_breakers]
    ranked_df = add_row_numbers(
        df.filter(non_null_score >= min_score), order, by, pinned=True
    )
    return ranked_df.filter(col("position") <= row_limit).drop("group_size")

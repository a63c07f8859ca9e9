"""Tests comparing row numbers, running totals and top-fraction selection with a plain sort."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from patronlake.operators.ordering import add_row_numbers, add_running_totals
from patronlake.operators.top_share import select_top_fraction
from patronlake.reports.profiling import profile_columns
from patronlake.workspace import create_small_df
from tests.comparing import assert_same_rows, collect_rows

RNG = random.Random(8)
SCORES = {
    "too few": [1.0] * 9,
    "just enough": [float(i) for i in range(10)],
    "just short of two": [float(i) for i in range(19)],
    "all tied": [5.0] * 200,
    "ties at the cut": [float(RNG.randrange(4)) for _ in range(500)],
    "all null": [None] * 50,
    "cut among nulls": [None] * 95 + [-1.0, 0.0, 1.0, -math.inf, math.inf],
    "cut among NaN": [1.0] * 80 + [math.nan] * 20,
    "many": [RNG.gauss(0, 1) for _ in range(30_000)],
}


def best_first(row):
    row_id, score = row[:2]
    if score is None or math.isnan(score):
        return 2 if score is None else 0, 0.0, row_id
    return 1, -score, row_id


@pytest.mark.parametrize("case", SCORES)
def test_top_decile_matches_python_sort(spark, case):
    rows = list(enumerate(SCORES[case]))
    scored_df = create_small_df(spark, rows, "id int, score double")
    top_rows = collect_rows(
        select_top_fraction(scored_df, "score", ["id"], Fraction(1, 10)).select(
            "position", "id"
        )
    )
    expected = sorted(rows, key=best_first)[: len(rows) // 10]
    assert top_rows == [(position, row[0]) for position, row in enumerate(expected, 1)]


@pytest.mark.parametrize("share", [Fraction(0), Fraction(2, 7), Fraction(1)])
def test_selects_top_fraction_per_group(spark, share):
    rows = [
        (i, float(i % 17), RNG.choice(["a", "a", "a", "b", None])) for i in range(400)
    ]
    scored_df = create_small_df(spark, rows, "id int, score double, kind string")
    top_rows = select_top_fraction(
        scored_df, "score", ["id"], share, by="kind"
    ).collect()
    for kind in ("a", "b", None):
        group_rows = sorted((row for row in rows if row[2] == kind), key=best_first)
        expected_ids = [row[0] for row in group_rows[: int(len(group_rows) * share)]]
        assert [row.id for row in top_rows if row.kind == kind] == expected_ids


def test_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="share"):
        select_top_fraction(spark.range(1), "id", [], Fraction(10))


def test_tied_sort_keys_do_not_skew_partitions(spark):
    numbered_df = add_row_numbers(spark.range(8000).selectExpr("1 AS score"), ["score"])
    assert collect_rows(numbered_df) == [
        (1, position, 8000) for position in range(1, 8001)
    ]
    partition_sizes = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 2000


def test_top_fraction_is_stable_for_nondeterministic_input(spark):
    # Worst case of recomputation after executor loss: every evaluation yields different scores.
    scored_df = spark.range(5000).selectExpr(
        "id", "double(reflect('java.lang.Math', 'random')) score"
    )
    top_df = select_top_fraction(scored_df, "score", ["id"], Fraction(1, 10))
    rows = top_df.collect()
    assert [row.position for row in sorted(rows, key=best_first)] == list(range(1, 501))
    assert top_df.select("*").collect() == rows


def test_running_totals_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "nullif(least(id % 9, 2), 0) AS kind", "id", "id % 5 AS n"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY kind ORDER BY id DESC)",
        "sum(n) OVER (PARTITION BY kind)",
    )
    totals_df = add_running_totals(df, "kind", [desc("id")], ["n"])
    assert_same_rows(collect_rows(totals_df), collect_rows(expected_df))


def test_profile_preserves_precision_of_large_numbers(spark):
    df = create_small_df(
        spark, [(2**60 + i, 1e9 + i) for i in range(4)], "big bigint, far double"
    )
    profile = {
        row.column_name: row for row in profile_columns(df, ["big", "far"]).collect()
    }
    assert profile["big"].distinct_count == 4
    assert profile["far"].median_value == 1e9 + 1.5
    assert profile["far"].stddev_value == pytest.approx(math.sqrt(5 / 3))

"""Tests that skew-handling code paths return the same rows as their standard equivalents."""

import pytest

from patronlake.operators.joins import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    find_hot_keys,
    join_lookup,
    apply_bloom_filter,
)
from patronlake.operators.versions import build_customer_history
from patronlake.plans.layers_sql import CUSTOMER_HISTORY
from patronlake.sinks.upsert import UpsertTable
from patronlake.sources.tables import read_table
from tests.builders import update
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where keys 0, 1 and null each cover 25% of rows; the rest are unique."""
    return spark.range(400).selectExpr(
        "id", "if(id % 4 = 3, id, nullif(id % 4, 2)) AS key"
    )


def test_hot_keys_include_null(skewed):
    assert {row.key for row in find_hot_keys(skewed, "key", min_rows=50).collect()} == {
        0,
        1,
        None,
    }


def test_keys_exceeding_byte_limit_are_not_broadcast(spark):
    keys_df = spark.range(64).selectExpr(
        f"lpad(id, {MAX_BROADCAST_BYTES // 64}, 'x') AS key"
    )
    assert not fits_broadcast(keys_df)
    assert fits_broadcast(keys_df.limit(3)) and fits_broadcast(keys_df.limit(0))


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how, max_broadcast_rows):
    lookup_df = spark.range(200).selectExpr("nullif(id, 0) AS key", "id * 2 AS found")
    joined_df = join_lookup(
        skewed,
        lookup_df,
        "key",
        how,
        max_broadcast_rows=max_broadcast_rows,
        min_hot_rows=50,
    )
    expected_df = skewed.join(
        lookup_df, skewed.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df))


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, kind):
    df = spark.range(20_000).selectExpr("id", f"cast(nullif(id, 0) AS {kind}) AS key")
    lookup_df = df.filter("id < 1000").select("key")
    candidate_ids = {
        row.id for row in apply_bloom_filter(df, lookup_df, "key", words=100).collect()
    }
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) < 1000 + 19_000 / 10
    assert apply_bloom_filter(df, lookup_df.limit(0), "key").isEmpty()


def test_bloom_filter_matches_keys_across_integer_types(spark):
    df = spark.range(10)
    assert apply_bloom_filter(df, df.selectExpr("int(id) AS id"), "id").count() == 10


def test_upsert_table_lookup_handles_batch_too_large_to_broadcast(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key bigint", lambda df: df, sorted_by="key"
    )
    table.upsert(spark.range(-50, 50).selectExpr("nullif(id, 0) AS key"))
    keys_df = spark.range(MAX_BROADCAST_ROWS + 1).selectExpr("nullif(id, 0) AS key")
    assert {row.key for row in table.look_up(keys_df).collect()} == {
        None,
        *range(1, 50),
    }


@pytest.mark.parametrize(
    "min_hot_rows", [1, 50], ids=["everyone is hot", "the guest is hot"]
)
def test_range_partitioned_history_matches_sql(spark, odd_dir, min_hot_rows):
    updates_df = read_table(spark, odd_dir, "customer_updates")
    history_df = build_customer_history(updates_df, min_hot_rows=min_hot_rows)
    assert_matches_sql(history_df, CUSTOMER_HISTORY, odd_dir)


def test_version_can_span_multiple_ranges_with_same_timestamp(spark, make_data_dir):
    updates = [
        update(i, 1, hour=i // 390, items=1 + (i in (3, 395))) for i in range(400)
    ]
    data_dir = make_data_dir(customer_updates=updates + updates[3:4] * 300)
    history_df = build_customer_history(
        read_table(spark, data_dir, "customer_updates"), min_hot_rows=1
    )
    assert history_df.count() == 5
    assert_matches_sql(history_df, CUSTOMER_HISTORY, data_dir)

"""Tests for upsert tables and merging updates into bronze."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from patronlake.jobs import merge
from patronlake.operators.versions import latest
from patronlake.plans.layers import bronze_upsert
from patronlake.schema import UPDATE_SCHEMA
from patronlake.sinks.upsert import UpsertTable
from tests.builders import create_df, record, update
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    count_scanned_rows,
)

SCHEMA = "customer_id bigint, exported_at timestamp_ntz, update_id bigint"


def collect_current_update_ids(df):
    return dict(df.select("customer_id", "update_id").collect())


def test_compaction_preserves_rows_and_supersedes_old_files(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, latest, max_changes=1)
    assert table.version() is None and table.read().isEmpty()
    for update_id, customer_id in enumerate([1, 2, 1, 3]):
        table.upsert(create_df(spark, [update(update_id, customer_id)], SCHEMA))
    assert collect_current_update_ids(table.read()) == {1: 2, 2: 1, 3: 3}
    assert len(table.superseded_paths()) == 2
    assert collect_current_update_ids(table.stored_rows(before=2)) == {1: 0, 2: 1}
    assert collect_current_update_ids(spark.read.parquet(table.compact())) == {
        1: 2,
        2: 1,
        3: 3,
    }
    assert table.compact() == table.compact()
    assert len(table.superseded_paths()) == 4


def test_streaming_upserts_continue_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, latest)
    for batch_id in range(3):
        assert table.upsert(create_df(spark, [update(batch_id, 1)], SCHEMA), batch_id)
        table.compact()
    assert collect_current_update_ids(table.read()) == {1: 2}
    assert collect_current_update_ids(table.stored_rows(before=2)) == {1: 1}


def test_read_with_few_changes_avoids_shuffling_unchanged_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, latest, keys=["customer_id"])
    base_rows = [update(i, i or None, hour=1) for i in range(20_000)]
    table.upsert(create_df(spark, base_rows, SCHEMA))
    changes = [
        update(-1, 1, hour=2),
        update(-2, 2),
        update(-3, None, hour=2),
        update(-4, -4),
    ]
    table.upsert(create_df(spark, changes, SCHEMA))
    result_df = table.read()
    assert collect_current_update_ids(result_df) == {
        i or None: i for i in range(20_000)
    } | {1: -1, None: -3, -4: -4}
    assert result_df.count() == 20_001
    assert "LeftAnti" in get_executed_plan(result_df)


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    options = {"max_changes": 2, "sorted_by": "customer_id"}
    table = UpsertTable(spark, str(tmp_path), SCHEMA, latest, **options)
    row_count = 3_000_000
    null_timestamp_expr = "cast(NULL AS timestamp_ntz) AS exported_at"
    permuted_id_expr = f"id * 7919 % {row_count} AS customer_id"
    table.upsert(
        spark.range(row_count).selectExpr(
            permuted_id_expr, null_timestamp_expr, "0L AS update_id"
        )
    )
    lookup_ids = [5, row_count // 2, row_count - 5, -1]
    for update_id, customer_id in enumerate(lookup_ids * 2, 1):
        table.upsert(create_df(spark, [update(update_id, customer_id)], SCHEMA))
    keys_df = create_df(
        spark, [update(0, customer_id) for customer_id in lookup_ids], SCHEMA
    )
    assert collect_current_update_ids(latest(table.look_up(keys_df))) == dict(
        zip(lookup_ids, (5, 6, 7, 8))
    )
    assert collect_current_update_ids(latest(table.look_up(keys_df, before=3))) == dict(
        zip(lookup_ids, (1, 2, 0))
    )
    assert count_scanned_rows(table.look_up(keys_df)) < row_count / 20
    assert [path.name for path in tmp_path.glob("*-full")] == ["0000000000-full"]


def test_upsert_skips_existing_version(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, latest)
    assert table.upsert(create_df(spark, [update(1, 1)], SCHEMA), version=0)
    assert not table.upsert(create_df(spark, [update(2, 1)], SCHEMA), version=0)
    assert collect_current_update_ids(table.read()) == {1: 1}


def test_failed_write_leaves_table_readable(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, latest)
    table.upsert(create_df(spark, [update(1, 1)], SCHEMA))
    failing_df = spark.range(2).selectExpr(
        "if(id = 0, id, raise_error('lost')) AS customer_id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df)
    assert collect_current_update_ids(table.read()) == {1: 1}
    table.upsert(create_df(spark, [update(2, 2)], SCHEMA))
    assert collect_current_update_ids(table.read()) == {1: 1, 2: 2}


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_is_independent_of_batch_order(spark, tmp_path, order):
    export_rows = [
        record(1),
        record(1, items=5),
        record(2),
        record(2),
        record(None),
        record(None),
    ]
    batches = [
        [update(10, 1, hour=5, revenue=None), update(11, 3, hour=1)],
        [update(12, 1, hour=4, revenue=99.0), update(13, 3, hour=1, revenue=7.0)],
    ]
    table = merge.merged_bronze(spark, str(tmp_path))
    for batch_index in order:
        merge.initialise_from_export(table, create_df(spark, export_rows))
        merge.merge_updates(
            table, create_df(spark, batches[batch_index], UPDATE_SCHEMA)
        )
    assert_same_rows(
        collect_rows(table.read().select("customer_id", "update_id", "revenue")),
        [(1, 10, None), (3, 13, 7.0), *[(2, None, 10.0), (None, None, 10.0)] * 2],
    )


def test_updates_with_same_timestamp_are_merged_in_two_batches(
    spark, make_data_dir, tmp_path
):
    data_dir = make_data_dir(customer_updates=[update(n, n) for n in range(4)])
    bronze_upsert(spark, data_dir, str(tmp_path))
    batch_paths = tmp_path.glob("merged_bronze/*-changes")
    assert [spark.read.parquet(str(path)).count() for path in batch_paths] == [2, 2]

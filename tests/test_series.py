"""Tests for backfilling a series of exports. The malformed lines are synthetic."""

import json

from patronlake.jobs.series import backfill_series, read_series_answers
from patronlake.schema import SERIES_SCHEMA
from tests.builders import record_with_order_ages, create_df, make_series_rows
from tests.comparing import assert_same_rows, collect_rows


def export(units_per_day, id_type=str):
    """Return JSON lines for ten buyers and one duplicate, scaling last-order age by ``units_per_day``."""
    fields = {"male_items": 1, "cc_payments": 1, "vouchers": None}
    return [
        json.dumps(
            record_with_order_ages(
                10 * n, 10 * n * units_per_day, id_type(n + 5), **fields
            )
        )
        for n in (0, *range(10))
    ]


def backfill(spark, output_dir, exports):
    backfill_series(
        create_df(spark, make_series_rows(exports), SERIES_SCHEMA), str(output_dir)
    )


def get_partition_mtimes(output_dir, export_no):
    return {
        file: file.stat().st_mtime_ns
        for file in output_dir.rglob(f"export_no={export_no}/*")
    }


def test_computes_slope_and_report_per_export(spark, tmp_path):
    backfill(spark, tmp_path, {1: [*export(24), "{cut"], 2: export(1), 3: ["<html>"]})
    silver_df = spark.read.parquet(f"{tmp_path}/silver")
    assert (
        silver_df.filter("days_since_last_order = days_since_first_order").count() == 20
    )
    report_df = spark.read.parquet(f"{tmp_path}/report").selectExpr(
        "export_no",
        "bad_lines",
        "null_counts.vouchers",
        "duplicate_groups",
        "anomalies",
        "slope",
    )
    assert_same_rows(
        collect_rows(report_df),
        [(1, 1, 11, 1, 9, 24.0), (2, 0, 11, 1, 0, 1.0), (3, 1, 0, 0, 0, None)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "export_no", "line_text"
    )
    assert sorted(collect_rows(quarantine_df)) == [(1, "{cut"), (3, "<html>")]


def test_rerunning_export_overwrites_only_its_partitions(spark, tmp_path):
    backfill(spark, tmp_path, {1: [*export(24), "{cut"], 2: export(1)})
    original_mtimes = get_partition_mtimes(tmp_path, 2)
    backfill(spark, tmp_path, {1: [""]})
    assert get_partition_mtimes(tmp_path, 2) == original_mtimes
    for layer in ("bronze", "silver", "quarantine"):
        assert (
            spark.read.parquet(f"{tmp_path}/{layer}").filter("export_no = 1").isEmpty()
        )
    answers_df = read_series_answers(spark, str(tmp_path)).filter("answer IS NOT NULL")
    assert_same_rows(
        collect_rows(answers_df), [(2, "q1", None, 100.0), (2, "q4", "10", 10.0)]
    )
    empty_partition_df = spark.read.parquet(f"{tmp_path}/bronze/export_no=1")
    assert empty_partition_df.dtypes[0] == ("customer_id", "string")


def test_numeric_ids_are_stored_as_bigint_with_same_answers(spark, tmp_path):
    backfill(spark, tmp_path, {1: export(24, int)})
    assert spark.read.parquet(f"{tmp_path}/silver").dtypes[0] == (
        "customer_id",
        "bigint",
    )
    campaign_df = read_series_answers(spark, str(tmp_path)).filter("question = 'q4'")
    assert collect_rows(campaign_df) == [(1, "q4", "10", 10.0)]

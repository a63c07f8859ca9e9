"""Tests for validating a new export against the previous one. All invalid exports are synthetic."""

import pytest

from patronlake.jobs import bronze
from patronlake.plans import profiling
from patronlake.reports.gate import (
    QualityThresholds,
    ExportValidationError,
    run_export_checks,
)
from patronlake.schema import FIRST_AGE, LAST_AGE
from tests.builders import record_with_order_ages, create_df, to_json_lines
from tests.comparing import collect_rows

BASELINE_RECORDS = [
    record_with_order_ages(days, 24 * days, days, revenue=1.0 * days)
    for days in range(1, 41)
]

FAILURE_CASES = {
    "half is missing": (BASELINE_RECORDS[::2], {("distinct_rows", None)}),
    "sent twice": (BASELINE_RECORDS * 2, {("duplicate_share", None)}),
    "ages in days": (
        [row | {LAST_AGE: row[FIRST_AGE]} for row in BASELINE_RECORDS],
        {("unit_slope", None), ("distribution", LAST_AGE)},
    ),
    "no revenue": (
        [row | {"revenue": None} for row in BASELINE_RECORDS],
        {("null_share", "revenue"), ("distribution", "revenue")},
    ),
}


@pytest.mark.parametrize("fault", FAILURE_CASES)
def test_invalid_export_fails_only_expected_checks(spark, fault):
    new_records, expected = FAILURE_CASES[fault]
    failed_df = run_export_checks(
        create_df(spark, BASELINE_RECORDS), create_df(spark, new_records)
    ).filter("NOT passed")
    assert set(collect_rows(failed_df.select("check_name", "column_name"))) == expected


def test_normal_quarterly_growth_passes(spark, sample_dir):
    assert {
        row.passed for row in profiling.export_gate(spark, sample_dir).collect()
    } == {True}


def test_rejected_export_does_not_overwrite_bronze(spark, tmp_path):
    def ingest(records, **thresholds):
        (tmp_path / "export.json").write_text(to_json_lines(*records))
        paths = (
            f"{tmp_path}/{name}" for name in ("export.json", "bronze", "quarantine")
        )
        bronze.ingest_extracts(
            spark, *paths, bronze.BronzeOptions(gate=QualityThresholds(**thresholds))
        )

    ingest(BASELINE_RECORDS)
    with pytest.raises(
        ExportValidationError, match=r"distinct_rows of the export \(was 40.0, is 20.0"
    ):
        ingest(BASELINE_RECORDS[::2])
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 40
    ingest(BASELINE_RECORDS[::2], distinct_rows=0.5)
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 20

"""Tests for erasing customers from an existing lake, including recovery from interruptions."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from patronlake.jobs import erasure, gold, silver
from patronlake.jobs.layers import LakePaths
from patronlake.operators import joins
from patronlake.schema import (
    CORE_COLUMNS,
    UPDATE_SCHEMA,
    build_ddl,
    build_update_schema,
)
from patronlake.sinks.files import write_parquet
from tests.builders import create_df, record, update
from tests.comparing import assert_same_rows, collect_rows, collect_task_metrics

BUYERS = [
    record(n, male_items=1, cc_payments=1, revenue=float(n)) for n in range(1, 13)
]
EXPECTED_ANSWERS = [
    ("q1", None, 66.0),
    ("q2", None, None),
    ("q3", None, None),
    ("q4", 11, 11.0),
]


@pytest.fixture
def erase(spark, tmp_path):
    """Build a lake and return a function that erases its top customer and an unknown ID."""
    lake = LakePaths.under(str(tmp_path))
    updates_path = f"{tmp_path}/updates"
    write_parquet(
        create_df(spark, [*BUYERS, BUYERS[0], BUYERS[-1], record(None)]), lake.bronze
    )
    write_parquet(
        create_df(spark, [update(1, 12), update(2, 1), update(2, 1)], UPDATE_SCHEMA),
        updates_path,
    )
    silver.refine(spark, lake.bronze, lake.silver)
    gold.publish(spark, lake.silver, lake.gold)
    ids_df = create_df(spark, map(record, (12, 12, 99, None)))
    return lambda: erasure.erase(spark, lake, updates_path, ids_df)


def assert_is_erased(spark, lake_dir):
    stored_rows = [
        row
        for file in lake_dir.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(stored_rows) == 13 + 2 + 12 and all(
        row["customer_id"] != 12 for row in stored_rows
    )
    assert_same_rows(
        collect_rows(gold.read_answers(spark, f"{lake_dir}/gold")), EXPECTED_ANSWERS
    )


def test_erasure_reports_counts_and_is_idempotent(spark, tmp_path, erase):
    assert erase() == [
        ("bronze", 15, 2, 1, 13),
        ("updates", 3, 1, 1, 2),
        ("silver", 13, 1, 1, 12),
        ("campaign", 1, 1, 1, 1),
    ]
    files = sorted(tmp_path.glob("bronze/*"))
    assert all(
        report.rows_before == report.rows_after and not report.erased_rows
        for report in erase()
    )
    assert sorted(tmp_path.glob("bronze/*")) == files
    assert_is_erased(spark, tmp_path)


@pytest.mark.parametrize("stop_at", range(3))
def test_recovers_from_interrupted_bronze_write_without_data_loss(
    spark, tmp_path, erase, monkeypatch, stop_at
):
    write_counter = count()

    def write_with_interruption(df, path):
        if (
            "bronze" in path.removeprefix(str(tmp_path))
            and next(write_counter) == stop_at
        ):
            write_parquet(df.limit(1), path)
            raise InterruptedError
        write_parquet(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "write_parquet", write_with_interruption)
        erase()
    erase()
    assert_is_erased(spark, tmp_path)


def test_erasure_avoids_redundant_scans(spark, tmp_path):
    lake = LakePaths.under(str(tmp_path))
    updates_path = f"{tmp_path}/updates"
    num_rows = 2000
    updates_df = create_df(
        spark, [update(n, n, male_items=1) for n in range(num_rows)], UPDATE_SCHEMA
    )
    write_parquet(updates_df.select(*CORE_COLUMNS), lake.bronze)
    write_parquet(updates_df, updates_path)
    silver.refine(spark, lake.bronze, lake.silver)
    ids_df = create_df(spark, [record(7)])
    metrics = collect_task_metrics(
        spark,
        tmp_path / "events",
        lambda: erasure.erase(spark, lake, updates_path, ids_df),
    )
    # Bronze: count, stage, rewrite, refine. Updates: count, stage, rewrite. Silver: count, sum, rank.
    expected_scans = {"bronze": 4, "updates": 3, "silver": 3}
    assert round(metrics["rows_read"] / num_rows) == sum(expected_scans.values())


def test_ids_are_not_materialized_or_size_checked_per_dataset(erase, monkeypatch):
    calls = []
    monkeypatch.setattr(joins, "pin", lambda df: calls.append("pin") or df)
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda *_: calls.append("measure") or True
    )
    erase()
    assert calls == []


@pytest.mark.parametrize(
    ("id_type", "ids", "gone", "are_few"),
    [
        ("bigint", [*[None] * 30, 1, 1, 2], [1, 1, 2, None], True),
        ("string", [None, "", " ", "7", "07", "a\nb"] * 12, ["7", " ", None], False),
        ("bigint", [1] * 12, [1], True),
        ("bigint", [], [], True),
    ],
    ids=[
        "only null ids stay",
        "text ids too many to broadcast",
        "nobody stays",
        "empty",
    ],
)
def test_reported_counts_match_stored_rows(
    spark, tmp_path, monkeypatch, id_type, ids, gone, are_few
):
    lake = LakePaths.under(str(tmp_path))
    updates_path = f"{tmp_path}/updates"
    rows = [
        update(n, i, orders=n, male_items=1, revenue=None) for n, i in enumerate(ids)
    ] * 2
    write_parquet(
        create_df(spark, rows, build_ddl(CORE_COLUMNS, customer_id=id_type)),
        lake.bronze,
    )
    write_parquet(create_df(spark, rows, build_update_schema(id_type)), updates_path)
    monkeypatch.setattr(erasure, "fits_broadcast", lambda _: are_few, raising=False)
    closed_ids_df = create_df(spark, map(record, gone), f"customer_id {id_type}")
    reports = erasure.erase(spark, lake, updates_path, closed_ids_df)
    stored_dfs = [
        spark.read.parquet(path) for path in (lake.bronze, updates_path, lake.silver)
    ]
    stored_dfs.append(gold.read_campaign(spark, lake.gold, id_type))
    num_retained = sum(i is None or i not in gone for i in ids)
    expected = [2 * num_retained, 2 * num_retained, num_retained, num_retained // 10]
    assert [report.rows_after for report in reports] == expected
    assert [df.count() for df in stored_dfs] == expected


def test_closed_accounts_are_known_ids_missing_from_export(spark):
    known, current = (
        [record(n) for n in ids] for ids in ((1, 2, 2, 1001, None), (1, 3, None))
    )
    assert collect_rows(
        erasure.find_closed_accounts(create_df(spark, known), create_df(spark, current))
    ) == [(2,)]

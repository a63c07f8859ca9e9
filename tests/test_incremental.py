"""Tests for exactly-once archive ingestion. All malformed lines and files are synthetic."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from patronlake import storage
from patronlake.jobs.bronze import TextIdsError
from patronlake.jobs.incremental import IncrementalBronze
from patronlake.plans.layers import incremental_archive_ingest
from patronlake.sources.folders import read_landing_folder
from patronlake.sources.tables import read_layer, get_table_path
from tests import brute_force
from tests.builders import (
    LANDED_SCHEMA,
    PASSWORD,
    SAMPLE_PASSWORD,
    START,
    create_df,
    to_json_lines,
    make_archive_rows,
    make_zip,
    record,
)
from tests.comparing import assert_same_rows, collect_rows


def export(*customer_ids):
    return make_zip({"a.json": to_json_lines(*map(record, customer_ids))})


FILES = make_archive_rows(
    export(1, 1),
    export(1, 1),
    export(2),
    make_zip({"a": "{cut"}),
    export(1, 1),
    b"text",
    export(1),
)


def loaded_ids(layer):
    return sorted(collect_rows(layer.rows().select("archive_id", "customer_id")))


def test_loads_only_new_content(spark, tmp_path):
    layer = IncrementalBronze(spark, str(tmp_path))
    processed_counts = [
        layer.load(create_df(spark, FILES[:n], LANDED_SCHEMA), PASSWORD)
        for n in (3, 7, 7)
    ]
    assert processed_counts == [3, 4, 0]
    assert loaded_ids(layer) == [(1, 1), (1, 1), (3, 2), (7, 1)]
    assert sorted(row.archive_id for row in layer.ledger().collect()) == list(
        range(1, 8)
    )
    quarantine_df = layer.quarantine().select("archive_id", "reason", "line_text")
    assert sorted(collect_rows(quarantine_df)) == [
        (4, "not_json", "{cut"),
        (6, "not_zip", None),
    ]


def test_uncommitted_run_is_not_visible_and_retry_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    layer = IncrementalBronze(spark, str(tmp_path))
    layer.load(create_df(spark, FILES[:1], LANDED_SCHEMA), PASSWORD)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_note", raise_interrupt)
        layer.load(create_df(spark, FILES[:3], LANDED_SCHEMA), PASSWORD)
    assert loaded_ids(layer) == [(1, 1), (1, 1)]
    assert [
        row.customer_id for row in read_layer(spark, f"{tmp_path}/bronze").collect()
    ] == [1, 1]
    layer.load(create_df(spark, FILES, LANDED_SCHEMA), PASSWORD)
    assert loaded_ids(layer) == [(1, 1), (1, 1), (3, 2), (7, 1)]


def test_loads_late_arriving_file(spark, tmp_path):
    layer = IncrementalBronze(spark, str(tmp_path))
    layer.load(create_df(spark, FILES[6:], LANDED_SCHEMA), PASSWORD)
    layer.load(create_df(spark, [FILES[2], FILES[6]], LANDED_SCHEMA), PASSWORD)
    assert loaded_ids(layer) == [(3, 2), (7, 1)]


def test_text_ids_and_extra_fields_are_loaded(spark, tmp_path):
    layer = IncrementalBronze(spark, str(tmp_path), ["vouchers"], text_ids=True)
    layer.load(
        create_df(spark, make_archive_rows(export("a7")), LANDED_SCHEMA), PASSWORD
    )
    assert collect_rows(layer.rows().select("customer_id", "vouchers")) == [("a7", 0)]
    numeric_id_layer = IncrementalBronze(spark, f"{tmp_path}/numeric")
    with pytest.raises(TextIdsError):
        numeric_id_layer.load(
            create_df(spark, make_archive_rows(export("a7")), LANDED_SCHEMA), PASSWORD
        )
    assert numeric_id_layer.ledger().isEmpty()


def test_late_arriving_file_does_not_reopen_processed_files(spark, tmp_path):
    # Within hours of a DST transition in the session time zone, which must not shift either mtime.
    modified_at = datetime(2024, 3, 10, 4, 0, tzinfo=timezone.utc)
    landing_dir = tmp_path / "in"
    layer = IncrementalBronze(spark, f"{tmp_path}/out")
    landing_dir.mkdir()
    for customer_id, name in enumerate(["handled.zip", "_late.zip"]):
        (landing_dir / name).write_bytes(export(customer_id))
        os.utime(landing_dir / name, (modified_at.timestamp() - customer_id,) * 2)
        files_df = read_landing_folder(spark, str(landing_dir))
        if customer_id:
            # The processed file stays in the listing, but any attempt to reopen it now fails.
            (landing_dir / "handled.zip").unlink()
        assert layer.load(files_df, PASSWORD) == 1
    assert sorted(row.customer_id for row in layer.rows().collect()) == [0, 1]
    assert max(
        row.received_at for row in layer.ledger().collect()
    ) == modified_at.replace(tzinfo=None)


def test_backlog_is_split_into_multiple_runs(spark, tmp_path):
    layer = IncrementalBronze(spark, str(tmp_path), files_per_run=4)
    assert layer.load(create_df(spark, FILES[::-1], LANDED_SCHEMA), PASSWORD) == 7
    assert loaded_ids(layer) == [(1, 1), (1, 1), (3, 2), (7, 1)]
    assert storage.list_names(spark, f"{tmp_path}/commits") == ["0", "1"]


@pytest.mark.parametrize("days_late", [0, 60])
def test_splits_files_into_three_equal_runs_regardless_of_timestamps(
    spark, make_data_dir, tmp_path, days_late
):
    files = [
        file | {"received_at": START}
        for file in make_archive_rows(*map(export, range(6)))
    ]
    files[0]["received_at"] += timedelta(days=days_late)
    incremental_archive_ingest(
        spark, make_data_dir(export_archives=files), str(tmp_path), PASSWORD
    )
    run_counts_df = spark.read.parquet(f"{tmp_path}/ledger").groupBy("run").count()
    assert sorted(collect_rows(run_counts_df)) == [(0, 2), (1, 2), (2, 2)]


def test_sample_archive_ingest_matches_python_reference(spark, sample_dir):
    files = pq.read_table(get_table_path(sample_dir, "export_archives")).to_pylist()
    first_id_by_content = {}
    for file in sorted(
        files, key=lambda file: (file["received_at"], file["archive_id"])
    ):
        first_id_by_content.setdefault(file["file_bytes"], file["archive_id"])
    expected = [
        (archive_id, *row)
        for content, archive_id in first_id_by_content.items()
        for row in brute_force.archive_rows(content, SAMPLE_PASSWORD)
    ]
    assert_same_rows(
        collect_rows(incremental_archive_ingest(spark, sample_dir)), expected
    )

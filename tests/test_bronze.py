"""Tests for the bronze job. All malformed lines and files are synthetic."""

import logging
import zipfile

import pytest

from patronlake.jobs import bronze
from patronlake.operators.missing import MissingDataError, check_missing_values
from patronlake.schema import (
    CORE_COLUMNS,
    LINE_SCHEMA,
    MissingFieldsError,
    select_required_columns,
)
from patronlake.sources.json_lines import parse_lines
from tests.brute_force import kept
from tests.builders import (
    PASSWORD,
    create_df,
    to_json_lines,
    make_zip,
    make_line_rows,
    record,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a function that ingests one JSON Lines file into a fixed bronze directory."""

    def run_ingest(text, **options):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / "export.json").write_text(text)
        paths = (str(tmp_path / name) for name in ("in", "bronze", "quarantine"))
        return bronze.ingest_extracts(spark, *paths, bronze.BronzeOptions(**options))

    return run_ingest


def test_ingests_archives_and_quarantines_invalid_input(spark, tmp_path, caplog):
    records = [record(1), record(1), record(2, revenue=None, vouchers=None), {}]
    zip_bytes = make_zip({"a.json": to_json_lines(*records) + "\n{cut\n"})
    files = {
        "export.zip": zip_bytes,
        "again [2].dat": zip_bytes,
        "loose.json": to_json_lines(record(9)).encode(),
        "locked.zip": make_zip(
            {"a.json": to_json_lines(record(8))}, "another made-up one"
        ),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    landing_dir, bronze_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("in", "bronze", "quarantine")
    )

    with caplog.at_level(logging.WARNING):
        report = bronze.ingest_archives(
            spark, landing_dir, bronze_dir, quarantine_dir, PASSWORD
        )

    assert spark.read.parquet(bronze_dir).columns == list(CORE_COLUMNS)
    assert_same_rows(
        collect_rows(spark.read.parquet(bronze_dir)), 2 * [kept(row) for row in records]
    )
    quarantine_df = spark.read.parquet(quarantine_dir).select(
        "member_name", "line_no", "reason", "line_text"
    )
    assert_same_rows(
        collect_rows(quarantine_df),
        [(None, None, "not_zip", None), (None, None, "unreadable", None)]
        + 2 * [("a.json", 6, "not_json", "{cut")],
    )
    assert report.records == 8
    assert report.quarantined == {"not_json": 2, "not_zip": 1, "unreadable": 1}
    assert [report.null_counts[name] for name in ("orders", "vouchers", "revenue")] == [
        2,
        4,
        4,
    ]
    assert "vouchers (4)" in caplog.text


def test_manifest_lists_every_file_regardless_of_name_or_size(spark, tmp_path):
    landing_dir = tmp_path / "in [1] %20"
    zip_bytes = make_zip({"a": to_json_lines(record(1), record(2)) + "{cut"})
    (landing_dir / "_deep").mkdir(parents=True)
    zip_names = [
        "a.zip",
        "_b.zip",
        ".c.zip",
        "[x] d",
        "e.zip._COPYING_",
        "_deep/f:%41#?é",
    ]
    other_files = {
        "empty": b"",
        "no members": make_zip({}),
        "locked": make_zip({"a": "{}"}, "made up"),
    }
    for name, content in (dict.fromkeys(zip_names, zip_bytes) | other_files).items():
        (landing_dir / name).write_bytes(content)
    # Use sparse files to save disk space: one is all zeros, the other ends with a ZIP archive.
    with open(landing_dir / "huge.json", "wb") as json_file, open(
        landing_dir / "huge.zip", "wb"
    ) as zip_file:
        json_file.truncate(3 << 30)
        zip_file.seek(5 << 29)
        with zipfile.ZipFile(zip_file, "w") as archive:
            archive.writestr("a", to_json_lines(record(3)))
    bronze_dir, quarantine_dir, manifest_dir = (
        str(tmp_path / name) for name in ("bronze", "bad", "manifest")
    )

    bronze.ingest_archives(
        spark,
        str(landing_dir),
        bronze_dir,
        quarantine_dir,
        PASSWORD,
        manifest_path=manifest_dir,
    )

    expected = dict.fromkeys(zip_names, ("ok", 1, 2)) | {
        "empty": ("not_zip", 0, 0),
        "no members": ("ok", 0, 0),
        "locked": ("unreadable", 0, 0),
        "huge.json": ("not_zip", 0, 0),
        "huge.zip": ("ok", 0, 1),
    }
    assert_same_rows(
        collect_rows(spark.read.parquet(manifest_dir)),
        [
            (name, (landing_dir / name).stat().st_size, *outcome)
            for name, outcome in expected.items()
        ],
    )
    assert [
        spark.read.parquet(path).count() for path in (bronze_dir, quarantine_dir)
    ] == [13, 9]


@pytest.mark.parametrize(
    "visible", [[], ["a.json", "_day=1/é %41.json", "_metadata/f.json"]]
)
def test_loads_each_json_file_once_regardless_of_name(spark, tmp_path, visible):
    data_files = [
        *visible,
        "_b.json",
        ".c.json",
        "_deep/d é.json",
        "e._COPYING_",
        "_metadata.json",
    ]
    ignored_files = ["_SUCCESS", ".old.json.crc", "_temporary/0/part-00000.json"]
    for i, name in enumerate(data_files + ignored_files):
        file = tmp_path / "in here" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(to_json_lines(record(i)) + "{cut\r\n", "utf-8-sig")
    paths = [str(tmp_path / name) for name in ("in here", "bronze", "quarantine")]

    bronze.ingest_extracts(spark, *paths)

    bronze_df, quarantine_df = map(spark.read.parquet, paths[1:])
    assert_same_rows(
        collect_rows(bronze_df), [kept(record(i)) for i in range(len(data_files))]
    )
    assert collect_rows(quarantine_df.select("line_text")) == [("{cut",)] * len(
        data_files
    )


def test_rerun_overwrites_bronze_and_quarantine(spark, tmp_path, ingest):
    ingest(to_json_lines(record(1)) + "oops\n")
    ingest(to_json_lines(record(2)))
    assert collect_rows(spark.read.parquet(str(tmp_path / "bronze"))) == [
        kept(record(2))
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 0


def test_field_missing_from_all_records_raises_and_preserves_bronze(
    spark, tmp_path, ingest
):
    ingest(to_json_lines(record(1)))
    partial_record = {
        k: v
        for k, v in record(2, cancels=None).items()
        if k not in ("devices", "revenue")
    }
    with pytest.raises(MissingFieldsError, match="named devices, revenue$"):
        ingest(
            to_json_lines(partial_record)
            + '{"devices": 1, "orders": "bad lines do not count"}\n'
        )
    assert collect_rows(spark.read.parquet(str(tmp_path / "bronze"))) == [
        kept(record(1))
    ]


def test_all_null_field_raises_only_with_fail_on_missing(ingest):
    text = to_json_lines([record(1, is_newsletter_subscriber=None)])
    assert ingest(text).null_counts["is_newsletter_subscriber"] == 1
    with pytest.raises(MissingDataError, match="is_newsletter_subscriber"):
        ingest(text, fail_on_missing=True)


def test_all_null_field_does_not_trigger_second_scan(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    text = to_json_lines({"note": "out of order", **record(vouchers=None)})
    lines_df = create_df(spark, make_line_rows([text]), LINE_SCHEMA).mapInArrow(
        count_rows, LINE_SCHEMA
    )
    report = bronze.ingest(
        parse_lines(lines_df), f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
    )
    assert (report.null_counts["vouchers"], report.absent_fields, rows_read.value) == (
        1,
        [],
        1,
    )


def test_extra_fields_are_written_to_bronze(spark, tmp_path, ingest):
    ingest(
        to_json_lines(record(1, vouchers=3)),
        extra_fields=["vouchers", "is_newsletter_subscriber"],
    )
    bronze_df = spark.read.parquet(str(tmp_path / "bronze"))
    assert bronze_df.columns[3:7] == [
        "is_newsletter_subscriber",
        "orders",
        "items",
        "vouchers",
    ]
    assert collect_rows(bronze_df.select("is_newsletter_subscriber", "vouchers")) == [
        ("Y", 3)
    ]
    with pytest.raises(MissingFieldsError, match="voucher$"):
        bronze.BronzeOptions(extra_fields=["voucher"])


def test_enforces_configured_id_type(spark, tmp_path, ingest):
    for text_ids, expected_ids in [(True, ["007", "7"]), (False, [7])]:
        report = ingest(
            to_json_lines(record("007"), record(7), record(7.0)), text_ids=text_ids
        )
        assert report.quarantined == {"wrong_type": 3 - len(expected_ids)}
        stored_rows = collect_rows(spark.read.parquet(str(tmp_path / "bronze")))
        assert_same_rows(
            stored_rows, [kept(record(customer_id)) for customer_id in expected_ids]
        )


def test_unexpected_text_ids_raise_descriptive_error(ingest):
    with pytest.raises(bronze.TextIdsError, match="customer_id is text"):
        ingest(to_json_lines(record("a"), record("b"), record(1001)))


def test_empty_export_raises(ingest):
    with pytest.raises(MissingFieldsError):
        ingest("\n")


def test_check_missing_values_raises_on_nulls(spark):
    check_missing_values(create_df(spark, [record()]), fail=True)
    with pytest.raises(MissingDataError, match=r"items \(1\)"):
        check_missing_values(create_df(spark, [record(items=None)]), fail=True)


def test_select_required_columns_projects_in_order_and_reports_all_missing(spark):
    df = create_df(spark, [], "b int, c int, a int")
    assert select_required_columns(df, ["a", "b"]).columns == ["a", "b"]
    with pytest.raises(MissingFieldsError) as exc_info:
        select_required_columns(df, ["x", "a", "y"])
    assert exc_info.value.fields == ("x", "y")

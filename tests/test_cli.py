"""Tests that each job runs standalone from the command line."""

import re

import pytest

from patronlake import cli
from patronlake.jobs import gold
from patronlake.jobs.incremental import IncrementalBronze
from patronlake.schema import UPDATE_SCHEMA, build_update_schema
from patronlake.sources.archives import derive_password
from patronlake.streaming.layers import SilverStream
from tests.builders import (
    PASSWORD,
    record_with_order_ages,
    create_df,
    to_json_lines,
    make_zip,
    record,
    update,
)
from tests.comparing import assert_same_rows, collect_rows

RECORDS = [
    record_with_order_ages(i, 24 * i, i, male_items=1, cc_payments=1, revenue=1.0 * i)
    for i in range(10)
]
EXPECTED_ANSWERS = [
    ("q1", None, 45.0),
    ("q2", None, None),
    ("q3", None, None),
    ("q4", 9, 9.0),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that expands @ to tmp_path and returns the captured stdout."""
    monkeypatch.setenv(cli.PASSWORD_ENV_VAR, PASSWORD)
    (tmp_path / "in").mkdir()

    def run_command(command, *extra_args):
        cli.main(
            [arg.replace("@", str(tmp_path)) for arg in command.split()]
            + list(extra_args)
        )
        return capsys.readouterr().out

    return run_command


def test_full_pipeline_with_passphrase(spark, tmp_path, run):
    # Dummy passphrase, not a real credential.
    (tmp_path / "phrase").write_text("open sesame\n")
    archive = make_zip(
        {"a.json": to_json_lines(*RECORDS * 2)}, derive_password("open sesame")
    )
    (tmp_path / "in" / "export.zip").write_bytes(archive)
    run("run --input_path @/in --output_path @/out --password-file @/phrase --phrase")
    assert_same_rows(
        collect_rows(gold.read_answers(spark, f"{tmp_path}/out/gold")), EXPECTED_ANSWERS
    )


def test_each_layer_runs_standalone(spark, tmp_path, run):
    (tmp_path / "in" / "export.json").write_text(to_json_lines(*RECORDS))
    run("bronze --extracted --input @/in --bronze @/bronze --quarantine @/rejects")
    run("silver --bronze @/bronze --silver @/silver")
    assert "45.0" in run("gold --silver @/silver --output @/gold")
    assert_same_rows(
        collect_rows(gold.read_answers(spark, f"{tmp_path}/gold")), EXPECTED_ANSWERS
    )
    assert "4.5" in run("sql --silver @/silver", "SELECT avg(revenue) FROM customers")


def test_text_ids_and_extra_fields_propagate_through_layers(spark, tmp_path, run):
    records = [row | {"customer_id": f"id-{row['customer_id']}"} for row in RECORDS]
    (tmp_path / "in" / "export.zip").write_bytes(
        make_zip({"a": to_json_lines(*records * 2)})
    )
    run("run --input @/in --output @/out --text-ids --keep vouchers")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/silver").groupBy("vouchers").count()
    ) == [(0, 10)]
    assert collect_rows(
        gold.read_campaign(spark, f"{tmp_path}/out/gold", "string")
    ) == [("id-9", 9.0)]


def test_quality_gate_rejects_row_count_drop(tmp_path, run):
    command = "bronze --extracted --input @/in --bronze @/bronze --quarantine @/rejects --gate"
    (tmp_path / "in" / "export.json").write_text(to_json_lines(*RECORDS))
    run(command)
    (tmp_path / "in" / "export.json").write_text(to_json_lines(*RECORDS[1:]))
    with pytest.raises(SystemExit, match="fails on distinct_rows"):
        run(command, "distinct_rows=0.05")
    with pytest.raises(SystemExit):
        run(command, "rows=0.05")


def test_audit_and_fields_commands_inspect_landing_folder(tmp_path, run):
    archive = make_zip({"a.json": to_json_lines(record("a7", colour="red"))})
    for name, content in [
        ("a.zip", archive),
        ("b.zip", archive),
        ("loose.txt", b"text"),
    ]:
        (tmp_path / "in" / name).write_bytes(content)
    audit_output = run("audit --input @/in")
    assert audit_output.count(".zip") == 1 and "not_zip" in audit_output
    assert re.search(r"customer_id *\|string", run("fields --input @/in"))
    (tmp_path / "in" / "loose.txt").write_text(to_json_lines(record(colour="red")))
    by_file_output = run("fields --input @/in/loose.txt --extracted --by-file")
    assert re.search(r"loose.txt\|colour *\|unexpected", by_file_output)


def test_compare_command_fails_on_duplicated_layer(spark, tmp_path, run, capsys):
    create_df(spark, RECORDS).write.parquet(f"{tmp_path}/old")
    create_df(spark, RECORDS * 2).write.parquet(f"{tmp_path}/new")
    with pytest.raises(SystemExit, match="differs too much"):
        run("compare --old @/old --new @/new --rows 1")
    assert re.search("duplicate_share.*false", capsys.readouterr().out)


def test_archives_require_password(run, monkeypatch):
    monkeypatch.delenv(cli.PASSWORD_ENV_VAR)
    with pytest.raises(SystemExit, match="password"):
        run("run --input @/in --output @/out")


def test_load_new_command_ingests_incrementally(spark, tmp_path, run):
    for name, customer_id in [("a.zip", 1), ("copy.zip", 1), ("b.zip", 2)]:
        (tmp_path / "in" / name).write_bytes(
            make_zip({"a": to_json_lines(record(customer_id))})
        )
        run("load-new --input @/in --output @/out")
    layer = IncrementalBronze(spark, f"{tmp_path}/out")
    assert sorted(row.customer_id for row in layer.rows().collect()) == [1, 2]
    assert layer.ledger().count() == 3


def test_merge_and_stream_commands_apply_updates(spark, tmp_path, run):
    create_df(spark, RECORDS).write.parquet(f"{tmp_path}/bronze")
    create_df(spark, [update(1, 9), update(2, 10)], UPDATE_SCHEMA).write.parquet(
        f"{tmp_path}/in/day1"
    )
    merged_path = run(
        "merge --table @/merged --bronze @/bronze --updates @/in/day1 --compact"
    ).strip()
    assert spark.read.parquet(merged_path).count() == 11
    run("stream silver --input @/in --output @/live --bronze @/bronze")
    silver_df = SilverStream(spark, f"{tmp_path}/live", None).result()
    assert [row.days_since_last_order for row in silver_df.collect()] == [10.0, 10.0]


def test_stream_command_ingests_json_files(spark, tmp_path, run):
    (tmp_path / "in" / "export.json").write_text(to_json_lines(*RECORDS))
    run("stream bronze --input @/in --output @/live")
    bronze_df = spark.read.parquet(f"{tmp_path}/live/bronze")
    assert bronze_df.filter("endswith(file_name, 'export.json')").count() == len(
        RECORDS
    )


def test_merge_and_stream_commands_preserve_text_ids(spark, tmp_path, run, caplog):
    updates = [update(1, "007"), update(2, "7"), update(3, "7", hour=1)]
    create_df(spark, updates, build_update_schema("string")).write.parquet(
        f"{tmp_path}/updates"
    )
    (tmp_path / "in" / "export.json").write_text(
        to_json_lines(record("007"), record("7"))
    )
    merged_path = run("merge --table @/merged --updates @/updates --compact").strip()
    run("stream distinct --input @/updates --output @/distinct --text-ids")
    run("stream bronze --input @/in --output @/live --text-ids")
    for path in (
        merged_path,
        f"{tmp_path}/distinct/records",
        f"{tmp_path}/live/bronze",
    ):
        stored_rows = spark.read.parquet(path).collect()
        assert sorted(row.customer_id for row in stored_rows) == ["007", "7"]
    run("stream bronze --input @/in --output @/numeric")
    assert "customer_id is text" in caplog.text


def test_named_query(tmp_path, run, odd_dir):
    assert "creditcard_revenue" in run(
        "query card_revenue --output @/out --data", odd_dir
    )
    assert (tmp_path / "out" / "q1_sql_out").is_dir()

"""Tests that writes overwrite only previous outputs."""

import pytest

from patronlake.jobs import bronze, gold, silver
from patronlake.sinks import files
from tests.builders import create_df, to_json_lines, record
from tests.comparing import collect_rows


@pytest.mark.parametrize(
    "write", [files.write_parquet, files.write_csv, files.write_text]
)
def test_rejects_overwriting_unrelated_directory_or_file(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(files.UnsafeOutputError, match="notes.txt"):
            write(spark.range(1).selectExpr("string(id)"), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", [".git", "_drafts", "part-time.txt"])
def test_rejects_name_that_only_matches_output_prefix(spark, tmp_path, name):
    (tmp_path / name).mkdir()
    with pytest.raises(files.UnsafeOutputError, match=name):
        files.write_parquet(spark.range(1), str(tmp_path))


def test_rejects_gold_output_inside_silver_input(spark, tmp_path):
    create_df(spark, [record()]).write.parquet(f"{tmp_path}/silver")
    with pytest.raises(files.UnsafeOutputError, match="separate"):
        gold.publish(spark, f"{tmp_path}/silver", f"{tmp_path}/silver/gold")


def test_rejects_overwriting_parent_directory_of_layer(spark, tmp_path):
    files.write_parquet(spark.range(1), str(tmp_path / "silver"))
    with pytest.raises(files.UnsafeOutputError, match="silver"):
        files.write_parquet(spark.range(1), str(tmp_path))


def test_partitioned_output_can_be_overwritten(spark, tmp_path):
    for kind in ("a", "b"):
        df = spark.range(1).selectExpr("id", f"'{kind}' AS kind")
        files.write_partitioned_csv(df, str(tmp_path), "kind", "ab")
    assert collect_rows(spark.read.csv(str(tmp_path), header=True)) == [("0", "b")]


def test_string_ids_round_trip_through_csv(spark, tmp_path):
    ids = [None, "", " ", "a\\", 'x,"\\', '"', "a\r\nb\rc\n", "#1", "null", "é\t"]
    schema = "customer_id string, revenue double"
    df = create_df(
        spark, [record(customer_id, revenue=None) for customer_id in ids], schema
    )
    files.write_csv(df.coalesce(1), str(tmp_path))
    stored_df = files.read_csv(spark, str(tmp_path), schema)
    assert collect_rows(stored_df) == collect_rows(df)


def test_rejects_silver_output_overwriting_bronze_input(spark, tmp_path):
    create_df(spark, [record()]).write.parquet(f"{tmp_path}/bronze")
    with pytest.raises(files.UnsafeOutputError, match="separate"):
        silver.refine(spark, f"{tmp_path}/bronze", f"file:{tmp_path}/x/../bronze/")
    assert (
        silver.refine(spark, f"{tmp_path}/bronze", f"{tmp_path}/bronze2").rows_out == 1
    )


@pytest.mark.parametrize(
    ("layer", "quarantine"), [("in/bronze", "bad"), (".", "bad"), ("a", "a")]
)
def test_bronze_ingest_rejects_overlapping_paths(spark, tmp_path, layer, quarantine):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.json").write_text(to_json_lines(record()))
    with pytest.raises(files.UnsafeOutputError, match="separate"):
        bronze.ingest_extracts(
            spark, *(f"{tmp_path}/{name}" for name in ("in", layer, quarantine))
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["in", "export.json"]

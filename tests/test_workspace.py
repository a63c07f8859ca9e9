"""Tests for the shared checkpoint folder and the workspace and storage helpers."""

from types import SimpleNamespace

import pytest

from patronlake import storage, workspace


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_path(session, "x").startswith("hdfs:///shared/x-")
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_session("yarn", {}))


def test_local_session_reuses_temp_dir():
    session = make_fake_session("local[2]", {})
    assert workspace.get_shared_folder(session) == workspace.get_shared_folder(session)


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with workspace.default_settings(spark, {configured_key: "3", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, monkeypatch):
    conf_key = "spark.sql.shuffle.partitions"
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset(conf_key)
    monkeypatch.setattr(storage, "size", lambda *_: 1 << 40)
    for session, expected_partitions in [(unconfigured_session, "32768"), (spark, "8")]:
        with workspace.scale_shuffle_partitions(session, "a terabyte"):
            assert session.conf.get(conf_key) == expected_partitions


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    assert workspace.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    counts = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_text_file_round_trip_and_next_file_number(spark, tmp_path):
    assert storage.read_text_file(spark, f"{tmp_path}/note") is None
    assert storage.next_file_number(spark, str(tmp_path)) == 0
    for name in ("note", "9", "10"):
        storage.write_note(spark, f"{tmp_path}/{name}", "café")
    assert storage.read_text_file(spark, f"{tmp_path}/note") == "café"
    assert storage.list_names(spark, str(tmp_path)) == ["10", "9", "note"]
    assert storage.next_file_number(spark, str(tmp_path)) == 11

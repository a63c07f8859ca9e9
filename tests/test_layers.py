"""Tests for building layers in order and resuming after a failure."""

from dataclasses import dataclass, replace
from pathlib import Path

import pytest

from patronlake.jobs import gold, layers
from tests.builders import to_json_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_rows import make_edge_case_records


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@dataclass
class NoOpReport:
    pass


@pytest.fixture
def attempt(spark, tmp_path):
    """Run three no-op layers, optionally failing in one, and return the names of those started."""

    def run(run_id, fail_at=None):
        started = []

        def make_layer(name):
            def build():
                started.append(name)
                if name == fail_at:
                    raise SimulatedCrash
                return NoOpReport()

            return layers.Layer(name, str(tmp_path / name), build)

        try:
            layers.build_layers(spark, [make_layer(name) for name in "abc"], run_id)
        except SimulatedCrash:
            pass
        return "".join(started)

    return run


def test_run_resumes_at_first_incomplete_layer(attempt):
    assert attempt("monday", fail_at="b") == "ab"
    assert attempt("monday") == "bc"
    assert attempt("monday") == ""


def test_layers_from_previous_run_are_not_treated_as_complete(attempt):
    attempt("monday")
    assert attempt("tuesday", fail_at="b") == "ab"
    assert attempt("tuesday") == "bc"


def test_layer_partially_overwritten_by_another_run_is_rebuilt(attempt):
    attempt("monday")
    attempt("tuesday", fail_at="a")
    assert attempt("monday") == "abc"


def test_truncated_receipt_is_ignored(attempt, tmp_path):
    attempt("monday")
    (tmp_path / "b" / f".{layers.RECEIPT_FILE}.crc").unlink()
    (tmp_path / "b" / layers.RECEIPT_FILE).write_text('{"layer": "b", "atte')
    assert attempt("monday") == "bc"


def modification_times(directory):
    return {file: file.stat().st_mtime_ns for file in Path(directory).iterdir()}


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    (source / "export.json").write_text(
        to_json_lines(*make_edge_case_records(100, seed=6))
    )
    baseline, resumed = (
        layers.LakePaths.under(str(tmp_path / name)) for name in ("whole", "resumed")
    )
    layers.run(spark, str(source), str(tmp_path / "whole"))

    def crash_mid_write():
        # Simulate the partial file left behind by a failed task.
        Path(resumed.silver).mkdir()
        Path(resumed.silver, "part-00000.parquet").write_bytes(b"PAR1")
        raise SimulatedCrash

    bronze_layer, silver_layer, gold_layer = layers.standard_layers(
        spark, str(source), resumed
    )
    with pytest.raises(SimulatedCrash):
        layers.build_layers(
            spark,
            [bronze_layer, replace(silver_layer, build=crash_mid_write), gold_layer],
            "monday",
        )
    assert not Path(resumed.gold).exists()
    bronze_mtimes = modification_times(resumed.bronze)

    receipts = layers.run(
        spark, str(source), str(tmp_path / "resumed"), run_id="monday", attempt=2
    )

    assert [receipt.attempt for receipt in receipts] == [1, 2, 2]
    assert receipts[0].report["records"] == receipts[1].report["rows_in"]
    assert modification_times(resumed.bronze) == bronze_mtimes
    for read_layer in (
        lambda paths: spark.read.parquet(paths.bronze),
        lambda paths: spark.read.parquet(paths.silver),
        lambda paths: gold.read_answers(spark, paths.gold),
    ):
        assert_same_rows(
            collect_rows(read_layer(resumed)), collect_rows(read_layer(baseline))
        )

"""Tests for recovering records from quarantined lines. The invalid values are synthetic."""

import json

import pyarrow.parquet as pq

from patronlake.plans.raw_input import json_scan, quarantine_salvage
from patronlake.sources.tables import get_table_path
from tests import brute_force
from tests.builders import make_line_rows, record
from tests.comparing import assert_same_rows, collect_rows

SALVAGEABLE_VALUES = [
    ("orders", "3", 3),
    ("orders", " -1,200 ", -1200),
    ("items", 3.0, 3),
    ("vouchers", "3", 3),
    ("customer_id", "9223372036854775807", 2**63 - 1),
    ("cc_payments", True, 1),
    ("apple_payments", False, 0),
    ("revenue", "1,204.50", 1204.5),
    ("revenue", "1e3", 1000.0),
]
UNSALVAGEABLE_VALUES = [
    ("orders", "x"),
    ("orders", ""),
    ("orders", True),
    ("orders", "3\n"),
    ("items", 2.5),
    ("customer_id", "9223372036854775808"),
    ("devices", [1]),
    ("returns", {"count": 1}),
    ("revenue", "1,20"),
    ("revenue", "0,204"),
    ("revenue", "NaN"),
    ("revenue", "1e999"),
    ("is_newsletter_subscriber", 1),
]


def run_salvage(spark, make_data_dir, payloads):
    data_dir = make_data_dir(export_lines=make_line_rows(map(json.dumps, payloads)))
    return collect_rows(quarantine_salvage(spark, data_dir))


def test_coerces_unambiguous_values(spark, make_data_dir):
    base_fields = {"average_discount_used": 1e-7, "cancels": None}
    invalid_records = [
        record(**base_fields | {name: value}) for name, value, _ in SALVAGEABLE_VALUES
    ]
    expected = [
        (line_id, 1, *record(**base_fields | {name: coerced}).values())
        for line_id, (name, _, coerced) in enumerate(SALVAGEABLE_VALUES, 1)
    ]
    assert_same_rows(run_salvage(spark, make_data_dir, invalid_records), expected)


def test_skips_unsalvageable_values_and_valid_lines(spark, make_data_dir):
    invalid_records = [record(**{name: value}) for name, value in UNSALVAGEABLE_VALUES]
    assert (
        run_salvage(spark, make_data_dir, [*invalid_records, record(), [1], "text"])
        == []
    )


def test_recovers_salvageable_records_from_invalid_array(spark, make_data_dir):
    rows = run_salvage(
        spark, make_data_dir, [[record(1), record(2, items="x"), record("3")]]
    )
    assert sorted(row[:3] for row in rows) == [(1, 1, 1), (1, 3, 3)]


def test_salvage_matches_python_reference_on_sample_data(spark, sample_dir):
    coercions = {
        repr(value): coerced
        for _, value, coerced in SALVAGEABLE_VALUES
        if isinstance(value, str | bool)
    }
    expected = []
    for line in pq.read_table(get_table_path(sample_dir, "export_lines")).to_pylist():
        if brute_force.parse_line(line["line_text"])[0] == "wrong_type":
            value = json.loads(line["line_text"])
            for record_no, raw_record in enumerate(
                value if isinstance(value, list) else [value], 1
            ):
                coerced_record = {
                    name: coercions.get(repr(raw), raw)
                    for name, raw in raw_record.items()
                }
                _, records = brute_force.parse_line(json.dumps(coerced_record))
                expected += [(line["line_id"], record_no, *r.values()) for r in records]
    recovered_df = quarantine_salvage(spark, sample_dir)
    assert expected and recovered_df.dtypes == json_scan(spark, sample_dir).dtypes
    assert_same_rows(collect_rows(recovered_df), expected)

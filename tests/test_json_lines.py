"""Tests that parsing accepts exactly what the JSON standard and the record schema allow."""

import json
import random

from patronlake.schema import LINE_SCHEMA
from patronlake.sources import json_lines
from patronlake.sources.folders import read_json_folder
from tests import brute_force
from tests.builders import create_df, make_line_rows, record
from tests.comparing import assert_same_rows
from tests.odd_rows import NONSTANDARD_JSON, EDGE_CASE_LINES


def parse(spark, lines):
    return json_lines.parse_lines(create_df(spark, make_line_rows(lines), LINE_SCHEMA))


def collect_line_outcomes(parsed_df):
    outcome_expr = "coalesce(reason, if(records IS NULL, 'blank', 'good'))"
    return dict(parsed_df.selectExpr("line_text", outcome_expr).collect())


def expected_records(lines):
    return [
        (line_id, record_no, *row.values())
        for line_id, line in enumerate(lines, 1)
        for record_no, row in enumerate(brute_force.parse_line(line)[1], 1)
    ]


def test_edge_case_lines_yield_expected_outcomes_and_records(spark):
    expected_outcomes = EDGE_CASE_LINES | dict.fromkeys(NONSTANDARD_JSON, "not_json")
    parsed_df = parse(spark, expected_outcomes)
    assert collect_line_outcomes(parsed_df) == expected_outcomes
    assert_same_rows(
        json_lines.records(parsed_df, ["line_id"]).collect(),
        expected_records(expected_outcomes),
    )


def test_fuzzed_lines_match_python_reference(spark):
    # Synthetic lines, each deliberately corrupted by one or two random edits.
    rng, lines = random.Random(5), []
    seed_lines = [
        '{"orders":12,"revenue":1.5,"x":[{}]}',
        '[{"is_newsletter_subscriber":"Y"},{}]',
    ]
    for _ in range(3000):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line) + 1)
            token = rng.choice(["", "null", *'{}[]",:.-0 \\'])
            line = line[:pos] + token + line[pos + rng.randrange(3) :]
        lines.append(line)
    parsed_df = parse(spark, lines)
    assert collect_line_outcomes(parsed_df) == {
        line: brute_force.parse_line(line)[0] for line in lines
    }
    assert_same_rows(
        json_lines.records(parsed_df, ["line_id"]).collect(), expected_records(lines)
    )


def test_parses_fields_after_very_long_value(spark):
    line = json.dumps({"notes": 'é"\n' * 200_000} | record(3, revenue=7.25))
    [row] = json_lines.records(parse(spark, [line])).collect()
    assert (row.customer_id, row.revenue) == (3, 7.25)


def test_only_lf_and_crlf_are_line_terminators(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "a.json").write_bytes(
        "one\r\ntwo\rstill two\n\nlast".encode()
    )
    lines = [row.line_text for row in read_json_folder(spark, str(tmp_path)).collect()]
    assert lines == ["one", "two\rstill two", "", "last"]

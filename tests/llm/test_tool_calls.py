"""Test linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from patronlake.llm import queries
from patronlake.llm.json_values import matches_schema, parse_strict_json
from patronlake.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = f"{TURNS_SCHEMA}, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "any": {"type": "object"},
    "add": {"required": ["x"], "properties": {"x": {"type": "number"}}},
}


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "On it.", list(calls), None


def answer(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def collect_linked_items(spark, messages):
    """Return the role, id and faults of each item, in order, keyed by conversation id."""
    items_by_conv = defaultdict(list)
    items_df = link_tool_calls(create_df(spark, messages, MESSAGES_SCHEMA), TOOLS)
    for row in items_df.distinct().orderBy("place").collect():
        item = json.loads(row.json)
        items_by_conv[row.conv_id].append((item["role"], item.get("id"), *row.faults))
    return items_by_conv


def test_calls_are_topologically_sorted_and_followed_by_results(spark):
    calls = call("d", "b", "c"), call("c", "a"), call("b", "a", "old"), call("a")
    messages = [
        make_tool_call_message(1, 0, call("old")),
        answer(1, 9, "old"),
        make_tool_call_message(1, 1, *calls),
    ]
    messages += [answer(1, turn, call_id) for turn, call_id in enumerate("bdac", 2)]
    tool_items = [
        (role, call_id) for call_id in "acbd" for role in ("tool_call", "tool")
    ]
    assistant_item = ("assistant", None)
    assert collect_linked_items(spark, messages * 2) == {
        1: [
            assistant_item,
            ("tool_call", "old"),
            ("tool", "old"),
            assistant_item,
            *tool_items,
        ]
    }


def test_long_dependency_chain_is_reversed_and_long_cycle_sorts_last(spark):
    chain = [call(f"c{n}", f"c{n + 1}") for n in range(600)] + [call("c600")]
    cycle = [call(f"r{n}", f"r{(n + 1) % 200}") for n in range(200)]
    items = collect_linked_items(spark, [make_tool_call_message(1, 0, *cycle, *chain)])[
        1
    ][1:]
    assert [item[1] for item in items] == [
        tool_call["id"] for tool_call in (*reversed(chain), *cycle)
    ]
    assert ["unmet_dependency" in item for item in items] == [False] * 601 + [
        True
    ] * 200


def test_reports_all_faults_without_dropping_items(spark):
    messages = [
        make_tool_call_message(
            1, 0, *map(call, "abcde", ["b", "a", "c", "later", "unknown"])
        ),
        make_tool_call_message(1, 1, call("later")),
        *(answer(1, 2, call_id) for call_id in (*"abcde", "later")),
        make_tool_call_message(
            2,
            0,
            call("a", name="nope"),
            call("a", arguments="{} x"),
            call(None, name="add"),
        ),
        make_tool_call_message(None, None, call("a"), None),
        answer(None, 1, "a"),
        answer(None, 2, "a", "again"),
        answer(None, 3, None),
        answer(3, 0, "a"),
    ]
    items_by_conv = collect_linked_items(spark, messages)
    assert [item[1:] for item in items_by_conv[1] if item[0] == "tool_call"] == [
        *((call_id, "unmet_dependency") for call_id in "deabc"),
        ("later",),
    ]
    assert items_by_conv[2][1:] == [
        ("tool_call", "a", "unknown_tool", "missing_result"),
        ("tool_call", "a", "malformed_arguments", "reused_id"),
        ("tool_call", None, "invalid_arguments", "missing_id"),
    ]
    assert items_by_conv[None][1:] == [
        ("tool_call", "a"),
        ("tool", "a"),
        ("tool_call", None, "unknown_tool", "malformed_arguments", "missing_id"),
        ("tool", "a", "orphan_result"),
        ("tool", None, "orphan_result"),
    ]
    assert items_by_conv[3] == [("tool", "a", "orphan_result")]


def test_equivalent_arguments_serialise_identically(spark):
    json_variants = [
        '{"b": [1.50, {"z": null, "y": "\\u00e9"}], "a": 2.0}',
        '{"a":2,"b":[1.5,{"y":"é","z":null}]}',
    ]
    messages = [
        make_tool_call_message(n, 0, call("x", arguments=text))
        for n, text in enumerate(json_variants)
    ]
    transcripts = build_transcripts(
        link_tool_calls(create_df(spark, messages, MESSAGES_SCHEMA), TOOLS)
    ).collect()
    assert [row.transcript for row in transcripts] == [
        '[{"content":"On it.","role":"assistant"},'
        '{"arguments":{"a":2,"b":[1.5,{"y":"é","z":null}]},'
        '"depends_on":[],"id":"x","name":"any","role":"tool_call"}]'
    ] * 2


def test_json_schema_keywords(spark):
    short_text_schema = {"type": "string", "pattern": "^a", "maxLength": 2}
    row_schema = {"properties": {"k": {"enum": [1, "x"]}}}
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 9},
            "tag": {"anyOf": [short_text_schema, {"const": True}]},
            "rows": {"type": "array", "minItems": 1, "items": row_schema},
        },
    }
    valid = [{"n": 1}, {"n": None}, {"n": 8.0, "tag": "ab"}, {"n": 2, "tag": True}]
    valid += [{"n": 2, "rows": [{"k": 1}, {"k": "x"}, {}, 5, None]}]
    invalid = [
        [],
        None,
        {},
        {"n": 1, "x": None},
        *({"n": n} for n in ("1", True, 1.5, 0, 9)),
    ]
    invalid += [{"n": 1, "tag": tag} for tag in ("ba", "abc", False, None)]
    invalid += [
        {"n": 1, "rows": rows} for rows in ([], {}, [{"k": "1"}], [{"k": None}])
    ]
    expected = {json.dumps(v): True for v in valid} | {
        json.dumps(v): False for v in invalid
    }
    expected |= dict.fromkeys(
        [None, "", '{"n": 1, "n": 2}', '{"n": 1}]', '{"n": 1}, 2'], False
    )
    parsed_df = create_df(spark, zip(expected), "text string").withColumn(
        "value", parse_strict_json("text")
    )
    assert (
        dict(parsed_df.select("text", matches_schema(col("value"), schema)).collect())
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(col("value"), {"oneOf": []})


def test_plain_turns_round_trip_in_parts(spark):
    texts = [*EDGE_CASE_TEXTS, '"quoted" \\ ' * 50_000]
    rows = [
        (7, n, None if n == 1 else "user", text, "x", "y")
        for n, text in enumerate(texts)
    ]
    turns_df = create_df(spark, rows * 2, f"{TURNS_SCHEMA}, place string, json string")
    parts = sorted(
        build_transcripts(link_tool_calls(turns_df, {}), turns_per_part=4).collect()
    )
    assert [(r.part, r.n_items, r.faults) for r in parts] == [
        (0, 4, []),
        (1, 4, []),
        (2, 1, []),
    ]
    items = [item for row in parts for item in json.loads(row.transcript)]
    assert items == [{"content": row[3], "role": row[2]} for row in rows]
    assert build_transcripts(link_tool_calls(turns_df.limit(0), TOOLS)).collect() == []


def test_oversized_part_is_paginated(spark):
    messages = [(None, n % 2, "user", f"hello {n}", None, None) for n in range(25)]
    messages += [
        make_tool_call_message(1, None, *map(call, "abcdef")),
        *(answer(1, 5000, i) for i in "fedcba"),
    ]
    messages += [answer(2, 0, "a")] * 30 + [answer(3, 0, "a")]
    items_df = link_tool_calls(create_df(spark, messages, MESSAGES_SCHEMA), TOOLS)
    page_sizes = defaultdict(list)
    items_by_conv = defaultdict(list)
    for row in (
        build_transcripts(items_df, items_per_sheet=10).orderBy("sheet").collect()
    ):
        assert (row.part, row.sheet) == (0, len(page_sizes[row.conv_id]))
        page_sizes[row.conv_id].append(row.n_items)
        items_by_conv[row.conv_id] += json.loads(row.transcript)
    assert page_sizes == {None: [10, 10, 5], 1: [10, 3], 2: [1], 3: [1]}
    assert items_by_conv == {
        r.conv_id: json.loads(r.transcript)
        for r in build_transcripts(items_df).collect()
    }


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = queries.read(spark, sample_dir, "conversations")
    expected = defaultdict(list)
    for turn in sorted(turns_df.collect()):
        expected[turn.conv_id].append({"content": turn.text, "role": turn.role})
    transcripts = build_transcripts(link_tool_calls(turns_df, TOOLS)).collect()
    assert {row.conv_id: json.loads(row.transcript) for row in transcripts} == expected

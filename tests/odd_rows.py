"""Small synthetic tables with the data quality issues of real exports, at higher rates."""

import json
import random
from datetime import timedelta

from patronlake import schema
from tests.builders import make_line_rows, record, make_series_rows, update

GUEST_ID = 1001

# Synthetic lines, most of them deliberately malformed, mapped to their expected parse outcome.
EDGE_CASE_LINES = {
    "": "blank",
    " \t ": "blank",
    "{}": "good",
    "[]": "good",
    ' \t{"customer_id": 1, "revenue": 3} ': "good",
    '[{"orders": 1}, {}, {"orders": -0, "revenue": -1.5e2}]': "good",
    '{"orders": null, "is_newsletter_subscriber": null}': "good",
    '{"is_newsletter_subscriber": " y\\n\\"é\\ud83d\\ude00 "}': "good",
    '{"is_newsletter_subscriber": "null", "customer_id": 9223372036854775807}': "good",
    '{"Orders": "x", "extra": {"orders": "x"}, "tags": [1, "}]"], "ok": true}': "good",
    '{"_corrupt_record": "x", "parts": 1.0, "": 2, "tags": null, "ok": 1}': "good",
    '{"orders": 1}\r': "good",
    "\r": "not_json",
    " ": "not_json",
    '{"orders": 1': "not_json",
    '{"orders": "x"': "not_json",
    '{"orders": 1} and more': "not_json",
    '{"orders": 1}{"orders": 2}': "not_json",
    '{"orders": 1},{"orders": 2}': "not_json",
    '{"orders": 1}],[{"customer_id": 1}]]}': "not_json",
    "[{}],[{}]": "not_json",
    "[{}]]": "not_json",
    "1,2": "not_json",
    "{'orders': 1}": "not_json",
    '{"orders": 01}': "not_json",
    '{"note": "a\tb"}': "not_json",
    '{"note": "\\x"}': "not_json",
    "<html>timed out</html>": "not_json",
    "null": "not_records",
    "42": "not_records",
    '"end"': "not_records",
    "[null]": "not_records",
    '[{"orders": "x"}, null]': "not_records",
    "[[{}]]": "not_records",
    '[{"orders": "x"}, 1]': "not_records",
    '{"orders": "1"}': "wrong_type",
    '{"orders": ""}': "wrong_type",
    '{"orders": 1.0}': "wrong_type",
    '{"orders": 1e2}': "wrong_type",
    '{"cc_payments": true}': "wrong_type",
    '{"devices": [1]}': "wrong_type",
    '{"returns": {}}': "wrong_type",
    '{"revenue": "NaN"}': "wrong_type",
    '{"is_newsletter_subscriber": 1}': "wrong_type",
    '{"is_newsletter_subscriber": {"a": "Y"}}': "wrong_type",
    '[{"orders": 1}, {"vouchers": "2"}]': "wrong_type",
    '[{"orders": [1]}, {}]': "wrong_type",
}

# Also invalid JSON, but excluded from the test tables because DuckDB accepts these lines.
NONSTANDARD_JSON = (
    '{"revenue": NaN}',
    '{"revenue": Infinity}',
    '{"orders": 1,}',
    "[{},]",
)


def make_edge_case_records(count, seed):
    """Generate records with nulls, duplicates, ties and anomalous values; a third use the guest id."""
    rng, records = random.Random(seed), []
    for _ in range(count):
        days_since_first = rng.choice(
            [-1, rng.randrange(900), rng.randrange(900), rng.randrange(900)]
        )
        orders = rng.choice([0, 1, 1, 1, 2, 5])
        days_since_last = (
            abs(days_since_first)
            if orders == 1
            else rng.randrange(abs(days_since_first) + 1)
        )
        values = {
            name: rng.choice([0, 0, 1, 1, 2]) for name in schema.NUMERIC_FIELDS
        } | {
            "customer_id": rng.choice(
                [GUEST_ID, rng.randrange(-9, count), rng.randrange(count)]
            ),
            "days_since_first_order": days_since_first,
            "days_since_last_order": (
                days_since_last * 24 + rng.randrange(24)
                if rng.random() > 0.05
                else days_since_last
            ),
            "is_newsletter_subscriber": rng.choice(
                ["Y", "Y", "y", " Y ", "\tY", "N", ""]
            ),
            "orders": orders,
            "items": rng.choice([0, 2, 2, 3, 4]),
            "apple_payments": 1,
            "curvy_items": None,
            "average_discount_onoffer": rng.random(),
            "average_discount_used": rng.choice([0.0, 0.25, 1.0, 30.0]),
            "revenue": rng.choice(
                [0.0, -0.0, -5.25, 2.01, 400.0, round(rng.uniform(0, 300), 4)]
            ),
        }
        row = {
            name: None if rng.random() < 0.03 else value
            for name, value in values.items()
        }
        records += [row] * rng.choice([1, 1, 1, 1, 2, 3])
        if rng.random() < 0.05:
            records.append(row | {rng.choice(["vouchers", "revenue"]): None})
    return [*records, *[record(7)] * 40, {}, {}]


def make_edge_case_updates(count, seed):
    """Generate updates with tied timestamps, late arrivals, duplicates and no-op changes."""
    rng, updates = random.Random(seed), []
    states = make_edge_case_records(40, seed)
    for update_id in rng.sample(range(10 * count), count):
        customer_id = rng.choice([GUEST_ID, rng.randrange(60), rng.randrange(60)])
        state = states[(customer_id + rng.randrange(3)) % 45] | {
            "customer_id": customer_id
        }
        row = (
            update(update_id, customer_id, hour=rng.choice([0, 1, 4.5, 26, 27, 99.9]))
            | state
        )
        row["source_system"] = rng.choice(
            ["shop", "shop", "Shop", "shop ", "café", None]
        )
        row["received_at"] += timedelta(seconds=rng.choice([0, 3600, 3601, 400_000]))
        updates += [row] * rng.choice([1, 1, 1, 2])
    return updates


def make_edge_case_series():
    """Generate exports whose ids are near-duplicates or need quoting, an error page and a late arrival."""
    id_formatters = [
        int,
        str,
        *(template.format for template in ("0{}", " {} ", 'é,"{}"', "A{}", "a\n{}")),
    ]

    def generate_export_lines(seed):
        for index, row in enumerate(make_edge_case_records(150, seed)):
            customer_id = row.get("customer_id")
            format_id = id_formatters[(index + seed) // 3 % len(id_formatters)]
            yield json.dumps(
                row | {"customer_id": customer_id and format_id(customer_id)}
            )

    duplicate_id_line = json.dumps(
        [record("twice", orders=1), record("twice", orders=2)]
    )
    invalid_id_lines = [json.dumps(record(value)) for value in (1.0, True, ["7"])]
    return make_series_rows(
        {
            3: [*generate_export_lines(1), duplicate_id_line, *invalid_id_lines],
            9: ["<html>"],
            5: generate_export_lines(2),
            7: [""],
            -1: generate_export_lines(3),
        }
    )


def make_edge_case_tables():
    """Return edge-case rows for every table except the archives, keyed by table name."""
    bronze_records = make_edge_case_records(300, seed=1)
    json_lines = [json.dumps(row) for row in make_edge_case_records(40, seed=2)]
    return {
        "bronze_customers": bronze_records,
        "customer_profiles": bronze_records[::2] + make_edge_case_records(200, seed=3),
        "customer_updates": make_edge_case_updates(300, seed=4),
        "partner_lines": make_edge_case_series(),
        "export_lines": [
            *make_line_rows(EDGE_CASE_LINES, "odd é.json", first_id=2000),
            *make_line_rows(json_lines, "whole.json", first_id=1000),
            *make_line_rows(json_lines[:9], "Whole.json", first_id=1),
            *make_line_rows(["", "cut of"], "nothing.json", first_id=3000),
        ],
    }

"""Tests for repairing records using redundant fields. All invalid values are synthetic."""

import pyarrow.parquet as pq
import pytest

from patronlake import schema
from patronlake.operators.consistency import repair_records
from patronlake.plans.quality import mended_profiles
from patronlake.reports.quality import summarize_rule_results
from patronlake.sources.tables import get_table_path
from tests.builders import create_df, record
from tests.comparing import assert_same_rows, collect_rows

CONSISTENT_RECORD = record(
    orders=3, ios_orders=3, home_orders=2, work_orders=1, items=5, male_items=5
)

# Each case is (overrides applied to CONSISTENT_RECORD, expected repairs).
CASES = [
    ({}, {}),
    ({"orders": 1}, {"orders": 3}),
    ({"orders": 1, "ios_orders": 2}, {}),
    ({"orders": None, "ios_orders": 2}, {}),
    ({"orders": None, "work_orders": None}, {"orders": 3, "work_orders": 1}),
    ({"items": 0}, {"items": 5}),
    ({"items": 9}, {}),
    ({"male_items": None}, {"male_items": 5}),
    ({"male_items": None, "female_items": None}, {}),
    ({"items": 0, "female_items": None}, {}),
    ({"female_items": 2**63 - 1}, {}),
    ({"cc_payments": 2, "apple_payments": None}, {"cc_payments": 1}),
    ({"average_discount_used": 25.0}, {"average_discount_used": 0.25}),
    ({"average_discount_used": 250.0}, {}),
    ({"days_since_first_order": -1}, {"days_since_first_order": None}),
    ({"is_newsletter_subscriber": " y"}, {"is_newsletter_subscriber": "Y"}),
    ({"is_newsletter_subscriber": "unknown"}, {"is_newsletter_subscriber": None}),
]


def mend(sent):
    def sum_if_complete(columns):
        values = [sent[name] for name in columns]
        return [] if None in values else [sum(values)]

    row = dict(sent)
    order_totals = sum_if_complete(schema.DEVICE_COLUMNS) + sum_if_complete(
        schema.DELIVERY_COLUMNS
    )
    if len(set(order_totals)) == 1 and (
        len(order_totals) == 2 or sent["orders"] is None
    ):
        row["orders"] = order_totals[0]
    row["items"] = max(
        sum_if_complete(["items"]) + sum_if_complete(schema.GENDER_ITEM_COLUMNS),
        default=None,
    )
    for columns in (
        schema.GENDER_ITEM_COLUMNS,
        schema.DEVICE_COLUMNS,
        schema.DELIVERY_COLUMNS,
    ):
        total = row[columns[0].rsplit("_")[-1]]
        null_columns = [name for name in columns if sent[name] is None]
        non_null_sum = sum(sent[name] or 0 for name in columns)
        if len(null_columns) == 1 and total is not None and total >= non_null_sum:
            row[null_columns[0]] = total - non_null_sum
    row |= {flag: 1 for flag in schema.PAYMENT_FLAGS if (sent[flag] or 0) > 1}
    if 1 < (sent["average_discount_used"] or 0) <= 100:
        row["average_discount_used"] /= 100
    if (sent[schema.FIRST_AGE] or 0) < 0:
        row[schema.FIRST_AGE] = None
    consent = (sent["is_newsletter_subscriber"] or "").strip(" ").upper()
    row["is_newsletter_subscriber"] = consent if consent in ("Y", "N") else None
    return *row.values(), ",".join(name for name in row if row[name] != sent[name])


def test_repairs_only_derivable_values(spark):
    df = create_df(
        spark,
        [CONSISTENT_RECORD | overrides for overrides, _ in CASES],
        schema.RECORD_SCHEMA,
    )
    expected = [
        (*(CONSISTENT_RECORD | overrides | repairs).values(), ",".join(repairs))
        for overrides, repairs in CASES
    ]
    assert collect_rows(repair_records(df)) == expected


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_repair_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    raw_records = pq.read_table(
        get_table_path(data_dir, "customer_profiles")
    ).to_pylist()
    assert_same_rows(
        collect_rows(mended_profiles(spark, data_dir)), map(mend, raw_records)
    )


def test_repaired_sample_fails_only_id_present_rule(spark, sample_dir):
    summary = summarize_rule_results(mended_profiles(spark, sample_dir)).collect()
    assert [row.rule_name for row in summary if row.failed_rows] == ["id_present"]

"""Tests for selecting each customer's latest record and detecting invalid updates."""

import pytest

from patronlake.operators.versions import get_latest_records, build_customer_history
from patronlake.reports.quality import find_decreasing_totals
from patronlake.schema import LAST_AGE, UPDATE_SCHEMA
from tests.builders import record_with_order_ages, create_df, record, update
from tests.comparing import collect_rows


@pytest.mark.parametrize("unknown", [None, -1])
def test_unknown_age_does_not_select_stale_record(spark, unknown):
    rows = [
        record_with_order_ages(100, 24, 1, orders=2),
        record_with_order_ages(unknown, 24, 1, orders=5),
    ]
    rows += [
        record_with_order_ages(100, 24, 2, orders=3),
        record_with_order_ages(unknown, 48, 2, orders=3),
    ]
    rows += [
        record_with_order_ages(100, 24, 3, orders=9),
        record_with_order_ages(101, 48, 3, orders=0),
    ]
    latest_df = get_latest_records(create_df(spark, rows)).select(
        "customer_id", "orders", LAST_AGE
    )
    assert sorted(collect_rows(latest_df)) == [(1, 5, 24), (2, 3, 48), (3, 0, 48)]


def test_distinct_guest_checkouts_are_not_merged(spark):
    rows = [record(1001), record(1001), record(1001, items=2), record(7), record(None)]
    latest_df = get_latest_records(create_df(spark, rows)).select(
        "customer_id", "items", "is_shared"
    )
    assert sorted(collect_rows(latest_df)) == [
        (7, 1, False),
        (1001, 1, True),
        (1001, 2, True),
    ]


def test_decreasing_totals_exclude_shared_ids(spark):
    updates = [
        *(update(n, 1001, hour=n, items=9 - n) for n in range(3)),
        update(10, 1, hour=0, cc_payments=2, orders=4, revenue=50.0),
        update(11, 1, hour=1, cc_payments=1, orders=4, revenue=20.0),
        update(12, 1, hour=2, cc_payments=0, orders=1),
    ]
    history_df = build_customer_history(create_df(spark, updates, UPDATE_SCHEMA))
    decreases_df = find_decreasing_totals(history_df).select(
        "update_id", "fallen_columns"
    )
    assert collect_rows(decreases_df) == [(12, "orders,cc_payments")]
    assert sorted(
        row.update_id for row in find_decreasing_totals(history_df, [1]).collect()
    ) == [1, 2]

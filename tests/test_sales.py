"""Tests for daily sales and the campaign backtest, using customers with known purchases."""

from datetime import date

from patronlake.reports.campaigns import backtest_campaign
from patronlake.reports.sales import compute_daily_sales
from patronlake.schema import UPDATE_SCHEMA
from tests.builders import create_df, record, update
from tests.comparing import collect_rows


def bought(orders, **overrides):
    return {
        "orders": orders,
        "items": 2 * orders,
        "revenue": 10.0 * orders,
        **overrides,
    }


def test_each_order_is_counted_once_on_correct_day(spark):
    export_rows = [
        record(1, **bought(4)),
        record(1, **bought(5)),
        record(3, **bought(0)),
        record(None),
    ]
    updates = [
        *[update(1, 1, hour=0, **bought(6))] * 2,
        update(2, 1, hour=24, **bought(0)),
        update(3, 1, hour=48, **bought(8)),
        update(4, 2, hour=0, **bought(1, days_since_first_order=0)),
        update(5, 3, hour=24, **bought(50)),
        update(6, 3, hour=48, **bought(51, revenue=None)),
    ]
    sales_df = compute_daily_sales(
        create_df(spark, export_rows), create_df(spark, updates, UPDATE_SCHEMA)
    )
    assert sorted(row[:7] for row in collect_rows(sales_df)) == [
        (date(2024, 3, 9), 2, 2, 1, 2, 4, 20.0),
        (date(2024, 3, 10), 2, 0, 0, 0, 0, 0.0),
        (date(2024, 3, 11), 2, 2, 0, 3, 6, 20.0),
    ]


def test_guest_updates_are_deduplicated_and_counted_in_full(spark):
    updates = [*[update(1, 1001, **bought(1))] * 2, update(2, 1001, **bought(1))]
    updates.append(update(3, 1001, hour=24, **bought(2, revenue=None)))
    export_df = create_df(spark, [record(1001, **bought(9))])
    sales_df = compute_daily_sales(export_df, create_df(spark, updates, UPDATE_SCHEMA))
    assert sorted(collect_rows(sales_df)) == [
        (date(2024, 3, 9), 0, 0, 0, 0, 0, 0.0, 2, 2, 4, 20.0),
        (date(2024, 3, 10), 0, 0, 0, 0, 0, 0.0, 1, 2, 4, 0.0),
    ]


def test_invalid_order_count_of_one_adds_no_new_orders(spark):
    export_rows = [record(1, **bought(49)), record(2, **bought(49, ios_orders=30))]
    updates = [
        update(1, 1, **bought(49)),
        update(2, 2, **bought(49, ios_orders=30, items=140)),
    ]
    corrupted_df = create_df(spark, [row | {"orders": 1} for row in export_rows])
    sales_df = compute_daily_sales(
        corrupted_df, create_df(spark, updates, UPDATE_SCHEMA)
    )
    assert collect_rows(
        sales_df.select("ordering_customers", "new_orders", "new_items")
    ) == [(0, 0, 42)]


def test_backtest_ranks_by_old_export_only(spark):
    old_rows = [record(i, male_items=1, revenue=100.0 - i) for i in range(1, 12)]
    new_rows = [*old_rows[:9], record(10, items=3, male_items=2, revenue=1090.0)]
    deciles = sorted(
        collect_rows(
            backtest_campaign(create_df(spark, old_rows), create_df(spark, new_rows))
        )
    )
    assert deciles == [
        *((i, 1, 0, 0, 0.0, None) for i in range(1, 10)),
        (10, 1, 1, 1, 1e3, 500.0),
    ]


def test_backtest_excludes_corrected_records_and_shared_ids(spark):
    old_rows = [record(1, male_items=1, revenue=0.0), record(2, male_items=1)]
    new_rows = [record(1, revenue=500.0), record(2), record(2, revenue=900.0)]
    assert backtest_campaign(
        create_df(spark, old_rows), create_df(spark, new_rows)
    ).isEmpty()

"""Test daily metrics for correctness on edge-case updates and for shuffle volume."""

import re
from datetime import date

from patronlake.plans.questions import gold_answers_by_day
from patronlake.reports.questions import compute_metrics_by_day
from patronlake.schema import UPDATE_SCHEMA
from tests.builders import create_df, update
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    collect_task_metrics,
)


def test_columns_are_pruned_before_shuffle_by_customer(spark, sample_dir):
    plan = get_executed_plan(gold_answers_by_day(spark, sample_dir))
    shuffle_input = re.search(
        r"Exchange hashpartitioning\(customer_id#\w+, \d+\).*\n(.*)", plan
    )[1]
    assert "Project" in shuffle_input and "struct(" not in shuffle_input
    assert not re.search(r" AS (cc_payments|female_items|\w+_orders)#", shuffle_input)


def test_skewed_customer_is_aggregated_by_day_before_shuffle(spark, tmp_path):
    updates_df = create_df(
        spark, [update(n, 7, hour=n % 2 * 24) for n in range(20_000)], UPDATE_SCHEMA
    )
    task_metrics = collect_task_metrics(
        spark, tmp_path / "events", compute_metrics_by_day(updates_df).collect
    )
    assert 0 < task_metrics["rows_shuffled"] < 1000


def test_daily_metrics_handle_nulls_duplicates_and_ties(spark):
    card_payer_fields = {"cc_payments": 1, "female_items": 1}
    null_fields = dict.fromkeys(["cc_payments", "female_items", "desktop_orders"])
    updates = [
        update(1, 1, exported_at=None, revenue=1.0, **card_payer_fields),
        *[update(2, None, revenue=2.0, **card_payer_fields)] * 2,
        update(3, 1, hour=24, revenue=4.0, ios_orders=1, **null_fields),
        update(4, None, hour=72, revenue=8.0, **card_payer_fields),
        update(5, None, hour=72, revenue=None, desktop_orders=1, **card_payer_fields),
        # Synthetic conflict: two different updates share an id, and the greater one wins the tie.
        update(6, 2, hour=72, cc_payments=1, female_items=1),
        update(6, 2, hour=72, cc_payments=2, female_items=1),
    ]
    expected = [
        (None, 1, 1.0, 100.0, None),
        (date(2024, 3, 9), 2, 3.0, 100.0, None),
        (date(2024, 3, 10), 2, 2.0, 100.0, 4.0),
        (date(2024, 3, 12), 3, None, 50.0, 4.0),
    ]
    assert_same_rows(
        collect_rows(compute_metrics_by_day(create_df(spark, updates, UPDATE_SCHEMA))),
        expected,
    )
    assert compute_metrics_by_day(create_df(spark, [], UPDATE_SCHEMA)).isEmpty()

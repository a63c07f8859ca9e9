"""Tests for linking records with a missing ID to customers in the previous export."""

from pyspark.sql.functions import col, when

from patronlake.plans.common import read_old_and_new_exports
from patronlake.reports.linkage import LINKAGE_KEYS, recover_ids
from tests.builders import record_with_order_ages, create_df
from tests.comparing import collect_rows


def test_links_only_one_to_one_matches(spark):
    old_ages = {1: 10, 2: 20, 3: 30, 4: 40, 5: 40, 6: 60, 7: None}
    identified = [record_with_order_ages(17, 0, 1), record_with_order_ages(27, 0, 2)]
    unique_match, already_matched, one_to_many, null_age = (
        record_with_order_ages(n, 0, None) for n in (37, 27, 47, None)
    )
    many_to_one = [
        record_with_order_ages(67, 0, None),
        record_with_order_ages(67, 24, None),
    ]
    old_rows = [
        record_with_order_ages(age, 0, customer_id)
        for customer_id, age in old_ages.items()
    ]
    new_rows = [
        *identified,
        unique_match,
        unique_match,
        already_matched,
        one_to_many,
        null_age,
        *many_to_one,
    ]
    assert collect_rows(
        recover_ids(create_df(spark, old_rows), create_df(spark, new_rows))
    ) == [(3, 37, 1, 1, 10.0)]


def test_recovers_held_out_ids_with_high_precision(spark, sample_dir):
    old_df, new_df = read_old_and_new_exports(spark, sample_dir)
    is_held_out = col("customer_id") % 10 == 0
    held_out_df = new_df.filter(is_held_out).select("customer_id", *LINKAGE_KEYS)
    true_ids = {row[1:]: row[0] for row in collect_rows(held_out_df)}
    masked_df = new_df.withColumn("customer_id", when(~is_held_out, col("customer_id")))
    links = [
        row
        for row in collect_rows(recover_ids(old_df, masked_df))
        if row[1:] in true_ids
    ]
    assert len(links) > 0.4 * len(true_ids)
    assert sum(true_ids[row[1:]] == row[0] for row in links) >= 0.99 * len(links)

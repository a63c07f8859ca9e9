"""Tests that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pytest

from patronlake.plans import campaigns, profiling
from patronlake.plans.common_sql import CUSTOMERS_CTE, SPEND_PER_ITEM
from patronlake.reports import estimates
from patronlake.schema import NUMERIC_FIELDS
from patronlake.sources.tables import read_table
from tests.builders import record
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_bounds(quantiles, values):
    values = np.array([value for value in values if value is not None])
    assert [row.percent_point for row in quantiles] == [1, 10, 25, 50, 75, 90, 99]
    for _, percentile, count, quantile in quantiles:
        assert count == len(values)
        if count == 0:
            assert quantile is None
        else:
            assert quantile in values
            assert (values < quantile).sum() <= (percentile + 0.1) / 100 * count + 1
            assert (values <= quantile).sum() >= (percentile - 0.1) / 100 * count - 1


def test_quantiles_of_every_numeric_field(spark, data_dir):
    quantiles = sorted(profiling.approx_column_quantiles(spark, data_dir).collect())
    profiles = read_table(spark, data_dir, "customer_profiles").toArrow()
    for name in NUMERIC_FIELDS:
        column_quantiles = [row for row in quantiles if row.column_name == name]
        assert_quantiles_within_bounds(column_quantiles, profiles[name].to_pylist())


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_quantiles_when_input_exceeds_sketch_capacity(spark, kind):
    df = spark.range(500_000).selectExpr(f"{kind}(id) AS id")
    quantiles_df = estimates.compute_column_quantiles(df, ["id"]).orderBy(
        "percent_point"
    )
    assert_quantiles_within_bounds(quantiles_df.collect(), range(500_000))


def test_daily_and_cumulative_distinct_customers(spark, data_dir):
    daily_ids = run_sql(
        "SELECT exported_at::DATE, list(customer_id) FROM customer_updates GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    seen = set()
    result = sorted(profiling.approx_distinct_customers(spark, data_dir).collect())
    for row, (day, ids) in zip(result, daily_ids, strict=True):
        seen.update(ids)
        assert (row.export_date, row.deliveries) == (day, len(ids))
        assert row.daily_customers == pytest.approx(len(set(ids)), rel=0.05)
        assert row.cumulative_customers == pytest.approx(len(seen), rel=0.05)


def assert_frequent_ids_within_bounds(updates_df):
    counts = dict(updates_df.groupBy("customer_id").count().collect())
    total = sum(counts.values())
    frequent_ids = estimates.find_frequent_customer_ids(updates_df).collect()
    assert {i for i, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in frequent_ids
    }
    for customer_id, estimate, total_rows in frequent_ids:
        assert total_rows == total
        assert (
            abs(estimate - counts[customer_id]) <= total / 2000 <= counts[customer_id]
        )


def test_frequent_ids(spark, data_dir):
    assert_frequent_ids_within_bounds(read_table(spark, data_dir, "customer_updates"))


def test_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    at_threshold = "id % 1000 = 0"
    below_threshold = "id % 2500 = 1"
    id_expr = f"CASE WHEN {at_threshold} THEN -1 WHEN {below_threshold} THEN -2 ELSE id END AS customer_id"
    assert_frequent_ids_within_bounds(spark.range(200_000).selectExpr(id_expr))


def assert_approximate_list_is_valid(spark, data_dir):
    buyers = run_sql(
        f"""WITH {CUSTOMERS_CTE} SELECT customer_id, {SPEND_PER_ITEM} AS spend FROM customers
            WHERE male_items > 0 AND spend IS NOT NULL""",
        data_dir,
    )
    campaign_rows = campaigns.approx_campaign_list(spark, data_dir).collect()
    [cutoff] = {row.cut_spend for row in campaign_rows}
    assert cutoff in {spend for _, spend in buyers}
    assert sum(spend > cutoff for _, spend in buyers) <= 0.105 * len(buyers)
    assert len(campaign_rows) >= 0.095 * len(buyers)
    assert_same_rows(
        campaign_rows, [(*buyer, cutoff) for buyer in buyers if buyer[1] >= cutoff]
    )


def test_approximate_campaign_list(spark, data_dir):
    assert_approximate_list_is_valid(spark, data_dir)


@pytest.mark.parametrize("buyers", [1, 10, 11, 19])
def test_approximate_campaign_list_with_few_buyers(spark, make_data_dir, buyers):
    rows = [record(i, male_items=1, revenue=float(i)) for i in range(buyers)]
    assert_approximate_list_is_valid(spark, make_data_dir(bronze_customers=rows))

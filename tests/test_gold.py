"""Tests for the output files of the gold job and other publishing queries."""

import pytest

from patronlake.jobs import gold
from patronlake.plans import campaigns, quality
from patronlake.schema import CATEGORY_COLUMNS
from patronlake.sinks.files import write_csv
from patronlake.workspace import create_small_df
from tests.builders import create_df, record
from tests.comparing import assert_same_rows, collect_rows, read_output_lines

Q2_ANSWER_PREFIX = "Q2: Percentage of customers who have purchased female items have paid by credit card="
LIST_HEADER = "customer_id,avg_cost_spent_by_customer"


def read_csv_rows(csv_dir, header):
    """Check the header of each CSV file in a directory and return the data lines in order."""
    files = read_output_lines(csv_dir)
    assert files and all(lines[0] == header for lines in files)
    return [line for lines in files for line in lines[1:]]


@pytest.fixture
def publish(spark, tmp_path):
    def run_publish(rows):
        create_df(spark, rows).write.parquet(f"{tmp_path}-silver", mode="overwrite")
        return gold.publish(spark, f"{tmp_path}-silver", str(tmp_path))

    return run_publish


def test_publishes_all_answers_and_overwrites_on_rerun(spark, tmp_path, publish):
    rows = [
        record(1, cc_payments=1, female_items=1, revenue=1_234_566.5),
        record(
            2,
            cc_payments=2,
            female_items=1,
            revenue=1.0,
            desktop_orders=None,
            ios_orders=1,
        ),
        record(3, cc_payments=None, female_items=1, revenue=1.01, android_orders=2),
        record(4, cc_payments=1, revenue=None, desktop_orders=1),
        *(
            record(100 + i, male_items=1, items=2, revenue=2.01 * (i // 2))
            for i in range(39)
        ),
    ]
    report = publish(rows)
    assert report == gold.GoldReport(1_234_567.0, pytest.approx(100 / 3), 1.01, 3)
    assert read_csv_rows(tmp_path / "q1_sql_out", "creditcard_revenue_formatted") == [
        '"1,234,567.00"'
    ]
    assert read_output_lines(tmp_path / "q2_sql_out") == [[f"{Q2_ANSWER_PREFIX}33.33%"]]
    assert read_csv_rows(
        tmp_path / "q3_sql_out", "AVG_REVENUE_FROM_IOS_ANDROID_PC"
    ) == ["1.01"]
    assert read_csv_rows(tmp_path / "q4_sql_out", LIST_HEADER) == [
        "138,19.1",
        "136,18.09",
        "137,18.09",
    ]

    assert publish([record(1)]) == gold.GoldReport(None, None, None, 0)
    null_answers = [(question, None, None) for question in ("q1", "q2", "q3")]
    assert_same_rows(
        collect_rows(gold.read_answers(spark, str(tmp_path))), null_answers
    )
    assert read_csv_rows(tmp_path / "q4_sql_out", LIST_HEADER) == []


def test_negative_whole_number_and_null_answers_round_trip(spark, tmp_path, publish):
    card_customer = record(
        None, cc_payments=1, female_items=1, male_items=1, items=0, revenue=-100.25
    )
    publish([card_customer] * 10 + [record(2, ios_orders=1, revenue=3e7)])
    assert read_output_lines(tmp_path / "q2_sql_out") == [
        [f"{Q2_ANSWER_PREFIX}100.00%"]
    ]
    answers = dict(
        gold.read_answers(spark, str(tmp_path)).select("question", "answer").collect()
    )
    assert answers == {"q1": -1003.0, "q2": 100.0, "q3": 3e7, "q4": None}


def test_each_sql_query_reads_its_own_silver_path(spark, tmp_path):
    result_dfs = []
    for count in (2, 3):
        create_df(spark, map(record, range(count))).write.parquet(f"{tmp_path}/{count}")
        result_dfs.append(
            gold.query_silver(
                spark, f"{tmp_path}/{count}", "SELECT sum(revenue) FROM customers"
            )
        )
    assert [collect_rows(df) for df in result_dfs] == [[(20.0,)], [(30.0,)]]


@pytest.mark.parametrize("revenue", [10.0, None])
def test_sql_campaign_list_tie_breaking_matches_gold_job(spark, tmp_path, revenue):
    ids = [*[None] * 300, *[7] * 120, *range(600)]
    rows = [
        record(i, male_items=1, orders=n, revenue=revenue) for n, i in enumerate(ids)
    ]
    rows.append(record(999, male_items=1, revenue=-0.0))
    create_df(spark, rows).write.parquet(f"{tmp_path}/silver")
    gold.publish(spark, f"{tmp_path}/silver", f"{tmp_path}/gold")
    sql_answers_df = gold.compute_answers_with_sql(spark, f"{tmp_path}/silver")
    assert_same_rows(
        collect_rows(sql_answers_df),
        collect_rows(gold.read_answers(spark, f"{tmp_path}/gold")),
    )


def test_writes_ranked_list_per_category(spark, odd_dir, tmp_path):
    campaign_rows = campaigns.category_campaign_lists(
        spark, odd_dir, str(tmp_path)
    ).collect()
    for category in CATEGORY_COLUMNS:
        partition_dir = tmp_path / "category_lists" / f"category={category}"
        csv_lines = read_csv_rows(partition_dir, f"list_position,{LIST_HEADER}")
        expected_count = sum(row.category == category for row in campaign_rows)
        assert [int(line.split(",")[0]) for line in csv_lines] == list(
            range(1, expected_count + 1)
        )


def test_mailing_list_is_sorted_by_spend_descending(spark, sample_dir, tmp_path):
    mailing_rows = collect_rows(
        campaigns.campaign_mailing_list(spark, sample_dir, str(tmp_path))
    )
    sorted_rows = sorted(mailing_rows, key=lambda row: (-row[1], row[0]))
    assert read_csv_rows(tmp_path / "mailing_list", LIST_HEADER) == [
        f"{i},{v}" for i, v in sorted_rows
    ]


def test_invalid_records_are_quarantined_with_failed_rules(
    spark, make_data_dir, tmp_path
):
    valid_record = record(1, male_items=1, ios_orders=1, home_orders=1)
    rows = [
        valid_record,
        valid_record | {"customer_id": 2, "items": None},
        valid_record | {"customer_id": 3, "female_items": 2**63 - 1},
        valid_record | {"customer_id": None, "cc_payments": 2, "orders": None},
    ]
    quality.profile_rule_check(
        spark, make_data_dir(customer_profiles=rows), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "rule_quarantine"))
    assert dict(quarantine_df.select("customer_id", "failed_rules").collect()) == {
        3: ["items_add_up"],
        None: ["id_present", "card_flag_binary"],
    }


def test_csv_quotes_commas_and_distinguishes_null_from_empty_string(spark, tmp_path):
    df = create_small_df(spark, [("1,2", None, "")], "a string, b string, c string")
    write_csv(df, str(tmp_path / "out"))
    assert read_csv_rows(tmp_path / "out", "a,b,c") == ['"1,2",,""']

"""Tests for streaming jobs across micro-batches and crashes. Final results are checked against SQL."""

import os

import pytest

from patronlake.plans import streams, streams_sql
from patronlake.reports.questions import compute_metrics_by_day
from patronlake.schema import (
    LINE_SCHEMA,
    SERIES_SCHEMA,
    UPDATE_SCHEMA,
    build_update_schema,
)
from patronlake.sinks.upsert import UpsertTable
from patronlake.sources.folders import stream_parquet_folder
from patronlake.sources.tables import read_table, get_table_path
from patronlake.streaming.answers import CampaignList, HeadlineAnswers
from patronlake.streaming.backfill import backfill
from patronlake.streaming.layers import BronzeStream, DeduplicationStream, SilverStream
from patronlake.streaming.monitors import QualityMonitor, UnitSlopeMonitor
from patronlake.streaming.register import CustomerRegister
from patronlake.workspace import default_settings
from tests.builders import (
    create_df,
    to_json_lines,
    make_line_rows,
    record,
    make_series_rows,
    update,
)
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_task_metrics,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on one new micro-batch and return the selected columns of its result.

    With ``replay``, also delete the batch's checkpoint commit and restart the job, simulating
    a crash immediately after the output was written.
    """

    def run(job, rows, *columns, replay=False, schema=UPDATE_SCHEMA):
        input_dir = str(tmp_path / "inbox")
        create_df(spark, rows, schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        job.start(stream_parquet_folder(spark, input_dir, schema)).awaitTermination()
        if replay:
            commits_dir = tmp_path / "checkpoint" / "commits"
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()
            job.start(
                stream_parquet_folder(spark, input_dir, schema)
            ).awaitTermination()
            assert (commits_dir / str(last_batch_id)).exists()
        return sorted(collect_rows(job.result().selectExpr(*columns)))

    return run


def test_bronze_stream_appends_and_quarantines_exactly_once(spark, tmp_path, deliver):
    job = BronzeStream(spark, str(tmp_path))
    columns = ("line_id", "record_no", "orders")
    # The truncated line is synthetic.
    first_batch = make_line_rows(['[{"orders": 1}, {"orders": 1}]', "{cut", ""])
    assert deliver(job, first_batch, *columns, replay=True, schema=LINE_SCHEMA) == [
        (1, 1, 1),
        (1, 2, 1),
    ]
    second_batch = make_line_rows(['{"orders": 2}'], first_id=9)
    assert deliver(job, second_batch, *columns, schema=LINE_SCHEMA) == [
        (1, 1, 1),
        (1, 2, 1),
        (9, 1, 2),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_rows(quarantine_df.select("line_id", "reason", "line_text")) == [
        (2, "not_json", "{cut")
    ]


def test_deduplicates_records_within_and_across_batches(spark, tmp_path, deliver):
    job = DeduplicationStream(spark, str(tmp_path))
    first_batch = [
        update(1, 1, revenue=0.0, items=None),
        update(2, 1, revenue=0.0, items=None),
    ]
    assert deliver(job, first_batch, "customer_id") == [(1,)]
    second_batch = [
        update(3, 1, hour=-9999, revenue=-0.0, items=None),
        update(4, 2, hour=-9999),
    ]
    assert deliver(job, second_batch, "customer_id", replay=True) == [(1,), (2,)]
    assert deliver(job, [update(5, 2), update(6, 2, items=7)], "customer_id") == [
        (1,),
        (2,),
        (2,),
    ]


def test_out_of_order_update_does_not_overwrite_silver(spark, tmp_path, deliver):
    job = SilverStream(spark, str(tmp_path), 24.0)
    columns = ("update_id", "days_since_last_order")
    assert deliver(job, [update(1, 1, hour=5)], *columns) == [(1, 10.0)]
    late_batch = [update(2, 1, hour=4), update(3, 2, days_since_last_order=None)]
    assert deliver(job, late_batch, *columns, replay=True) == [(1, 10.0), (3, None)]


def test_newer_update_retracts_previous_version_from_answers(spark, tmp_path, deliver):
    job = HeadlineAnswers(spark, str(tmp_path))
    payer_fields = {"cc_payments": 1, "female_items": 1, "ios_orders": 1}
    first_batch = [
        update(1, 1, revenue=1e17, **payer_fields),
        update(2, 2, revenue=0.1, **payer_fields),
    ]
    assert_same_rows(deliver(job, first_batch, "*"), [(2, 1e17, 100.0, 5e16)])
    second_batch = [
        update(3, 1, hour=1, female_items=1),
        first_batch[1],
        update(4, 2, hour=-1),
    ]
    assert deliver(job, second_batch, "*", replay=True) == [(2, 0.1, 50.0, 0.1)]
    assert deliver(job, [update(5, 2, hour=2)], "*") == [(2, None, 0.0, None)]


def test_stored_record_lookup_does_not_reshuffle_batch(spark, tmp_path):
    job = HeadlineAnswers(spark, str(tmp_path))
    batch_size = 2000

    def write_updates(batch_id, count):
        rows = [
            update(batch_id * batch_size + n, n, hour=batch_id) for n in range(count)
        ]
        job.write_batch(
            create_df(spark, rows, UPDATE_SCHEMA).select(*job.inputs), batch_id
        )

    write_updates(0, 100)
    task_metrics = collect_task_metrics(
        spark, tmp_path / "events", lambda: write_updates(1, batch_size)
    )
    # One shuffle finds each customer's latest update; the other sorts those updates for storage.
    assert round(task_metrics["rows_shuffled"] / batch_size) == 2
    assert job.result().first().customers == batch_size


def test_answers_handle_null_ids_duplicates_and_empty_batches(spark, tmp_path, deliver):
    job = HeadlineAnswers(spark, str(tmp_path))
    columns = ("customers", "card_revenue")

    def make_card_update(update_id, customer_id, hour, revenue, **overrides):
        return update(
            update_id, customer_id, hour, cc_payments=1, revenue=revenue, **overrides
        )

    first_batch = [
        make_card_update(1, None, 1, 1.0),
        make_card_update(2, 0, 1, 2.0),
        make_card_update(3, 7, 1, 4.0, exported_at=None),
    ]
    assert deliver(job, first_batch * 2, *columns) == [(3, 7.0)]
    assert deliver(job, [], *columns) == [(3, 7.0)]
    assert deliver(
        job,
        [make_card_update(4, None, 3, 8.0), make_card_update(5, 7, 0, None)],
        *columns,
    ) == [(3, 10.0)]
    assert deliver(
        job, [*first_batch, make_card_update(6, None, 2, 16.0)], *columns, replay=True
    ) == [(3, 10.0)]
    assert job.customers.stored_rows().count() == 5


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_revenue_is_added_and_retracted_without_precision_loss(
    spark, tmp_path, deliver, ansi
):
    daily_revenues = [
        {1: 1e30, 2: 0.1, 3: -1.7e308},
        {4: 3e29},
        {3: 0.25},
        {1: None},
        {4: 0.0},
    ]
    expected = [(-1.7e308,), (-1.7e308,), (1.3e30,), (3e29,), (0.35,)]
    batches = [
        [
            update(10 * n + i, i, 24 * n, cc_payments=1, revenue=amount)
            for i, amount in revenues.items()
        ]
        for n, revenues in enumerate(daily_revenues)
    ]
    job = HeadlineAnswers(spark, str(tmp_path))
    updates = sum(batches, [])
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        daily_df = compute_metrics_by_day(
            create_df(spark, updates, UPDATE_SCHEMA)
        ).orderBy("as_of_date")
        for batch, actual_row, expected_row in zip(
            batches, daily_df.collect(), expected, strict=True
        ):
            assert_same_rows([(actual_row.card_revenue,)], [expected_row])
            assert_same_rows(deliver(job, batch, "card_revenue"), [expected_row])


def test_answers_recover_from_crash_between_table_writes(
    spark, tmp_path, deliver, monkeypatch
):
    job = HeadlineAnswers(spark, str(tmp_path))
    original_upsert = UpsertTable.upsert
    deliver(job, [update(1, 1, cc_payments=1)], "*")

    def crash_on_answers_upsert(table, *args):
        if table == job.answers:
            raise RuntimeError("lost")
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(UpsertTable, "upsert", crash_on_answers_upsert)
        deliver(job, [update(2, 1, hour=1, cc_payments=1, revenue=25.0)], "*")
    assert deliver(job, [update(3, 2)], "customers", "card_revenue") == [(2, 25.0)]


def test_ineligible_customers_are_removed_from_campaign_list(spark, tmp_path, deliver):
    job = CampaignList(spark, str(tmp_path))
    buyers = [update(i, i, male_items=1, revenue=float(i)) for i in range(1, 21)]
    assert deliver(job, buyers, "customer_id") == [(19,), (20,)]
    assert deliver(job, [update(21, 20, hour=1)], "customer_id", replay=True) == [(19,)]


def test_campaign_cutoff_handles_bucket_changes_ties_and_null_revenue(
    spark, tmp_path, deliver
):
    job = CampaignList(spark, str(tmp_path), text_ids=True)
    schema = build_update_schema("string")

    def update_campaign(hour, revenues):
        rows = [
            update(hour, i, hour, male_items=1, revenue=x) for i, x in revenues.items()
        ]
        return [i for (i,) in deliver(job, rows, "customer_id", schema=schema)]

    null_revenues = {f" {n:02d}": None for n in range(30)}
    assert update_campaign(0, null_revenues | {" 20": -5.0}) == [" 00", " 01", " 20"]
    assert update_campaign(1, {" 21": 1e300, " 22": 7.0, " 23": 7.01, " 24": 7.0}) == [
        " 21",
        " 22",
        " 23",
    ]
    assert update_campaign(2, {" 21": -9.0, " 22": None}) == [" 20", " 23", " 24"]


def test_customer_register_handles_late_and_duplicate_records(spark, tmp_path, deliver):
    job = CustomerRegister(spark, str(tmp_path))
    columns = "customer_id", "orders", "first_export_no", "export_count", "is_current"

    def make_export_rows(export_no, *ids):
        json_lines = [
            to_json_lines(record(customer_id, orders=export_no)) for customer_id in ids
        ]
        return make_series_rows({export_no: [*json_lines, "made-up error page"]})

    deliver(
        job, make_export_rows(2, 7, "07"), *columns, replay=True, schema=SERIES_SCHEMA
    )
    late_batch = (
        make_export_rows(1, "7", "gone") + make_export_rows(2, 7) + make_export_rows(3)
    )
    actual = deliver(job, late_batch, *columns, schema=SERIES_SCHEMA)
    assert actual == [
        ("07", 2, 2, 1, True),
        ("7", 2, 1, 2, True),
        ("gone", 1, 1, 1, False),
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 4


def test_late_rows_are_counted_once_in_their_event_time_window(
    spark, tmp_path, deliver
):
    job = QualityMonitor(spark, str(tmp_path))
    columns = ("hour(window_start)", "deliveries")
    first_batch = [update(1, 1), update(2, 1, hour=2401)]
    assert deliver(job, first_batch, *columns, replay=True) == [(22, 1), (23, 1)]
    assert deliver(job, [first_batch[0], update(3, 1, hour=0.99)], *columns) == [
        (22, 3),
        (23, 1),
    ]


def test_slope_monitor_deduplicates_updates(spark, tmp_path, deliver):
    job = UnitSlopeMonitor(spark, str(tmp_path))
    first_update = update(1, 1)
    assert deliver(
        job, [first_update, first_update], "fit_rows", "slope", replay=True
    ) == [(1, None)]
    second_update = update(2, 1, days_since_first_order=20, days_since_last_order=480)
    assert deliver(job, [first_update, second_update], "fit_rows", "slope") == [
        (2, 24.0)
    ]


def test_job_keeps_running_with_processing_time_trigger(spark, tmp_path):
    job = DeduplicationStream(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = stream_parquet_folder(spark, str(input_dir), UPDATE_SCHEMA)
    query = job.start(stream_df, every="100 milliseconds")
    try:
        for count in (1, 2):
            batch_df = create_df(
                spark, [update(i, i) for i in range(count)], UPDATE_SCHEMA
            )
            batch_df.coalesce(1).write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
            assert job.result().count() == count
    finally:
        query.stop()


def test_backfill_rejects_output_directory_of_another_run(spark, odd_dir, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    job = DeduplicationStream(spark, str(tmp_path))
    table_path = get_table_path(odd_dir, "customer_updates")
    with pytest.raises(FileExistsError):
        backfill(job, table_path, UPDATE_SCHEMA, "update_id")


@pytest.mark.parametrize("layout", ["one file", "many files", "partitioned"])
def test_streams_any_file_layout_in_place_with_restarts_between_batches(
    spark, odd_dir, tmp_path, monkeypatch, layout
):
    data_dir, output_dir, start_calls, original_start = (
        odd_dir,
        tmp_path / "job",
        [],
        HeadlineAnswers.start,
    )
    if layout != "one file":
        data_dir, partition_cols = str(tmp_path), (
            ["cc_payments"] if layout == "partitioned" else []
        )
        writer = read_table(spark, odd_dir, "customer_updates").repartition(4).write
        writer.parquet(
            get_table_path(data_dir, "customer_updates"), partitionBy=partition_cols
        )
    monkeypatch.setattr(
        HeadlineAnswers,
        "start",
        lambda *args: start_calls.append(1) or original_start(*args),
    )
    for expected_starts in (3, 4):
        answers_df = streams.stream_gold_answers(spark, data_dir, str(output_dir))
        assert_same_rows(
            collect_rows(answers_df), run_sql(streams_sql.STREAM_GOLD_ANSWERS, odd_dir)
        )
        assert len(start_calls) == expected_starts
    assert HeadlineAnswers(spark, str(output_dir)).answers.version() == 2
    source_logs = output_dir.glob("checkpoint/sources/*/0")
    log_entries = [line for log in source_logs for line in log.read_text().split()[1:]]
    assert log_entries and all(
        get_table_path(data_dir, "customer_updates") in line for line in log_entries
    )


def test_single_timestamp_backfill_resumes_after_crash(
    spark, make_data_dir, tmp_path, monkeypatch
):
    data_dir = make_data_dir(export_lines=make_line_rows(["{}"] * 9))
    original_write_batch = BronzeStream.write_batch

    def crash_on_second_batch(job, batch_df, batch_id):
        if batch_id == 1:
            raise RuntimeError("lost")
        original_write_batch(job, batch_df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(BronzeStream, "write_batch", crash_on_second_batch)
        streams.stream_bronze_ingest(spark, data_dir, str(tmp_path))
    assert streams.stream_bronze_ingest(spark, data_dir, str(tmp_path)).count() == 9
    batch_counts_df = spark.read.parquet(f"{tmp_path}/bronze").groupBy("batch").count()
    assert sorted(collect_rows(batch_counts_df)) == [(0, 3), (1, 3), (2, 3)]


def test_processes_file_with_old_modification_time(spark, tmp_path, deliver):
    job = SilverStream(spark, str(tmp_path), 24.0)
    deliver(job, [update(1, 1)], "customer_id")
    create_df(spark, [update(2, 2)], UPDATE_SCHEMA).write.parquet(
        f"{tmp_path}/inbox/late"
    )
    for file in (tmp_path / "inbox" / "late").iterdir():
        os.utime(file, (10**9, 10**9))
    assert deliver(job, [update(3, 3)], "customer_id") == [(1,), (2,), (3,)]

"""Tests for streaming jobs across micro-batches, restarts and replays. Payloads are synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from hydrolake.risk.model import RiskModel
from hydrolake.schema import EVENT_COLUMNS, SILVER_SCHEMA
from hydrolake.sources.bronze import get_events_path, stream_lines
from hydrolake.sources.snapshot_duckdb import (
    BRONZE_EVENTS,
    MESSAGES,
    is_event,
    nullify_empty_state,
)
from hydrolake.streaming import (
    bursts,
    closing,
    layers,
    live_tables,
    monitors,
    queries,
    risk,
    topic,
)
from hydrolake.streaming import tables_duckdb as sql
from tests import odd_data
from tests.builders import (
    event_time,
    make_event_json,
    write_bronze_file,
    make_message,
    make_silver_row,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    to_sorted_rows,
    run_duckdb,
)
from tests.faults import losing_cached_blocks, stopping_at
from tests.feed import StreamHarness


def landed_lines(feed):
    topic.land_in_bronze(
        feed.rows, feed.path("bronze"), feed.settings
    ).awaitTermination()
    lines_df = feed.spark.read.text(get_events_path(feed.path("bronze")))
    return lines_df.withColumnRenamed("value", "raw_line")


def decoded_events(feed):
    job = topic.decode_topic(
        feed.rows, feed.path("out"), feed.path("rejects"), feed.settings
    )
    return job.result()


def live_gold(feed):
    paths = map(feed.path, ["silver", "gold", "rejects"])
    return layers.maintain_gold(feed.rows, *paths, feed.settings).result()


def risk_scores(feed):
    model = RiskModel.from_rows(odd_data.RISK_MODEL)
    return risk.score_topic(feed.rows, model, feed.path("out"), feed.settings).result()


def run_alert_bursts(feed):
    job = bursts.maintain_alert_bursts(
        feed.rows, feed.path("out"), feed.path("cells"), feed.settings
    )
    return job.result()


def make_job_runner(start_job):
    return lambda feed: start_job(feed.rows, feed.path("out"), feed.settings).result()


TOPIC_JOBS = {
    "bronze": (landed_lines, sql.LANDED_LINES),
    "decoded": (decoded_events, sql.DECODED_EVENTS),
    "gold": (live_gold, sql.LIVE_GOLD),
    "risk": (risk_scores, sql.LIVE_RISK_SCORES),
    "late events": (make_job_runner(topic.divert_late_events), sql.LATE_EVENTS),
    "daily kpis": (make_job_runner(monitors.keep_daily_kpis), sql.LIVE_DAILY_KPIS),
    "alert summary": (
        make_job_runner(monitors.keep_alert_summary),
        sql.LIVE_ALERT_SUMMARY,
    ),
    "meter state": (make_job_runner(monitors.keep_meter_state), sql.METER_STATE),
    "sliding pressure": (
        make_job_runner(monitors.keep_sliding_pressure),
        sql.SLIDING_PRESSURE,
    ),
}


@pytest.mark.parametrize("job", TOPIC_JOBS)
def test_output_is_independent_of_batch_boundaries_restarts_and_replays(
    feed, odd_snapshot, job
):
    run_job, reference_sql = TOPIC_JOBS[job]
    result_df = feed.run_in_parts(
        odd_data.generate_tables()["topic_messages"], lambda: run_job(feed)
    )
    expected = run_duckdb(reference_sql, odd_snapshot)
    assert_tables_equal(result_df.select(*expected.column_names), expected)

    if job in ("decoded", "gold"):
        rejects_sql = f"SELECT message_id, payload FROM {MESSAGES} WHERE NOT {is_event('payload')}"
        quarantined_df = feed.spark.read.parquet(feed.path("rejects"))
        assert_tables_equal(
            quarantined_df.select("message_id", "payload"),
            run_duckdb(rejects_sql, odd_snapshot),
        )


@pytest.mark.parametrize("job", ["decoded", "gold", "meter state"])
def test_recomputed_micro_batch_is_not_double_counted(spark, feed, odd_snapshot, job):
    run_job, reference_sql = TOPIC_JOBS[job]
    messages = odd_data.generate_tables()["topic_messages"]
    with losing_cached_blocks(spark):
        for batch in (messages[::2], messages[1::2]):
            feed.deliver(*batch)
            result_df = run_job(feed)
    expected = run_duckdb(reference_sql, odd_snapshot)
    assert_tables_equal(result_df.select(*expected.column_names), expected)


def test_alert_bursts_are_independent_of_batch_boundaries(
    spark, tmp_path, odd_snapshot
):
    feed = StreamHarness(spark, tmp_path, SILVER_SCHEMA)
    bursts_df = feed.run_in_parts(
        odd_data.generate_tables()["silver_readings"], lambda: run_alert_bursts(feed)
    )
    assert_tables_equal(
        bursts_df.drop("start_date"), run_duckdb(sql.ALERT_BURSTS, odd_snapshot)
    )


def test_late_alert_merges_two_bursts_across_month_boundary(spark, tmp_path):
    def make_alert(minutes, meter_id):
        timestamp = event_time(hours=36, minutes=minutes)
        return make_silver_row(
            time=timestamp, hidrometro_id=meter_id, status_sistema="ALERTA_VAZAO"
        )

    feed = StreamHarness(spark, tmp_path, SILVER_SCHEMA)
    feed.deliver(make_alert(-30, "a"), make_alert(30, "b"))
    assert run_alert_bursts(feed).count() == 2

    feed.deliver(make_alert(0, "a"), make_alert(0, None))
    bursts_df = run_alert_bursts(feed).select(
        "started_at", "ended_at", "alert_count", "meter_count"
    )
    assert_rows_equal(
        bursts_df, [(event_time(hours=35.5), event_time(hours=36.5), 4, 2)]
    )


def test_ongoing_burst_keeps_state_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_tables, "MERGED_AT_ONCE", 2)
    feed = StreamHarness(spark, tmp_path, SILVER_SCHEMA)
    for day in range(3):
        timestamps = (event_time(days=day, minutes=20 * step) for step in range(72))
        feed.deliver(
            *(
                make_silver_row(time=timestamp, status_sistema="ALERTA_VAZAO")
                for timestamp in timestamps
            )
        )
        bursts_df = run_alert_bursts(feed)
    assert_rows_equal(
        bursts_df.select("started_at", "alert_count", "meter_count"),
        [(event_time(), 216, 1)],
    )
    assert spark.read.parquet(feed.path("cells")).count() == 1 + 48


@pytest.mark.parametrize("step, table", [("_write", "gold"), ("rewrite", "silver")])
def test_correction_removes_stale_gold_row_despite_job_failure(feed, step, table):
    feed.deliver(make_message(1, make_event_json("e1", estado="OB")))
    live_gold(feed)
    feed.deliver(make_message(2, make_event_json("e1", event_time(days=1))))
    with stopping_at(step, feed.path(table)):
        live_gold(feed)

    gold_df = live_gold(feed).select("estado", "data_leitura", "total_leituras")
    assert_rows_equal(gold_df, [("VA", date(2026, 1, 31), 1)])
    assert_rows_equal(
        feed.spark.read.parquet(feed.path("silver")).select("estado"), [("VA",)]
    )


def test_extreme_timestamps_do_not_fail_stream(feed):
    timestamps = ["0001-01-01T00:00:00+03:00", "9999-12-31T23:59:59-03:00"]
    feed.deliver(
        *(
            make_message(n, make_event_json(n, timestamp=timestamp))
            for n, timestamp in enumerate(timestamps)
        )
    )
    assert_rows_equal(
        live_gold(feed).selectExpr("year(data_leitura)"), [(0,), (10_000,)]
    )


def test_messages_of_any_age_are_deduplicated_reading_only_their_ledger_partition(feed):
    old_message, late_message, new_message = (
        make_message(n, make_event_json(n), event_time(days=day))
        for n, day in enumerate([0, 0, 30])
    )
    feed.deliver(old_message, new_message)
    landed_lines(feed)
    ledger_partition = Path(
        feed.settings.checkpoint, "message_ledger", "publish_date=2026-03-01"
    )
    [other_date_file] = ledger_partition.rglob("*.parquet")
    other_date_file.write_text("made unreadable for the test")

    feed.deliver(old_message, late_message, late_message)
    expected = [(row["payload"],) for row in (old_message, late_message, new_message)]
    assert_rows_equal(landed_lines(feed).select("raw_line"), expected)


def test_live_aggregates_accept_late_events_for_old_days(feed):
    for day in (0, 10, 20):
        late_alert = make_message(
            day, make_event_json(status_sistema="ALERTA_VAZAO"), event_time(days=day)
        )
        feed.deliver(late_alert, late_alert)
        summary_df = make_job_runner(monitors.keep_alert_summary)(feed)
    assert_rows_equal(summary_df.select("quantidade_ocorrencias"), [(3,)])


def test_meter_state_writes_only_updated_meters_and_compacts_small_batches(
    feed, monkeypatch
):
    monkeypatch.setattr(live_tables, "MERGED_AT_ONCE", 2)
    feed.deliver(
        *(
            make_message(n, make_event_json(hidrometro_id=f"HID-{n}"))
            for n in range(500)
        )
    )
    job = monitors.keep_meter_state(feed.rows, feed.path("out"), feed.settings)
    job.wait()
    initial_files = job.table.files()
    for message_number in range(500, 503):
        feed.deliver(
            make_message(message_number, make_event_json(hidrometro_id="HID-1"))
        )
        state_df = make_job_runner(monitors.keep_meter_state)(feed)

    assert initial_files < job.table.files()
    assert job.table.read_files(job.table.files() - initial_files).count() == 2
    assert_rows_equal(state_df.groupBy("message_count").count(), [(1, 499), (4, 1)])


def test_every_event_is_counted_in_closed_day_open_day_or_excluded(feed):
    daily_messages = [
        make_message(
            n, make_event_json(n, event_time(days=n // 2)), event_time(days=n // 2)
        )
        for n in range(20)
    ]
    invalid_timestamps = {20: None, 21: event_time(days=-2), 22: event_time(days=3)}
    for batch in (
        daily_messages[::2],
        daily_messages
        + [
            make_message(n, make_event_json(n, t))
            for n, t in invalid_timestamps.items()
        ],
    ):
        feed.deliver(*batch)
        closed_days_df = make_job_runner(closing.close_days)(feed)

    running_df, excluded_df = (
        feed.spark.read.parquet(f"{feed.path('out')}/{name}")
        for name in (closing.RUNNING_FIGURES, closing.LEFT_OUT)
    )
    open_days_df = running_df.join(closed_days_df, "data_leitura", "anti")
    assert_rows_equal(closed_days_df.select("total_leituras"), [(1,)] * 5)
    assert_rows_equal(open_days_df.select("total_leituras"), [(2,)] * 5)
    expected_reason_counts = [
        ("day_closed", 5),
        ("no_time", 1),
        ("late", 1),
        ("ahead", 1),
    ]
    assert_rows_equal(excluded_df.groupBy("reason").count(), expected_reason_counts)


def test_day_closes_once_and_future_timestamps_do_not_close_it_early(feed):
    def run_close_days():
        return make_job_runner(closing.close_days)(feed).select(
            "data_leitura", "total_leituras"
        )

    def make_dated_message(number, event_day, publish_day):
        return make_message(
            number,
            make_event_json(number, event_time(days=event_day)),
            event_time(days=publish_day),
        )

    feed.deliver(
        make_dated_message(1, 0, publish_day=0),
        make_dated_message(2, 3.9, publish_day=1.9),
        make_dated_message(3, 900, publish_day=1),
    )
    assert_rows_equal(run_close_days(), [])

    feed.deliver(
        make_dated_message(1, 0, publish_day=0),
        make_dated_message(4, 0, publish_day=1),
        make_dated_message(5, 4.5, publish_day=4.5),
    )
    assert_rows_equal(run_close_days(), [(date(2026, 1, 30), 2)])

    feed.forget_last_commit()
    feed.deliver(
        make_dated_message(1, 0, publish_day=0),
        make_dated_message(6, 8.5, publish_day=8.5),
    )
    assert_rows_equal(run_close_days(), [(date(2026, 1, 30), 2), (date(2026, 2, 3), 1)])


def test_job_with_trigger_interval_keeps_running(feed):
    feed.deliver(
        make_message(1, make_event_json(time=event_time(hours=1), vazao_lps=1))
    )
    settings = replace(feed.settings, interval="100 milliseconds")
    job = monitors.keep_meter_state(feed.rows, feed.path("out"), settings)
    try:
        job.query.processAllAvailable()
        feed.deliver(make_message(2, make_event_json(time=event_time(), vazao_lps=2)))
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_rows_equal(job.read().select("vazao_lps", "message_count"), [(1.0, 2)])


def test_bronze_events_load_into_silver_exactly_once_despite_late_duplicates(
    spark, feed, lakehouse
):
    def run_silver_load():
        lines_df = stream_lines(spark, lakehouse.bronze)
        rejects_path = feed.path("rejects")
        job = layers.load_silver_continuously(
            lines_df, lakehouse.silver, rejects_path, feed.settings
        )
        return job.result().select("event_id", "timestamp_evento")

    write_bronze_file(
        lakehouse.bronze,
        "a.json",
        make_event_json("e1"),
        make_event_json(None, None),
        "{",
    )
    with stopping_at("append", lakehouse.silver, after=True):
        run_silver_load()
    duplicates = make_event_json("e1", event_time(days=900)), make_event_json(None)
    write_bronze_file(
        lakehouse.bronze,
        "x/y/b.json",
        *duplicates,
        make_event_json("e2", event_time(days=-900)),
    )

    assert_rows_equal(
        run_silver_load(),
        [("e1", event_time()), (None, None), ("e2", event_time(days=-900))],
    )
    assert spark.read.parquet(feed.path("rejects")).count() == 1


def test_streamed_silver_contains_one_unmodified_event_per_id(spark, snapshot):
    bronze_events_sql = (
        f"SELECT {', '.join(EVENT_COLUMNS)} FROM {nullify_empty_state(BRONZE_EVENTS)}"
    )
    bronze_rows = set(to_sorted_rows(run_duckdb(bronze_events_sql, snapshot)))
    silver_rows = to_sorted_rows(
        queries.stream_bronze_to_silver(spark, snapshot).select(*EVENT_COLUMNS)
    )
    assert set(silver_rows) <= bronze_rows
    assert (
        len(silver_rows)
        == len({row[0] for row in silver_rows})
        == len({row[0] for row in bronze_rows})
    )

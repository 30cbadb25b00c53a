"""Tests for jobs that modify stored Silver rows: results, idempotency and failure recovery."""

from datetime import date

import pytest

from hydrolake.operators import joins
from hydrolake.plans.compaction import compact_silver, file_layout
from hydrolake.plans.gold import daily_kpis, rebuild_gold
from hydrolake.plans.silver_duckdb import PARTITION_INVENTORY
from hydrolake.plans.silver_repair import (
    DedupReport,
    MergeReport,
    backfill_date,
    deduplicate_silver,
    merge_corrections,
)
from hydrolake.schema import EVENT_COLUMNS, EVENT_TIME_COL
from tests.builders import (
    PREVIOUS_LOAD_DATE,
    RUN_DATE,
    event_time,
    make_event_json,
    write_bronze_file,
    make_silver_df,
    make_silver_row,
)
from tests.compare import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.faults import stopping_at

MERGED_ROWS = [
    ("moves", "VA", event_time(days=3), RUN_DATE),
    ("gains a time", "VA", event_time(), RUN_DATE),
    ("same time", "VA", event_time(), PREVIOUS_LOAD_DATE),
    ("same time", "VA", event_time(), PREVIOUS_LOAD_DATE),
    ("elsewhere", "LT", event_time(), PREVIOUS_LOAD_DATE),
    ("new", "VA", event_time(), RUN_DATE),
]


def read_event_versions(silver):
    return silver.read().select(
        "event_id", "estado", "timestamp_evento", "data_processamento"
    )


@pytest.fixture
def merge(spark, lakehouse, silver):
    """Return a callable that runs a merge, producing `MERGED_ROWS` and emptying two partitions."""
    existing_rows = [
        *[make_silver_row("moves", estado="O'B/ ${x}")] * 2,
        make_silver_row("gains a time", None),
        *[make_silver_row("same time")] * 2,
        make_silver_row("elsewhere", estado="LT"),
    ]
    silver.append(make_silver_df(spark, existing_rows))
    resent_events = [
        make_event_json("moves", event_time(days=3)),
        make_event_json("same time", estado="ZZ"),
    ]
    write_bronze_file(
        lakehouse.bronze,
        "a.json",
        *resent_events,
        make_event_json("gains a time"),
        make_event_json("new"),
    )
    return lambda: merge_corrections(spark, lakehouse.bronze, silver.path, RUN_DATE)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 64, 0])
def test_merge_updates_events_only_with_newer_versions(
    silver, merge, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    unaffected_files = {path for path in silver.files() if "estado=LT" in path}

    assert merge() == MergeReport(inserted_events=1, corrected_events=2)
    assert_rows_equal(read_event_versions(silver), MERGED_ROWS)
    files = silver.files()
    assert unaffected_files < files

    assert merge() == MergeReport(inserted_events=0, corrected_events=0)
    assert silver.files() == files


@pytest.mark.parametrize("step", ["_write", "_overwrite_with_nothing", "append"])
def test_interrupted_merge_does_not_lose_or_duplicate_rows(silver, merge, step):
    with stopping_at(step, silver.path):
        merge()
    assert_rows_equal(
        read_event_versions(silver), [row for row in MERGED_ROWS if row[0] != "new"]
    )

    merge()
    assert_rows_equal(read_event_versions(silver), MERGED_ROWS)
    assert all(path.startswith(f"file://{silver.path}") for path in silver.files())


def test_backfill_replaces_one_date_and_is_idempotent(spark, lakehouse, silver):
    existing_rows = [
        make_silver_row("wrong", estado="OB"),
        *[make_silver_row("day before", event_time(hours=-12, microseconds=-1))] * 2,
        make_silver_row("day after", event_time(hours=12)),
        make_silver_row("no time", None, ano=2026, mes="01"),
    ]
    silver.append(make_silver_df(spark, existing_rows))
    unaffected_rows = [
        row for row in to_sorted_rows(read_event_versions(silver)) if row[0] != "wrong"
    ]
    write_bronze_file(
        lakehouse.bronze,
        "a.json",
        *(make_event_json("moved in", event_time(days=days)) for days in (-1, 0)),
        *(make_event_json("moved out", event_time(days=days)) for days in (0, 1)),
    )
    for _ in range(2):
        backfill_date(spark, lakehouse.bronze, silver.path, "2026-01-30", RUN_DATE)
        assert_rows_equal(
            read_event_versions(silver),
            [*unaffected_rows, ("moved in", "VA", event_time(), RUN_DATE)],
        )


def test_deduplication_keeps_latest_version_with_earliest_load_date(spark, silver):
    existing_rows = [
        make_silver_row("e1", event_time(days=-60), estado="OB"),
        make_silver_row("e1"),
        make_silver_row("e1", data_processamento=date(2026, 2, 5)),
        *[make_silver_row(None)] * 2,
    ]
    silver.append(make_silver_df(spark, existing_rows))

    assert deduplicate_silver(spark, silver.path) == DedupReport(
        rows_before=5, rows_after=2
    )
    assert deduplicate_silver(spark, silver.path) == DedupReport(
        rows_before=2, rows_after=2
    )
    assert_rows_equal(
        read_event_versions(silver),
        [
            (event_id, "VA", event_time(), PREVIOUS_LOAD_DATE)
            for event_id in ("e1", None)
        ],
    )


def test_compaction_merges_files_and_preserves_rows(spark, silver):
    silver.append(make_silver_df(spark, [make_silver_row("alone", estado="LT")]))
    unaffected_files = silver.files()
    for _ in range(3):
        silver.append(
            make_silver_df(
                spark, [make_silver_row("e1"), make_silver_row("e2", None, estado=None)]
            )
        )
    original_rows = to_sorted_rows(silver.read())

    assert compact_silver(spark, silver.path, min_files=4) == 0
    assert compact_silver(spark, silver.path) == 2
    assert compact_silver(spark, silver.path) == 0

    assert_rows_equal(silver.read(), original_rows)
    assert unaffected_files < silver.files()
    layout_df = file_layout(silver).select("estado", "row_count", "file_count")
    assert_rows_equal(layout_df, [("LT", 1, 1), ("VA", 3, 1), (None, 3, 1)])


def test_merge_updates_processing_timestamp_only_for_changed_gold_rows(
    spark, lakehouse, silver, gold, merge
):
    rebuild_gold(spark, silver.path, gold.path, event_time())
    merge_corrections(spark, lakehouse.bronze, silver.path, RUN_DATE, gold=gold.path)
    assert_tables_equal(
        gold.read().drop("data_processamento_gold"), daily_kpis(silver.read())
    )
    state_timestamps = to_sorted_rows(
        gold.read().select("estado", "data_processamento_gold")
    )
    assert [
        state
        for state, processed_at in state_timestamps
        if processed_at == event_time()
    ] == ["LT"]

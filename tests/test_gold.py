"""Tests for full rebuilds, incremental refreshes and backfills of the Gold table."""

from datetime import date

import pytest

from hydrolake.functions.clock import DAY
from hydrolake.operators import joins
from hydrolake.plans import gold as gold_jobs
from hydrolake.plans.gold import (
    GoldReport,
    backfill_gold_date,
    daily_kpis,
    rebuild_gold,
    refresh_gold,
)
from hydrolake.sources.storage import MissingInputError
from tests.builders import (
    RUN_DATE,
    RUN_TIME,
    event_time,
    make_silver_df,
    make_silver_row,
)
from tests.compare import assert_rows_equal, assert_tables_equal

NOW = RUN_TIME.replace(tzinfo=None)


def test_daily_kpis_for_single_unit(spark):
    rows = [
        make_silver_row(
            "e1", event_time(hours=-12), vazao_lps=10.0, pressao_psi=30.005
        ),
        make_silver_row("e1", vazao_lps=10.01, pressao_psi=None, status_sistema=None),
        make_silver_row(
            None, vazao_lps=None, pressao_psi=20.0, status_sistema="normal"
        ),
    ]
    group_key = ("VA", "São Brás", "ETA-Norte", date(2026, 1, 30))
    expected_kpis = (2, 10.01, 10.01, 25.0, 30.01, 7.0, 1.0, 0.5, 1)
    assert_rows_equal(
        daily_kpis(make_silver_df(spark, rows)),
        [group_key + expected_kpis],
        tolerance=0,
    )


def test_rebuild_drops_states_no_longer_in_silver(spark, silver, gold):
    silver.append(
        make_silver_df(
            spark, [make_silver_row(estado="OB"), make_silver_row(), make_silver_row()]
        )
    )
    assert rebuild_gold(spark, silver.path, gold.path, RUN_TIME - DAY) == GoldReport(
        3, 2
    )

    silver.overwrite(make_silver_df(spark, [make_silver_row()]))
    assert rebuild_gold(spark, silver.path, gold.path, RUN_TIME) == GoldReport(1, 1)
    assert_rows_equal(
        gold.read().select("estado", "data_processamento_gold"), [("VA", NOW)]
    )


def test_missing_silver_path_leaves_gold_unchanged(spark, silver, gold):
    silver.append(make_silver_df(spark, [make_silver_row()]))
    rebuild_gold(spark, silver.path, gold.path, RUN_TIME)
    files_before = gold.files()
    with pytest.raises(MissingInputError, match="mistyped"):
        rebuild_gold(spark, f"{silver.path}-mistyped", gold.path, RUN_TIME)
    assert gold.files() == files_before


@pytest.mark.parametrize("late_months", [1, 40])
def test_refresh_recomputes_only_affected_unit_days(spark, silver, gold, late_months):
    unaffected_rows = [
        make_silver_row(time=event_time(days=-1)),
        make_silver_row(estado="OB"),
    ]
    silver.append(
        make_silver_df(
            spark, [*unaffected_rows, make_silver_row(), make_silver_row(time=None)]
        )
    )
    rebuild_gold(spark, silver.path, gold.path, RUN_TIME - DAY)
    timestamps = [
        None,
        *(event_time(days=-31 * months) for months in range(late_months + 1)),
    ]
    late_rows = [
        make_silver_row(time=ts, vazao_lps=7.0, data_processamento=RUN_DATE)
        for ts in timestamps
    ]
    silver.append(make_silver_df(spark, late_rows))

    for _ in range(2):
        refresh_gold(silver.read(), gold, RUN_DATE, RUN_TIME)
        assert_tables_equal(
            gold.read().drop("data_processamento_gold"), daily_kpis(silver.read())
        )
        counts_by_processing_time = (
            gold.read().groupBy("data_processamento_gold").count()
        )
        assert_rows_equal(
            counts_by_processing_time,
            [(NOW - DAY, len(unaffected_rows)), (NOW, len(late_rows))],
        )


def test_backfill_removes_unit_days_with_no_source_rows(spark, silver, gold):
    other_day_rows = [
        make_silver_row(time=event_time(days=1)),
        make_silver_row(time=None),
    ]
    silver.append(
        make_silver_df(
            spark, [*other_day_rows, make_silver_row(estado="OB"), make_silver_row()]
        )
    )
    rebuild_gold(spark, silver.path, gold.path, RUN_TIME - DAY)
    silver.overwrite(make_silver_df(spark, [make_silver_row()] * 3))

    backfill_gold_date(spark, silver.path, gold.path, "2026-01-30", RUN_TIME)

    assert_rows_equal(
        gold.read().select(
            "estado", "data_leitura", "total_leituras", "data_processamento_gold"
        ),
        [
            ("VA", date(2026, 1, 30), 3, NOW),
            ("VA", date(2026, 1, 31), 1, NOW - DAY),
            ("VA", None, 1, NOW - DAY),
        ],
    )


@pytest.mark.parametrize(
    "broadcast_bytes, aggregated", [(joins.MAX_BROADCAST_BYTES, 4), (0, 12)]
)
def test_refresh_filters_rows_before_aggregating(
    spark, gold, monkeypatch, broadcast_bytes, aggregated
):
    units_and_days = [
        (unit, event_time(days=-days)) for unit in "abcde" for days in range(20)
    ]
    rows = [
        make_silver_row(time=ts, unidade_operacional=unit)
        for unit, ts in units_and_days
    ]
    rows += [row | {"data_processamento": RUN_DATE} for row in (rows[0], rows[19])]
    input_counts = []

    def daily_kpis_spy(events_df):
        input_counts.append(events_df.count())
        return daily_kpis(events_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(gold_jobs, "daily_kpis", daily_kpis_spy)
    refresh_gold(make_silver_df(spark, rows), gold, RUN_DATE, RUN_TIME)
    assert input_counts == [aggregated]
    assert_rows_equal(gold.read().select("total_leituras"), [(2,), (2,)])

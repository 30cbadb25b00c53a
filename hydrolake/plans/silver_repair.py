"""Jobs that modify existing Silver rows: upserts, single-date backfills and deduplication.

Each job writes through `ParquetTable.rewrite`, so an interrupted run loses no data and can safely
be rerun.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions.clock import on_utc_date, utc_date
from hydrolake.operators.events import (
    VERSION_ORDER,
    deduplicate_and_join_stored,
    deduplicate_events,
    select_storable_events,
    with_date_parts,
    with_event_columns,
    with_load_columns,
)
from hydrolake.operators.joins import Lookup, fits_exact_key_filter, prefilter_by_keys
from hydrolake.plans.gold import refresh_unit_days, unit_day_keys, with_reading_date
from hydrolake.plans.silver_load import Intake, take_in
from hydrolake.schema import EVENT_TIME_COL, UNIT_DAY_KEY
from hydrolake.session import temporary_settings
from hydrolake.sources.bronze import get_quarantine_path, read_lines
from hydrolake.sources.frames import RowCounter
from hydrolake.sources.storage import cached, materialized
from hydrolake.sources.tables import (
    PARQUET_SETTINGS,
    ParquetTable,
    gold_table,
    quarantine_table,
    silver_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of the events inserted and corrected by a merge."""

    inserted_events: int
    corrected_events: int


@dataclass(frozen=True)
class DedupReport:
    """Silver row counts before and after deduplication."""

    rows_before: int
    rows_after: int


@dataclass(frozen=True)
class MergePlan:
    """Silver changes computed from an incoming batch but not yet applied.

    `entering` holds both the inserts and the corrections. `vacated` holds the partition and
    unit-day keys of the existing rows that the corrections replace.
    """

    silver: ParquetTable
    stored: DataFrame
    entering: DataFrame
    inserts: DataFrame
    corrections: DataFrame
    corrected_ids: Lookup
    vacated: DataFrame
    report: MergeReport

    def update_gold(self, gold: ParquetTable, run_time: datetime) -> None:
        """Recompute the unit-days that gain or lose rows, using the post-merge state of Silver.

        Call this before `apply`. Afterwards Silver no longer contains a corrected event's previous
        unit-day, so a rerun could not repair that Gold row.
        """
        merged_df = self.corrected_ids.join(self.stored, "anti").unionByName(
            self.entering
        )
        affected_keys_df = (
            unit_day_keys(self.entering)
            .union(self.vacated.select(*UNIT_DAY_KEY))
            .distinct()
        )
        refresh_unit_days(merged_df, gold, affected_keys_df, run_time)

    def apply(self) -> None:
        """Rewrite the old and new partitions of corrected events, then append the inserts."""
        silver = self.silver
        if self.report.corrected_events:
            changed_df = self.vacated.unionByName(
                self.corrections, allowMissingColumns=True
            )
            partitions = silver.partitions_of(changed_df)
            affected_df = self.stored.filter(silver.in_partitions(partitions))
            unchanged_df = self.corrected_ids.join(affected_df, "anti")
            if self.corrected_ids.is_small:
                silver.rewrite(partitions, self.corrections, unchanged_df)
            else:
                # The join shuffled the unchanged rows, so they must be repartitioned like new rows.
                silver.rewrite(partitions, self.corrections.unionByName(unchanged_df))
        silver.append(self.inserts)


@contextmanager
def planned_merge(
    silver: ParquetTable, intake: Intake, run_date: date, precedence: Sequence[str]
) -> Iterator[MergePlan]:
    """Yield a merge plan by comparing the latest version of each incoming event with Silver.

    An event is an insert if its id is new. It is a correction if it ranks above every existing row
    with that id on the `precedence` columns, with nulls lowest. Otherwise it is dropped.
    """
    existing_df = silver.read()
    version = F.struct(*precedence)
    candidates_df = prefilter_by_keys(
        existing_df, intake.events, "event_id", intake.raw_events
    )
    key_columns = ["event_id", *UNIT_DAY_KEY, "ano", "mes"]
    versions_df = with_reading_date(candidates_df).select(
        *key_columns, version.alias("version")
    )
    is_small_batch = fits_exact_key_filter(intake.raw_events)
    with ExitStack() as stack:
        if is_small_batch and silver.exists():
            # For a small batch, a single scan of Silver provides everything the merge plan needs.
            latest_versions_df = versions_df.groupBy(*key_columns).agg(
                F.max("version").alias("version")
            )
            versions_df = stack.enter_context(materialized(latest_versions_df))
        joined_df = deduplicate_and_join_stored(
            intake.events, versions_df, standing=F.max("version")
        )
        accepted_df = (
            with_load_columns(joined_df, run_date)
            .withColumn("is_new", F.isnull("standing"))
            .filter(F.col("is_new") | (version > F.col("standing")))
        )
        with temporary_settings(accepted_df.sparkSession, PARQUET_SETTINGS):
            changes_df = stack.enter_context(materialized(accepted_df.drop("standing")))
        counts = changes_df.selectExpr(
            "count_if(is_new)", "count_if(NOT is_new)"
        ).first()
        upserts_df = changes_df.drop("is_new")
        report = MergeReport(*counts)
        inserts_df = changes_df.filter("is_new").drop("is_new")
        # Cache the corrections: they are read repeatedly, and each read would also scan the inserts.
        corrections_df = stack.enter_context(
            cached(changes_df.filter("NOT is_new").drop("is_new"))
        )
        corrected_ids = Lookup.of(corrections_df.select("event_id"), "event_id")
        if is_small_batch:
            old_keys_df = corrected_ids.join(versions_df, "semi")
        else:
            old_keys_df = _find_affected_partitions(
                corrected_ids, report.corrected_events, existing_df
            )
            old_keys_df = stack.enter_context(materialized(old_keys_df))
        yield MergePlan(
            silver,
            existing_df,
            upserts_df,
            inserts_df,
            corrections_df,
            corrected_ids,
            old_keys_df,
            report,
        )


def _find_affected_partitions(
    event_ids: Lookup, id_count: int, existing_df: DataFrame
) -> DataFrame:
    """Return the distinct partition and unit-day keys of existing rows with the given event ids."""
    key_columns = [*UNIT_DAY_KEY, "ano", "mes"]
    keys_df = with_reading_date(existing_df).select("event_id", *key_columns)
    if not id_count:
        return keys_df.select(*key_columns).limit(0)
    if not event_ids.is_small:
        keys_df = prefilter_by_keys(keys_df, event_ids.table, "event_id", id_count)
    return event_ids.join(keys_df, "semi").select(*key_columns).distinct()


def merge_corrections(
    spark: SparkSession,
    bronze: str,
    silver: str,
    run_date: date,
    quarantine: str | None = None,
    landed_after: datetime | None = None,
    gold: str | None = None,
    break_ties: bool = False,
) -> MergeReport:
    """Upsert Bronze events into Silver, replacing events that were resent with a later timestamp.

    If `gold` is the path of an up-to-date Gold table, that table is kept in sync. With
    `break_ties`, equal timestamps are resolved by the same ordering used within a single load.
    """
    precedence = VERSION_ORDER if break_ties else [EVENT_TIME_COL]
    rejects_table = quarantine_table(spark, quarantine or get_quarantine_path(bronze))
    with (
        take_in(read_lines(spark, bronze, landed_after), rejects_table) as intake,
        planned_merge(
            silver_table(spark, silver), intake, run_date, precedence
        ) as plan,
    ):
        if gold:
            plan.update_gold(gold_table(spark, gold).required(), datetime.now(UTC))
        plan.apply()
    log.info("merged into %s: %s", silver, plan.report)
    return plan.report


def backfill_date(
    spark: SparkSession, bronze: str, silver: str, execution_date: str, run_date: date
) -> None:
    """Replace the Silver rows for one UTC event date (`YYYY-MM-DD`) with its Bronze events.

    Events are deduplicated across all of Bronze first, so an event that was corrected to another
    date is not reintroduced. Only partitions that contain or receive the date's rows are rewritten.
    """
    target_date = date.fromisoformat(execution_date)
    date_filter = on_utc_date(EVENT_TIME_COL, target_date)
    events_df = select_storable_events(
        with_event_columns(read_lines(spark, bronze), "raw_line")
    )
    # Earlier versions cannot supersede one on the target date, so drop them before the shuffle.
    latest_df = deduplicate_events(
        events_df.filter(utc_date(EVENT_TIME_COL) >= target_date)
    ).filter(date_filter)
    silver_table(spark, silver).replace_where(
        date_filter, with_load_columns(latest_df, run_date)
    )
    log.info("rebuilt %s in %s", target_date, silver)


def deduplicate_silver(spark: SparkSession, silver: str) -> DedupReport:
    """Deduplicate Silver by event id, keeping the earliest loaded copy of the latest version."""
    table = silver_table(spark, silver).required()
    existing_df = table.read()
    input_counter = RowCounter()
    output_counter = RowCounter()
    deduplicated_df = deduplicate_events(
        input_counter.watch(existing_df), then_by=[F.asc("data_processamento")]
    )
    table.rewrite(
        table.partitions_of(existing_df),
        output_counter.watch(with_date_parts(deduplicated_df)),
    )
    report = DedupReport(rows_before=input_counter.rows, rows_after=output_counter.rows)
    log.info("deduplicated %s: %s", silver, report)
    return report

"""The daily pipeline: load Bronze into Silver, rebuild Gold, train the model and publish views."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.plans.gold import rebuild_gold
from hydrolake.plans.silver_load import load_silver
from hydrolake.plans.views import KPI_VIEW, publish_views, risk_view_sql
from hydrolake.risk.training import retrain_model
from hydrolake.schema import UNIT_COL
from hydrolake.sources.catalog import GOLD_TABLE, SILVER_TABLE
from hydrolake.sources.tables import gold_table, silver_table
from hydrolake.sources.zones import Lakehouse

log = logging.getLogger(__name__)

Stage = Callable[[], object]


def run_daily(
    spark: SparkSession,
    lakehouse: Lakehouse,
    run_date: date,
    landed_after: datetime | None = None,
    retries: int = 1,
    retry_seconds: float = 0,
) -> dict[str, object]:
    """Run all daily stages and return their results, keyed by stage name."""
    stages = daily_stages(spark, lakehouse, run_date, landed_after)
    return run_stages(stages, retries, retry_seconds)


def daily_stages(
    spark: SparkSession,
    lakehouse: Lakehouse,
    run_date: date,
    landed_after: datetime | None = None,
) -> dict[str, Stage]:
    """Return the stages in execution order. They are idempotent and share only persisted tables."""
    silver = silver_table(spark, lakehouse.silver)
    gold = gold_table(spark, lakehouse.gold)
    return {
        "load_silver": lambda: load_silver(
            spark, lakehouse.bronze, silver.path, run_date, landed_after=landed_after
        ),
        "register_silver": silver.register,
        "rebuild_gold": lambda: rebuild_gold(
            spark, silver.path, gold.path, datetime.now(UTC)
        ),
        "register_gold": gold.register,
        "train_model": lambda: retrain_model(
            spark.table(SILVER_TABLE), lakehouse.model
        ),
        "publish_views": lambda: publish_views(spark, lakehouse.model),
    }


def run_stages(
    stages: Mapping[str, Stage], retries: int = 1, retry_seconds: float = 0
) -> dict[str, object]:
    """Run stages in order. If a stage exhausts its retries, its exception aborts the run."""
    return {
        name: _run_with_retries(name, stage, retries, retry_seconds)
        for name, stage in stages.items()
    }


def post_run_check(spark: SparkSession) -> DataFrame:
    """Return the KPIs that an operator checks to confirm that a run updated the dashboards."""
    columns = ("cidade", UNIT_COL, "total_leituras", "avg_vazao_lps", "pct_anomalias")
    return spark.table(KPI_VIEW).select(*columns)


def layer_totals(spark: SparkSession, appended_df: DataFrame) -> DataFrame:
    """Count rows per state in each registered layer, to detect lost or duplicated rows.

    `appended_df` holds the Silver rows that the run added. The risk view does not expose the
    state, so its query is run here with that column added.
    """

    def count_by_state(df: DataFrame, **counts: Column) -> DataFrame:
        return df.groupBy("estado").agg(
            *(count.alias(name) for name, count in counts.items())
        )

    gold_df = spark.table(GOLD_TABLE)
    scored_df = spark.sql(risk_view_sql("estado"))
    layer_counts = [
        count_by_state(spark.table(SILVER_TABLE), silver_rows=F.count("*")),
        count_by_state(appended_df, appended_rows=F.count("*")),
        count_by_state(
            gold_df, gold_rows=F.count("*"), total_leituras=F.sum("total_leituras")
        ),
        count_by_state(scored_df, scored_rows=F.count("classificacao_risco")),
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), layer_counts
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in union_df.columns[1:])
    return union_df.groupBy("estado").agg(*totals)


def _run_with_retries(
    name: str, stage: Stage, retries: int, retry_seconds: float
) -> object:
    for _ in range(retries):
        try:
            return stage()
        except Exception as error:
            log.warning("stage %s failed and will be tried again: %s", name, error)
            time.sleep(retry_seconds)
    return stage()

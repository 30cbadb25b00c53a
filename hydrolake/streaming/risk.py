"""Leak-risk scoring for streaming events, using the deployed model or an online-learning model."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.operators.events import decode_events
from hydrolake.risk.adaptive import (
    MODEL_HISTORY_SCHEMA,
    AdaptationSettings,
    AdaptiveModel,
)
from hydrolake.risk.model import RiskModel
from hydrolake.risk.scoring import (
    RISK_CONTEXT_COLUMNS,
    RISK_RESULTS_SQL,
    nearest_centroid_from_array_sql,
    score_risk,
)
from hydrolake.schema import (
    DATE,
    EVENT_TIME_COL,
    LONG,
    METER_COL,
    READING_COLUMNS,
    RISK_MODEL_SCHEMA,
    STRING,
    build_schema,
)
from hydrolake.sources.frames import create_small_df
from hydrolake.sources.storage import cached
from hydrolake.sources.tables import ParquetTable
from hydrolake.streaming.deliveries import (
    BATCH_PARTITION_COLUMNS,
    MESSAGE_KEY,
    append_deduplicated_messages,
    for_each_first_delivery,
)
from hydrolake.streaming.runner import RunningJob, StreamSettings

_EVENT_KEY = (*MESSAGE_KEY, METER_COL, EVENT_TIME_COL)
_SCORING_INPUT_COLUMNS = tuple(
    dict.fromkeys([METER_COL, EVENT_TIME_COL, *RISK_CONTEXT_COLUMNS, *READING_COLUMNS])
)


def score_topic(
    topic: DataFrame, model: RiskModel, path: str, settings: StreamSettings
) -> RunningJob:
    """Score each event message and append it with its profile, anomaly score and risk class."""
    scores = score_risk(
        decode_events(topic, "payload", _SCORING_INPUT_COLUMNS), model, keep=_EVENT_KEY
    )
    return append_deduplicated_messages(scores, path, settings)


def score_and_adapt(
    topic: DataFrame,
    deployed_model: RiskModel,
    path: str,
    history_path: str,
    settings: StreamSettings,
    adaptation: AdaptationSettings = AdaptationSettings(),
) -> RunningJob:
    """Score events with the current model, then update the model with them.

    Every version is stored at `history_path`, and each score records its `model_version`. A
    micro-batch that spans several publish dates updates the model one day at a time, so a backlog
    produces the same model as daily batches. A replayed batch starts from the preceding version.
    """
    spark = topic.sparkSession
    events = decode_events(topic, "payload", _SCORING_INPUT_COLUMNS).drop("payload")
    score_schema = score_risk(events, deployed_model, keep=_EVENT_KEY).schema
    metadata_schema = build_schema(model_version=LONG, publish_date=DATE, batch=STRING)
    scores_table = ParquetTable(
        spark,
        path,
        StructType([*score_schema, *metadata_schema]),
        BATCH_PARTITION_COLUMNS,
    )
    history_table = model_history_table(spark, history_path)

    def score_and_update_model(batch_df: DataFrame, batch_key: str) -> None:
        stored_model = AdaptiveModel.latest_in(
            history_table.read().filter(F.col("batch") != batch_key)
        )
        current_model = stored_model or AdaptiveModel.starting_from(
            deployed_model, adaptation
        )
        with cached(batch_df):
            end_of_day_models = current_model.follow(
                batch_df, "publish_date", adaptation
            )
            models = [current_model, *end_of_day_models.values()]
            # Score each day with the preceding version, so no event is scored by a model trained on it.
            scores_table.overwrite_partitions(
                _score_by_day(batch_df, dict(zip(end_of_day_models, models)))
            )
        rows = (
            row
            for model in models
            if model is not stored_model
            for row in model.as_rows()
        )
        new_versions_df = create_small_df(spark, rows, MODEL_HISTORY_SCHEMA)
        history_table.overwrite_partitions(
            new_versions_df.withColumn("batch", F.lit(batch_key))
        )

    return RunningJob(
        for_each_first_delivery(events, score_and_update_model, settings), scores_table
    )


def model_history_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the adaptive model's history table, with one row per version and centroid."""
    return ParquetTable(
        spark,
        path,
        StructType([*MODEL_HISTORY_SCHEMA, *build_schema(batch=STRING)]),
        ("batch",),
    )


def _score_by_day(
    events: DataFrame, model_by_day: Mapping[date, AdaptiveModel]
) -> DataFrame:
    rows = (
        (day, *row) for day, model in model_by_day.items() for row in model.as_rows()
    )
    schema = StructType([*build_schema(publish_date=DATE), *MODEL_HISTORY_SCHEMA])
    models_df = (
        create_small_df(events.sparkSession, rows, schema)
        .groupBy("publish_date", "model_version")
        .agg(F.collect_list(F.struct(*RISK_MODEL_SCHEMA.names)).alias("centroids"))
    )
    # Safe to broadcast: one small row per day in the batch, regardless of event volume.
    return (
        events.join(F.broadcast(models_df), "publish_date")
        .withColumn("nearest", F.expr(nearest_centroid_from_array_sql("centroids")))
        .selectExpr("*", *RISK_RESULTS_SQL)
    )

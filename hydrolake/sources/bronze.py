"""The Bronze zone: JSON Lines files under `telemetry/`, and rejected lines under `quarantine/`.

Files are read as text and parsed afterwards. Unlike Spark's JSON source, this preserves the exact
text of malformed lines, counts blank lines and never expands one line into multiple rows.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from hydrolake.schema import BRONZE_LINES_SCHEMA
from hydrolake.sources import storage
from hydrolake.sources.frames import create_empty_df
from hydrolake.sources.streams import create_stream_reader

EVENTS_FOLDER = "telemetry"
QUARANTINE_FOLDER = "quarantine"

FILE_KEY = ["file_path", "landed_at"]
_FILE_KEY_SQL = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
    "_metadata.file_modification_time AS landed_at",
)


def get_events_path(bronze: str) -> str:
    """Return the path to a Bronze zone's event files."""
    return storage.join_path(bronze, EVENTS_FOLDER)


def get_quarantine_path(bronze: str) -> str:
    """Return the default path for a Bronze zone's rejected lines."""
    return storage.join_path(bronze, QUARANTINE_FOLDER)


def read_lines(
    spark: SparkSession, bronze: str, landed_after: datetime | None = None
) -> DataFrame:
    """Recursively read lines from event files, optionally only those newer than `landed_after`."""
    events_path = storage.required(spark, get_events_path(bronze))
    return _with_file_metadata(
        _create_reader(spark, landed_after).text(events_path, recursiveFileLookup=True)
    )


def list_files(spark: SparkSession, bronze: str) -> DataFrame:
    """Recursively list the `FILE_KEY` of every event file without opening any files."""
    events_path = storage.required(spark, get_events_path(bronze))
    files = spark.read.load(events_path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(*_FILE_KEY_SQL)


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from the given file paths, as returned by `list_files`."""
    if not paths:
        return create_empty_df(spark, BRONZE_LINES_SCHEMA)
    return _with_file_metadata(
        spark.read.text([storage.escape_glob(path) for path in paths])
    )


def read_top_level_lines(
    spark: SparkSession, bronze: str, landed_after: datetime | None = None
) -> DataFrame:
    """Read lines from top-level `.json` files in the events folder, without a recursive listing."""
    events_path = storage.required(spark, get_events_path(bronze))
    try:
        text_df = _create_reader(spark, landed_after).text(
            storage.join_path(events_path, "*.json")
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return create_empty_df(spark, BRONZE_LINES_SCHEMA)
        raise
    # The glob also matches directories ending in `.json`, so filter out their contents.
    return _with_file_metadata(text_df).filter(
        F.col("file_path").rlike(rf"/{EVENTS_FOLDER}/[^/]*\z")
    )


def stream_lines(spark: SparkSession, bronze: str) -> DataFrame:
    """Stream lines from event files as they land, including files in subdirectories."""
    reader = create_stream_reader(spark).option("recursiveFileLookup", True)
    # By default, Spark ignores files modified more than a week before the newest file.
    return _with_file_metadata(
        reader.option("maxFileAge", "36500d").text(get_events_path(bronze))
    )


def _create_reader(
    spark: SparkSession, landed_after: datetime | None
) -> DataFrameReader:
    if landed_after is None:
        return spark.read
    cutoff_utc = landed_after.astimezone(UTC) if landed_after.tzinfo else landed_after
    return spark.read.options(
        modifiedAfter=f"{cutoff_utc:%Y-%m-%dT%H:%M:%S.%f}", timeZone="UTC"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Map text rows to the Bronze schema. Files are split across tasks, so `line_id` is null."""
    return text_df.selectExpr(
        "bigint(NULL) AS line_id", *_FILE_KEY_SQL, "value AS raw_line"
    )

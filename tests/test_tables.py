"""Tests for table storage, catalog registration and scratch space."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hydrolake.plans.compaction import file_layout
from hydrolake.plans.silver_access import extract_state_month
from hydrolake.risk.model import RiskModel
from hydrolake.session import temporary_settings
from hydrolake.sources.storage import materialized, get_checkpoint_dir
from hydrolake.sources.versions import save_version
from tests import odd_data
from tests.builders import event_time, make_silver_df, make_silver_row
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.faults import stopping_at


def test_partition_values_round_trip(spark, silver):
    states = ["VA", "va", "01", " VA", "a/b=c %'{x}", "São", None]
    df = make_silver_df(spark, [make_silver_row(estado=state) for state in states])
    silver.append(df)
    assert_tables_equal(silver.read(), df)

    replace(silver, name="round_trip").register()
    assert_tables_equal(spark.table("round_trip").select(*df.columns), df)


def test_extract_prunes_other_partitions(spark, silver):
    other_partition_rows = [
        make_silver_row("state", estado="va"),
        make_silver_row("month", event_time(days=5)),
    ]
    silver.append(
        make_silver_df(spark, [make_silver_row("wanted"), *other_partition_rows])
    )
    for path in Path(silver.path).rglob("*.parquet"):
        if "estado=VA/ano=2026/mes=01" not in str(path):
            path.write_text("made unreadable for the test")

    extract_df = extract_state_month(spark, silver.path, "VA", 2026, 1)
    assert_rows_equal(extract_df.select("event_id", "mes"), [("wanted", "01")])


def test_incremental_read_skips_previous_files(spark, silver):
    assert silver.writes() == set()
    states = ["VA", "OB", "x" * 300, None]
    silver.append(
        make_silver_df(
            spark, [make_silver_row("old", estado=state) for state in states]
        )
    )
    assert len(silver.writes()) == 1
    imported_file = Path(silver.path, "estado=VA/ano=2026/mes=01/imported.parquet")
    for path in [*Path(silver.path).rglob("*.parquet"), imported_file]:
        path.write_text("made unreadable for the test")
    previous_writes = silver.writes()

    appended_df = make_silver_df(
        spark, [make_silver_row("new", estado=state) for state in states]
    )
    silver.append(appended_df)
    assert_tables_equal(silver.read_added(previous_writes), appended_df)
    assert silver.read_added(silver.writes()).isEmpty()


def test_partition_deleted_by_interrupted_swap_is_readable_and_restored(spark, silver):
    silver.append(
        make_silver_df(
            spark, [make_silver_row("e1"), make_silver_row("e2", estado="OB")]
        )
    )
    updated_df = (
        silver.read()
        .filter("estado = 'VA'")
        .withColumn("event_id", F.upper("event_id"))
    )
    with stopping_at("_write", silver.path):
        silver.rewrite(silver.partitions_of(updated_df), updated_df)
    # A swap deletes the old partition before it moves the new one in.
    shutil.rmtree(Path(silver.path, "estado=VA"))

    assert_rows_equal(silver.read().select("event_id"), [("E1",), ("e2",)])
    replace(silver, name="restored").register()
    assert_rows_equal(spark.table("restored").select("event_id"), [("E1",), ("e2",)])


def test_reregistering_discovers_new_partitions_and_preserves_files(spark, silver):
    silver.append(make_silver_df(spark, [make_silver_row("e1")]))
    replace(silver, name="growing").register()
    assert spark.table("growing").count() == 1

    silver.append(
        make_silver_df(
            spark, [make_silver_row("e2"), make_silver_row("e3", event_time(days=40))]
        )
    )
    files = silver.files()
    replace(silver, name="growing").register()

    assert_rows_equal(spark.table("growing").select("mes"), [("01",), ("01",), ("03",)])
    assert silver.files() == files


def test_register_does_not_replace_managed_table(spark, silver):
    silver.append(make_silver_df(spark, [make_silver_row()]))
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="managed table"):
        replace(silver, name="managed").register()
    assert spark.table("managed").count() == 3


def test_materialized_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "of another job").mkdir()
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with materialized(spark.range(3)) as df:
                assert all(str(tmp_path) in path for path in df.inputFiles())
                assert df.count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_partition_value_too_long_for_directory_name_is_not_truncated(spark, silver):
    states = ["x" * 300, "x" * 299 + "y", "/" * 64, "~short", "VA", None]
    df = make_silver_df(spark, [make_silver_row(estado=state) for state in states])
    silver.append(df)
    assert_tables_equal(silver.read(), df)
    assert_rows_equal(file_layout(silver).select("estado"), zip(states))

    silver.replace_where(F.col("estado") == states[0], df.limit(0))
    assert_rows_equal(silver.read().select("estado"), zip(states[1:]))


def test_rows_are_sorted_by_event_time_within_files(spark, silver):
    hours = [(7 * i) % 30 for i in range(30)]
    rows = [
        make_silver_row(time=event_time(hours=-h), estado=f"S{state}")
        for h in hours
        for state in range(20)
    ]
    silver.append(make_silver_df(spark, rows))
    for path in Path(silver.path).rglob("*.parquet"):
        timestamps = pq.ParquetFile(path).read()["timestamp_evento"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_failed_write_preserves_existing_table_and_model(spark, silver, lakehouse):
    failing_col = F.raise_error("stopped on purpose").cast("double")
    df = make_silver_df(spark, [make_silver_row()])
    model = RiskModel.from_rows(odd_data.RISK_MODEL)
    silver.append(df)
    model.save(spark, lakehouse.model)

    with pytest.raises(Exception, match="on purpose"):
        silver.overwrite(silver.read().withColumn("ph_agua", failing_col))
    with pytest.raises(Exception, match="on purpose"):
        centroids_df = model.to_table(spark).repartition(1)
        save_version(
            centroids_df.withColumn("std_ph_agua", failing_col), lakehouse.model
        )

    assert_tables_equal(silver.read(), df)
    assert RiskModel.load(spark, lakehouse.model) == model


def test_registered_table_reflects_appends_and_rewrites(spark, silver):
    silver.append(make_silver_df(spark, [make_silver_row("e1")]))
    silver.register()
    assert_rows_equal(spark.table(silver.name).select("event_id"), [("e1",)])

    silver.append(
        make_silver_df(
            spark, [make_silver_row("e2"), make_silver_row("e3", event_time(days=40))]
        )
    )
    assert spark.table(silver.name).count() == 3
    silver.replace_where(
        F.col("mes") == "01",
        make_silver_df(spark, [make_silver_row("e4", estado="OB")]),
    )
    assert_rows_equal(spark.table(silver.name).select("event_id"), [("e3",), ("e4",)])


def test_event_ids_and_timestamps_are_not_dictionary_encoded(spark, silver):
    silver.append(make_silver_df(spark, [make_silver_row()] * 100))
    [path] = Path(silver.path).rglob("*.parquet")
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    dict_encoded_columns = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert dict_encoded_columns & {"event_id", "timestamp_evento", "cidade"} == {
        "cidade"
    }

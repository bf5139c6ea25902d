import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from apptally import scratch
from apptally.plans import load, maintain
from apptally.plans.upsert import MergeCounts, upsert
from apptally.schema import METRICS, STAGED_METRICS
from apptally.sources import filesystem, tables
from apptally.sources.metrics_table import metrics_table
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    make_df,
    make_metric,
    table_folder,
)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture(params=["managed", "external"])
def table(request, spark, table_name, tmp_path):
    location = str(tmp_path / "it's a table") if request.param == "external" else None
    return metrics_table(spark, table_name, location, environment="test's")


def test_replace_removes_old_partitions_and_receipts(spark, table):
    table.replace(make_df(spark, [make_metric(1, 1), make_metric(1, 2)], METRICS))
    table.replace_partitions(
        make_df(spark, [make_metric(1, 3)], METRICS), spark.range(1).toDF("file_id")
    )
    rows = [make_metric(2, 2), make_metric(2, 2), make_metric(None, None, title=" \n")]
    table.replace(make_df(spark, rows, METRICS))
    assert_same_rows(table.read(), rows)
    assert set(table.partitions()) == {day(2), None}
    assert len(list_data_files(table)) == 2
    assert table.receipts("file_id").isEmpty()


def test_failed_replace_preserves_existing_data(spark, table, tmp_path):
    table.replace(make_df(spark, [make_metric(1, 1)], METRICS))
    make_df(spark, [make_metric(2, 2)], METRICS).write.parquet(str(tmp_path / "new"))
    failing_df = spark.read.parquet(str(tmp_path / "new")).withColumn(
        "title_name", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [make_metric(1, 1)])


def test_upsert_does_not_rewrite_partitions_for_stale_or_unchanged_rows(
    spark, store, any_size
):
    table = store([make_metric(1, 1, 5), make_metric(1, 2, 6), make_metric(1, 3, 7)])
    files_before = list_data_files(table)
    unchanged_df = make_df(spark, [make_metric(1, 1, 5)], METRICS)
    receipts = spark.range(1).toDF("file_id")
    assert upsert(table, unchanged_df, receipts=receipts) == MergeCounts(0, 1, 1)
    assert (list_data_files(table), table.receipts("file_id").count()) == (
        files_before,
        1,
    )
    updates_df = make_df(
        spark,
        [make_metric(1, 1, 9, hour=1), make_metric(1, 2, 6), make_metric(1, 3, 8)],
        METRICS,
    )
    assert upsert(table, updates_df, only_if_newer=True) == MergeCounts(0, 1, 1)
    assert [
        name
        for name in files_before
        if list_data_files(table)[name] != files_before[name]
    ] == ["2024-01-03"]


@pytest.mark.parametrize("is_filled", [True, False])
def test_schema_and_metadata_are_registered_in_catalog(spark, table, is_filled):
    table = (
        table.replace(make_df(spark, [make_metric(1, 1)], METRICS))
        if is_filled
        else table.open()
    )
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())
    assert (properties["environment"], properties["data_source"]) == (
        "test's",
        "app_pages",
    )
    assert spark.catalog.getTable(table.name).description == table.layout.description
    assert spark.table(table.name).schema == METRICS
    partition_columns = [
        c.name for c in spark.catalog.listColumns(table.name) if c.isPartition
    ]
    assert partition_columns == ["scrape_date"]


def test_files_are_range_sorted_and_skewed_keys_are_split(store, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 1000)
    rows = [make_metric(app, 1) for app in range(4000)] + [make_metric(770, 1)] * 4000
    random.Random(1).shuffle(rows)
    files = table_folder(store(rows)).glob("*/*.parquet")
    ids_per_file = sorted(
        pq.ParquetFile(file).read()["app_id"].to_pylist() for file in files
    )
    assert sum(ids_per_file, []) == sorted(row.app_id for row in rows)
    assert max(map(len, ids_per_file)) < 2000


def test_dropping_partitions_deletes_only_their_files(spark, table):
    rows = [make_metric(1, day_num) for day_num in (1, 2, 3, 10, 11, None)]
    files_before = list_data_files(table.replace(make_df(spark, rows, METRICS)))
    assert maintain.delete_day(table, day(10)) == [day(10)]
    assert maintain.drop_expired_partitions(table, day(10), retention_days=8) == [
        day(1),
        day(2),
    ]
    assert maintain.delete_day(table, day(10)) == maintain.delete_day(table) == []
    assert maintain.drop_expired_partitions(table, day(10), retention_days=8) == []
    assert_same_rows(table.read(), [rows[2], *rows[4:]])
    dropped = ("2024-01-01", "2024-01-02", "2024-01-10")
    assert list_data_files(table) == {
        name: files_before[name] for name in files_before if name not in dropped
    }
    with pytest.raises(ValueError, match="retention"):
        maintain.drop_expired_partitions(table, retention_days=0)


def test_external_table_can_be_reopened_under_new_name(spark, table_name, tmp_path):
    rows = [make_metric(1, 1), make_metric(1, None)]
    metrics_table(spark, table_name, str(tmp_path)).replace(
        make_df(spark, rows, METRICS)
    )
    reopened = metrics_table(spark, f"{table_name}_again", str(tmp_path)).open()
    reopened.replace_partitions(make_df(spark, [make_metric(2, 2)], METRICS))
    assert_same_rows(reopened.read(), [*rows, make_metric(2, 2)])


def test_writers_without_shared_catalog_can_upsert_sequentially(
    spark, table_name, tmp_path
):
    first, second = (
        metrics_table(spark, table_name + suffix, str(tmp_path)).open()
        for suffix in "ab"
    )
    for app, writer in enumerate([first, second, first]):
        upsert(writer, make_df(spark, [make_metric(app, 1)], METRICS))
    assert_same_rows(first.read(), [make_metric(app, 1) for app in range(3)])
    with pytest.raises(ValueError, match="is not at"):
        metrics_table(spark, first.name, str(tmp_path / "elsewhere")).open()


@pytest.mark.parametrize(
    "moment", ["before ready", "while swapping", "before cleaning up"]
)
def test_interrupted_merge_is_applied_exactly_once(spark, table, monkeypatch, moment):
    stored = [make_metric(1, 1, 1), make_metric(2, 1, 2), make_metric(1, 2, 3)]
    batch = [make_metric(1, 1, 9), make_metric(None, 2, 8)]
    staged = make_df(spark, [(7, *row) for row in batch], STAGED_METRICS)
    table.replace(make_df(spark, stored, METRICS))

    def drop_partition_then_crash(*_):
        spark.sql(
            f"ALTER TABLE {table.name} DROP PARTITION (scrape_date = '2024-01-01')"
        )
        raise SimulatedCrash

    failure_points = {
        "before ready": (filesystem, "touch", stop),
        "while swapping": (table, "_publish", drop_partition_then_crash),
        "before cleaning up": (filesystem.ManagedFolder, "remove", stop),
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*failure_points[moment])
        load.merge_batches(staged, table)

    load.merge_batches(staged, table)
    assert_same_rows(table.read(), [*batch, *stored[1:]])
    maintain.delete_day(table, day(1))
    assert load.merge_batches(staged, table) == []
    assert_same_rows(table.read(), [batch[1], stored[2]])


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    assert scratch.shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)

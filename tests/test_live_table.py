"""Tests for named queries on a dataset backed by the partitioned daily table that jobs write to."""

import pytest

from apptally.plans.upsert import upsert
from apptally.queries import dataset, reports, streams
from apptally.schema import METRICS
from apptally.sources.metrics_table import metrics_table
from tests.support import assert_same_rows, make_df, make_metric, write_data_set

ROWS = [
    make_metric(1, 1, 5),
    make_metric(1, 2, 6),
    make_metric(1, 2, 7, hour=8),
    make_metric(None, 2),
    make_metric(2, None),
]


@pytest.fixture
def live(spark, tmp_path, table_name):
    table = metrics_table(
        spark, table_name, str(tmp_path / "live" / "app_metrics.parquet")
    )
    return str(tmp_path / "live"), table.replace(make_df(spark, ROWS, METRICS))


def test_view_reflects_new_and_overwritten_partitions(spark, live):
    data_dir, table = live
    assert reports.latest_view(spark, data_dir).count() == 4
    view_name = f"{dataset.register_daily_view(spark, data_dir)}_latest"
    upsert(table, make_df(spark, [make_metric(1, 3, 8)], METRICS))
    assert spark.table(view_name).count() == 5
    upsert(table, make_df(spark, [make_metric(1, 1, 9)], METRICS))
    followers_df = (
        spark.table(view_name).filter("app_id = 1").select("current_followers")
    )
    assert_same_rows(followers_df, [(9,), (6,), (8,)])


def test_view_is_empty_when_table_has_no_data_files(spark, live):
    data_dir, table = live
    table.replace(make_df(spark, [], METRICS))
    assert reports.latest_view(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "read",
    [
        reports.latest_view,
        streams.stream_follower_trend,
        lambda spark, data_dir: dataset.table(spark, data_dir, "app_metrics"),
    ],
    ids=["as a view", "as a stream", "as a table"],
)
def test_partitioned_table_matches_single_file(spark, live, tmp_path, read):
    data_dir, table = live
    table.replace_partitions(
        make_df(spark, ROWS[:1], METRICS), spark.range(1).toDF("file_id")
    )
    assert_same_rows(
        read(spark, data_dir), read(spark, write_data_set(tmp_path, app_metrics=ROWS))
    )

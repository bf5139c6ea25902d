"""Streaming results must match batch results despite out-of-order input, a crash and a replay."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from apptally.queries import streams as queries
from apptally.queries.dataset import TABLES
from apptally.schema import CATALOG_DOCS, METRICS, PAGES
from apptally.sources.parquet import read_parquet_stream
from apptally.sources.tables import StoredTable
from apptally.streaming import (
    fetch_health,
    follower_changes,
    increments,
    ingest,
    new_apps,
    retry_bursts,
)
from tests import table_model
from tests.support import (
    Page,
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    catalog_body,
    list_data_files,
    day,
    make_df,
    make_metric,
    read_rows,
    run_sql,
    tuples,
)


class LandingZone:
    """Input directory for a streaming job, along with its checkpoint and rejects paths."""

    def __init__(self, spark, folder, schema):
        self.folder = folder / "landing"
        self.schema = schema
        self.progress = str(folder / "progress")
        self.rejects = str(folder / "rejects")
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), schema, files_per_increment=1
        )

    def land(self, rows):
        file = self.folder / f"part-{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), file)
        return file


@pytest.fixture
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def feed(spark, tmp_path, small, monkeypatch):
    """Stream a table as three files, crashing once between a write and its checkpoint commit."""
    original_write = StoredTable.replace_partitions

    def write_then_crash(*args):
        original_write(*args)
        raise OSError("stopped")

    def run(name, job):
        landing = LandingZone(spark, tmp_path, TABLES[name])
        rows = read_rows(small, name)
        random.Random(1).shuffle(rows)
        landing.land(rows[0::3])
        job(landing)
        landing.land(rows[1::3])
        os.utime(landing.land(rows[2::3]), (1e9, 1e9))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "replace_partitions", write_then_crash)
            job(landing)
        return job(landing)

    return run


def open_table(spark, name, layout):
    return StoredTable(spark, name, layout).open()


def test_page_stream_matches_reference_model(spark, feed, store, small, tmp_path):
    stored = read_rows(small, "app_metrics")
    table = store(stored)
    observations = table_model.observations(small)
    load = ingest.ingest_pages
    feed(
        "page_snapshots",
        lambda landing: load(landing.stream, table, landing.progress, landing.rejects),
    )
    expected = table_model.upsert_latest(
        stored, table_model.pages_to_metrics(observations), True
    )
    assert_same_rows(table.read(), expected)
    rejects = spark.read.parquet(str(tmp_path / "rejects")).drop("increment")
    assert_same_rows(
        rejects, [(*obs.page[:4], obs.error) for obs in observations if obs.error]
    )


def test_single_micro_batch_ingest_matches_reference_model(spark, data_set):
    rows = table_model.pages_to_metrics(table_model.observations(data_set))
    expected = table_model.upsert_latest(read_rows(data_set, "app_metrics"), rows, True)
    assert_same_rows(queries.ingest_incremental(spark, data_set), expected)


def test_record_stream_matches_batch_sql(spark, feed, store, small, tmp_path):
    table = store([])
    load = ingest.load_records
    feed(
        "scraped_records",
        lambda landing: load(landing.stream, table, landing.progress, landing.rejects),
    )
    assert_same_rows(table.read(), run_sql(queries.STREAM_RECORD_LOAD_SQL, small))
    rejects = tuples(spark.read.parquet(str(tmp_path / "rejects")))
    assert len({row.record_id for row in rejects if row.reason}) == len(rejects) > 0


def test_follower_changes_stream_matches_batch_sql(spark, feed, table_name, small):
    table = open_table(spark, table_name, follower_changes.FOLLOWER_CHANGES)
    track = follower_changes.track_follower_changes
    result = feed(
        "app_metrics", lambda landing: track(landing.stream, table, landing.progress)
    )
    assert_same_rows(result, run_sql(queries.STREAM_FOLLOWER_TREND_SQL, small))


def test_fetch_health_stream_matches_batch_sql(spark, feed, table_name, small):
    table = open_table(spark, table_name, fetch_health.HOURLY_HEALTH)
    track = fetch_health.track_fetch_health
    result = feed(
        "page_snapshots", lambda landing: track(landing.stream, table, landing.progress)
    )
    assert_same_rows(result, run_sql(queries.STREAM_FETCH_HEALTH_SQL, small))


def test_new_apps_stream_matches_batch_sql(spark, feed, table_name, small):
    table = open_table(spark, table_name, new_apps.APP_REGISTRY)
    result = feed(
        "catalog_docs",
        lambda landing: new_apps.register_apps(landing.stream, table, landing.progress),
    )
    assert_same_rows(result, run_sql(queries.STREAM_NEW_APPS_SQL, small))


def test_app_registry_appends_segments_until_compaction(
    spark, tmp_path, table_name, monkeypatch
):
    monkeypatch.setattr(increments, "SEGMENTS_PER_FOLD", 3)
    table = open_table(spark, table_name, new_apps.APP_REGISTRY)
    landing = LandingZone(spark, tmp_path, CATALOG_DOCS)
    listings = []
    for day_num, apps in (
        (5, [(1, "a"), (2, "b")]),
        (6, [(1, "later")]),
        (4, [(2, "earlier")]),
    ):
        landing.land([(day_num, timestamp_at(day_num), 200, catalog_body(*apps))])
        registry = new_apps.register_apps(landing.stream, table, landing.progress)
        listings.append(list_data_files(table))
    assert [sorted(listing) for listing in listings] == [["1"], ["1", "2"], ["3"]]
    assert listings[0]["1"] == listings[1]["1"]
    assert_same_rows(
        registry,
        [
            (1, timestamp_at(5), "a", timestamp_at(6)),
            (2, timestamp_at(4), "earlier", timestamp_at(5)),
        ],
    )


def test_late_row_loads_history_only_for_its_app(spark, any_size):
    stored = make_df(
        spark,
        [make_metric(app, day_num) for app in (1, 2, 3) for day_num in range(1, 6)],
        METRICS,
    )
    last_days = stored.selectExpr("app_id", "scrape_date AS last_day")
    incoming = make_df(
        spark, [make_metric(1, 3), make_metric(2, 20), make_metric(4, 1)], METRICS
    )
    context = follower_changes.get_stored_context(stored, last_days, incoming)
    expected = [(1, day(3)), (1, day(4)), (1, day(5)), (2, day(5))]
    assert_same_rows(context.select("app_id", "scrape_date"), expected)


@pytest.fixture
def track_bursts(spark, table_name):
    attempts = open_table(spark, f"{table_name}_attempts", retry_bursts.ATTEMPTS)
    bursts = open_table(spark, table_name, retry_bursts.DAILY_BURSTS)
    return lambda landing: retry_bursts.track_retry_bursts(
        landing.stream, attempts, bursts, landing.progress
    )


def test_retry_bursts_stream_matches_batch_sql(feed, track_bursts, small):
    result = feed("page_snapshots", track_bursts)
    assert_same_rows(result, run_sql(queries.STREAM_RETRY_BURSTS_SQL, small))


def test_late_attempt_merges_bursts_across_midnight(spark, tmp_path, track_bursts):
    def make_attempt(minutes, status=503, **offset):
        return Page(
            0, 1, timestamp_at(2, hour=0, minutes=minutes, **offset), status, "text"
        )

    landing = LandingZone(spark, tmp_path, PAGES)
    pages = [
        make_attempt(-20),
        make_attempt(-10),
        make_attempt(10),
        make_attempt(10),
        make_attempt(20, microseconds=1),
    ]
    landing.land(pages)
    assert_same_rows(track_bursts(landing), [(1, pages[0][2], pages[1][2], 2, 0)])
    landing.land([make_attempt(0), make_attempt(10, status=200)])
    assert_same_rows(track_bursts(landing), [(1, pages[0][2], pages[2][2], 4, 1)])


def test_late_rows_rewrite_only_affected_partitions(
    spark, tmp_path, table_name, any_size
):
    table = open_table(spark, table_name, follower_changes.FOLLOWER_CHANGES)
    landing = LandingZone(spark, tmp_path, METRICS)

    def process_batch(rows):
        landing.land(rows)
        result = follower_changes.track_follower_changes(
            landing.stream, table, landing.progress
        )
        return sorted(
            (row[0], row.scrape_date.day, row.followers_change)
            for row in tuples(result)
        )

    process_batch(
        [
            make_metric(1, 1, 10),
            make_metric(1, 20, 30),
            make_metric(1, 22, 70),
            make_metric(2, 21, 5),
        ]
    )
    files_before = list_data_files(table)
    after_retraction = process_batch(
        [make_metric(1, 20, None, hour=12), make_metric(2, 23, 6)]
    )
    assert after_retraction == [(1, 1, None), (1, 22, 60), (2, 21, None), (2, 23, 1)]
    assert {
        name[-2:]
        for name in files_before
        if list_data_files(table)[name] == files_before[name]
    } == {"01", "21"}
    after_late_rows = process_batch(
        [make_metric(1, 20, 99, hour=11), make_metric(1, 5, 11)]
    )
    assert after_late_rows[:3] == [(1, 1, None), (1, 5, 1), (1, 22, 59)]

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from apptally.plans import collect, load, upsert
from apptally.queries import pages as page_queries
from apptally.schema import (
    PAGES,
    RECORD_ERROR_KEY,
    RECORD_KEYS,
    SCRAPED_RECORDS,
    WATCHLIST,
)
from apptally.scratch import shared_folder
from apptally.sources.raw_files import read_record_lines, read_staging_files
from tests import table_model
from tests.support import (
    Page,
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    make_metric,
    page_html,
    read_rows,
    record,
)


def test_records_are_normalized_or_rejected_with_reason(spark, tmp_path, any_size):
    title = ' "\\\n'
    # All payloads after the first two are constructed to be rejected.
    payloads = [
        (
            1,
            record(
                1, "2024-01-01T23:30:00-05:00", title_name="", current_followers=5.0
            ),
        ),
        (
            1,
            record(
                2,
                "2024-01-01T23:30:00.5",
                title_name=title,
                owner_estimation=-3,
                error=None,
            ),
        ),
        (1, record(3, "no time", error="")),
        (1, record(3, timestamp_at(1).isoformat(), error=False)),
        (1, record("4", "no time")),
        (1, record(5, timestamp_at(1).isoformat())[:-1]),
        (1, "[]"),
        (1, None),
        (2, record(6, timestamp_at(1).isoformat())),
        (2, record(7, None)),
    ]
    records_df = make_df(
        spark, [(n, *row) for n, row in enumerate(payloads)], SCRAPED_RECORDS
    )
    normalized_df = load.normalize_records(records_df, str(tmp_path))
    expected_ts = datetime(2024, 1, 1, 23, 30, 0, 500_000, UTC)
    assert_same_rows(
        normalized_df,
        [
            (0, 1, 1, None, None, None, None, None, timestamp_at(2, hour=4.5), day(2)),
            (1, 1, 2, title, None, None, None, -3, expected_ts, day(1)),
        ],
    )
    reasons = (
        ["error_record"] * 2
        + ["missing_id"]
        + ["bad_json"] * 3
        + ["failed_run", "bad_time"]
    )
    rejected_df = spark.read.parquet(str(tmp_path)).select("record_id", "reason")
    assert_same_rows(rejected_df, list(enumerate(reasons, start=2)))


def test_collected_records_overwrite_output_and_can_be_loaded(spark, tmp_path, store):
    pages = [
        Page(
            1,
            1,
            timestamp_at(1, microseconds=7),
            200,
            page_html("ゲーム", owners="N/A"),
        ),
        Page(2, 1, timestamp_at(2), 503, "busy"),
        Page(3, 2, timestamp_at(1), 200, page_html()),
    ]
    paths = str(tmp_path / "records"), str(tmp_path / "errors")
    for app_id in (2, 1):
        watchlist_df = make_df(spark, [(1, app_id)], WATCHLIST)
        counts = collect.collect_records(
            watchlist_df, make_df(spark, pages, PAGES), *paths
        )

    def read_json_lines(path):
        texts = (file.read_text("utf-8") for file in Path(path).glob("*.json"))
        return [json.loads(line) for text in texts for line in text.splitlines()]

    values = [1, "2024-01-01T09:00:00.000007+00:00", "ゲーム", 10, 9, 1, None]
    assert counts == collect.PageCounts(accepted=1, rejected=1)
    assert read_json_lines(paths[0]) == [dict(zip(RECORD_KEYS.values(), values))]
    assert read_json_lines(paths[1]) == [{"AppID": 1, RECORD_ERROR_KEY: "http_status"}]

    table = store([])
    load.load_records(
        read_record_lines(spark, paths[0]), table, str(tmp_path / "rejects")
    )
    assert_same_rows(
        table.read(), [(1, "ゲーム", 10, 9, 1, None, pages[0].fetched_at, day(1))]
    )


def test_staged_csv_is_removed_only_after_success(spark, tmp_path, store, monkeypatch):
    def list_staging_dirs():
        return set(Path(shared_folder(spark)).glob("apptally_staging_*"))

    def raise_disk_full(*_):
        raise OSError("disk full")

    table = store([make_metric(1, 1, 5)])
    dirs_before = list_staging_dirs()
    values = {"title_name": "T", "current_followers": 6}
    payloads = [
        record(app_id, timestamp_at(1).isoformat(), **values) for app_id in (1, 2)
    ]
    records_df = make_df(
        spark, [(n, 1, payload) for n, payload in enumerate(payloads)], SCRAPED_RECORDS
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "replace_partitions", raise_disk_full)
        load.load_records(records_df, table, str(tmp_path / "rejects"))
    (leftover_dir,) = list_staging_dirs() - dirs_before

    files_df = read_staging_files(spark, str(leftover_dir))
    recovery_counts = load.load_staging_files(
        files_df, table, str(tmp_path / "quarantine")
    )
    assert recovery_counts == upsert.MergeCounts(inserted=1, updated=1, affected=2)
    rerun_counts = load.load_records(records_df, table, str(tmp_path / "rejects"))
    assert rerun_counts == upsert.MergeCounts(inserted=0, updated=2, affected=2)
    assert list_staging_dirs() - dirs_before == {leftover_dir}
    assert_same_rows(table.read(), [make_metric(1, 1, 6), make_metric(2, 1, 6)])


def test_collect_records_matches_reference_on_sample_data(spark, data_set):
    watchlist_ids = {row.app_id for row in read_rows(data_set, "watchlist")}
    expected = [
        (page.app_id, page.fetched_at, *fields)
        for page, fields, error, _ in table_model.observations(data_set)
        if not error and page.app_id in watchlist_ids
    ]
    assert_same_rows(page_queries.collect_records(spark, data_set), expected)

"""End-to-end ingestion and table maintenance tests. Pages built in this module are synthetic."""

from collections import Counter

import pytest

from apptally.analytics import reports
from apptally.analytics.trend import follower_trend
from apptally.operators.daily import latest_per_day
from apptally.plans import ingest, maintain, publish
from apptally.plans.collect import PageCounts
from apptally.plans.upsert import MergeCounts
from apptally.queries import runs as queries
from apptally.queries.catalog import catalog_valid
from apptally.queries.dataset import EXPORT_DAY
from apptally.schema import CATALOG_DOCS, COUNT_COLUMNS, METRICS, PAGES, WATCHLIST
from apptally.sources.tables import StoredTable
from tests import table_model
from tests.support import (
    Page,
    assert_same_rows,
    timestamp_at,
    catalog_body,
    list_data_files,
    day,
    make_df,
    make_metric,
    page_html,
    read_rows,
    read_side_output_runs,
    tuples,
)

STORED_ROWS = [
    make_metric(1, 1, 5),
    make_metric(1, 2, 6, hour=23),
    make_metric(1, 2, 7),
    make_metric(2, 2, 8),
]
FETCHED_PAGES = [
    Page(1, 1, timestamp_at(2, hour=8), 200, page_html("T", "20")),
    Page(2, 1, timestamp_at(2), 200, page_html("", "30")),
    Page(3, 2, timestamp_at(2), 200, "<p>Checking your browser</p>"),
    Page(4, 3, timestamp_at(2), 200, page_html("T", "40")),
    Page(5, 3, timestamp_at(3), 429, ""),
    Page(6, None, timestamp_at(2), 200, page_html()),
    Page(7, 4, timestamp_at(2), 200, page_html("T", "50")),
]
EXPECTED_ROW_BY_APP = {
    1: make_metric(1, 2, 30, 9, 1, 1000, title=None),
    2: make_metric(2, 2, title="N/A"),
    3: make_metric(3, 2, 40, 9, 1, 1000),
    4: make_metric(4, 2, 50, 9, 1, 1000),
}


@pytest.fixture
def inputs(spark):
    body = catalog_body((3, "c"), (1, "a"), (2, "b"), (1, "a"), (4, " "))
    return make_df(spark, [(1, timestamp_at(1), 200, body)], CATALOG_DOCS), make_df(
        spark, FETCHED_PAGES, PAGES
    )


def test_ingest_batch_reports_counts_and_is_idempotent(spark, inputs, store, tmp_path):
    table = store(STORED_ROWS)
    first = ingest.ingest_batch(*inputs, table, str(tmp_path))
    second = ingest.ingest_batch(*inputs, table, str(tmp_path))
    assert first == ingest.IngestReport(4, PageCounts(4, 2), MergeCounts(1, 3, 4))
    assert second.rows == MergeCounts(0, 4, 4)
    assert_same_rows(
        table.read(),
        [STORED_ROWS[0], *(EXPECTED_ROW_BY_APP[app] for app in (1, 1, 2, 3))],
    )
    rejects = [
        sorted(tuples(run["snapshot_id", "error"]))
        for run in read_side_output_runs(spark, tmp_path)
    ]
    assert rejects == [[(5, "http_status"), (6, "missing_id")]] * 2


def test_ingest_batch_respects_max_apps_ids_and_drop_blocked(
    spark, inputs, store, tmp_path
):
    table = store(STORED_ROWS)
    rejects_path = str(tmp_path)
    ingest.ingest_batch(*inputs, table, rejects_path, max_apps=1)
    assert_same_rows(table.read(), [*STORED_ROWS, EXPECTED_ROW_BY_APP[3]])
    ids = make_df(spark, [(1, 2), (2, 4)], WATCHLIST)
    ingest.ingest_batch(*inputs, table, rejects_path, ids=ids, drop_blocked=True)
    assert_same_rows(
        table.read(), [*STORED_ROWS, EXPECTED_ROW_BY_APP[3], EXPECTED_ROW_BY_APP[4]]
    )


def test_ingest_without_valid_ids_or_pages_leaves_files_unchanged(
    spark, inputs, store, tmp_path
):
    (docs, pages), table = inputs, store(STORED_ROWS)
    files_before = list_data_files(table)
    invalid_docs = make_df(
        spark, [(1, timestamp_at(1), 200, catalog_body((1, "")))], CATALOG_DOCS
    )
    assert (
        ingest.ingest_batch(invalid_docs, pages, table, str(tmp_path))
        == ingest.IngestReport()
    )
    failed_pages = pages.filter("status <> 200")
    assert (
        ingest.ingest_batch(docs, failed_pages, table, str(tmp_path)).rows
        == MergeCounts()
    )
    report, outcomes = ingest.ingest_watchlist(
        invalid_docs, make_df(spark, [(1, 1)], WATCHLIST), pages, table
    )
    assert (report, tuples(outcomes)) == (ingest.WatchlistReport(), [])
    assert list_data_files(table) == files_before


def test_ingest_watchlist_reports_upsert_outcome_per_key(spark, inputs, store):
    (docs, pages), table = inputs, store(STORED_ROWS)
    watchlist = make_df(spark, enumerate([1, 1, 4, 9, None]), WATCHLIST)
    report, outcomes = ingest.ingest_watchlist(docs, watchlist, pages, table)
    assert report == ingest.WatchlistReport(5, 3, MergeCounts(1, 2, 3))
    assert_same_rows(
        outcomes,
        [
            (*EXPECTED_ROW_BY_APP[1], "updated", 2),
            (*EXPECTED_ROW_BY_APP[4], "inserted", 1),
        ],
    )
    assert table.read().count() == len(STORED_ROWS) + 1


def test_ingest_current_catalog_summarizes_every_app(spark, inputs, store, any_size):
    bodies = [
        catalog_body((4, "gone")),
        catalog_body((3, "c"), (1, "a"), (3, "c"), (8, "h")),
    ]
    docs = make_df(
        spark,
        [(n, timestamp_at(n), 200, body) for n, body in enumerate(bodies)],
        CATALOG_DOCS,
    )
    null_date_row = make_metric(3, None, 77)._replace(scraped_at=timestamp_at(9))
    table = store([*STORED_ROWS, null_date_row])
    report, app_summaries = ingest.ingest_current_catalog(docs, inputs[1], table)
    assert report == ingest.CatalogRunReport(4, 2, MergeCounts(1, 2, 3))
    expected = [
        (3, day(1), 1, 2, 1, 1, 0, *null_date_row[1:7]),
        (1, day(1), 2, 2, 2, 0, 2, *EXPECTED_ROW_BY_APP[1][1:7]),
        (8, day(1), 4, 0, 0, 0, 0, *[None] * 6),
    ]
    assert_same_rows(app_summaries, expected)
    upserted_rows = [EXPECTED_ROW_BY_APP[app] for app in (1, 1, 3)]
    assert_same_rows(
        table.read(), [STORED_ROWS[0], STORED_ROWS[3], null_date_row, *upserted_rows]
    )


def test_reports_are_overwritten_and_view_reflects_table_updates(
    spark, inputs, store, tmp_path
):
    table = store(STORED_ROWS)
    publish.publish_reports(table, str(tmp_path), day(2))
    view = f"{table.name}_latest"
    assert spark.table(view).count() == 3

    ingest.ingest_batch(*inputs, table, str(tmp_path / "rejects"))
    assert spark.catalog.getTable(view).tableType == "VIEW"
    assert_same_rows(
        spark.table(view), reports.add_review_metrics(latest_per_day(table.read()))
    )
    assert spark.table(view).count() == 4

    publish.ingest_and_report(*inputs, table, str(tmp_path), day(2))
    for name, report in publish.REPORTS.items():
        published_df = spark.read.parquet(str(tmp_path / "2024-01-02" / name))
        assert_same_rows(published_df, report(table.read(), day(2)))


def test_reload_day_overwrites_partition_only_if_it_has_usable_pages(inputs, store):
    unchanged_rows = [STORED_ROWS[0], make_metric(1, 3, 1), make_metric(1, None, 1)]
    table = store([*unchanged_rows, *STORED_ROWS[1:], make_metric(None, 2)])
    assert [
        maintain.reload_day(inputs[1], table, day(day_num)) for day_num in (2, 3, 2)
    ] == [3, 0, 3]
    assert_same_rows(
        table.read(), unchanged_rows + [EXPECTED_ROW_BY_APP[app] for app in (1, 3, 4)]
    )


def test_backfill_uses_latest_non_null_value_per_count(spark, store, any_size):
    pages = [
        Page(
            1,
            1,
            timestamp_at(1, hour=1),
            200,
            page_html(followers="1", reviews="2<br>3", owners="none"),
        ),
        Page(
            2,
            1,
            timestamp_at(1, hour=2),
            200,
            page_html(followers="5", reviews="", owners="none"),
        ),
        Page(
            3,
            1,
            timestamp_at(1, hour=2),
            200,
            page_html(followers="4", reviews="", owners="none"),
        ),
        Page(4, 2, timestamp_at(1), 200, page_html()),
    ]
    unchanged_rows = [make_metric(None, 1), make_metric(1, None), make_metric(1, 2)]
    table = store([make_metric(1, 1), make_metric(1, 1, 0, None, 0), *unchanged_rows])
    pages.append(Page(5, 1, timestamp_at(2), 200, "<p>shows nothing</p>"))
    listings = [list_data_files(table)]
    for expected_updates in 2, 0:
        counts = maintain.backfill_missing_counts(make_df(spark, pages, PAGES), table)
        assert counts.updated == expected_updates
        listings.append(list_data_files(table))
    assert [name for name in listings[0] if listings[0][name] != listings[1][name]] == [
        "2024-01-01"
    ]
    assert listings[1] == listings[2]
    assert_same_rows(
        table.read(),
        [make_metric(1, 1, 5, 2, 3), make_metric(1, 1, 0, 2, 0), *unchanged_rows],
    )


def test_backfill_parses_only_pages_for_incomplete_rows(inputs, store, monkeypatch):
    parsed = []
    extract = maintain.extract_observations
    monkeypatch.setattr(
        maintain,
        "extract_observations",
        lambda pages: parsed.append(pages) or extract(pages),
    )
    maintain.backfill_missing_counts(
        inputs[1], store([EXPECTED_ROW_BY_APP[1], make_metric(4, 2, 1)])
    )
    assert [page.snapshot_id for page in tuples(*parsed)] == [7]


def test_compaction_rewrites_only_partitions_with_duplicate_keys(store):
    null_key_rows = [
        make_metric(None, 1),
        make_metric(None, 1),
        make_metric(None, 2),
        make_metric(1, None),
        make_metric(1, None),
    ]
    table = store(STORED_ROWS + null_key_rows)
    assert [maintain.compact(table), maintain.compact(table)] == [[day(2)], []]
    assert_same_rows(table.read(), [*STORED_ROWS[:2], STORED_ROWS[3], *null_key_rows])


def test_monthly_rollup_is_preserved_after_source_rows_expire(spark, table_name):
    rollup = StoredTable(spark, table_name, maintain.MONTHLY_ROLLUP).open()
    rows = [make_metric(1, day_num, abs(day_num)) for day_num in (-5, 1, 20, 32, 33)]
    maintain.roll_up_months(
        make_df(spark, rows[:4], METRICS), rollup, day(32), retention_days=60
    )
    remaining_rows = [*rows[2:], make_metric(1, -20, 99)]
    maintain.roll_up_months(
        make_df(spark, remaining_rows, METRICS), rollup, day(70), retention_days=60
    )
    months = rollup.read().select("month_start", "days_seen", "last_followers")
    assert_same_rows(months, [(day(-30), 1, 5), (day(1), 2, 20), (day(32), 2, 33)])


def test_monthly_rollup_recomputes_months_unaffected_by_retention(spark, table_name):
    rollup = StoredTable(spark, table_name, maintain.MONTHLY_ROLLUP).open()
    for days in [-10, 1, 31, 32, 61], [-20, -10, 1, 61]:
        rows = make_df(spark, [make_metric(1, day_num) for day_num in days], METRICS)
        maintain.roll_up_months(rows, rollup, day(70), retention_days=60)
    months = rollup.read().select("month_start", "days_seen")
    assert_same_rows(months, [(day(-30), 2), (day(1), 1), (day(61), 1)])


def test_monthly_rollup_keeps_expired_month_with_null_date_range(spark, table_name):
    month = (1, day(1), 3, *[None] * 8)
    rollup = StoredTable(spark, table_name, maintain.MONTHLY_ROLLUP)
    rollup.replace(make_df(spark, [month], rollup.layout.schema))
    maintain.roll_up_months(
        make_df(spark, [], METRICS), rollup, day(100), retention_days=60
    )
    assert_same_rows(rollup.read(), [month])


def test_ingest_and_report_queries_match_reference_model(spark, data_set):
    catalog_ids = {row.app_id for row in tuples(catalog_valid(spark, data_set))}
    rows = table_model.pages_to_metrics(table_model.observations(data_set))
    expected = table_model.upsert_latest(
        read_rows(data_set, "app_metrics"),
        [row for row in rows if row.app_id in catalog_ids],
    )
    assert_same_rows(queries.ingest_batch(spark, data_set), expected)
    trend = follower_trend(make_df(spark, expected, METRICS), EXPORT_DAY)
    assert_same_rows(queries.ingest_and_report(spark, data_set), trend)


def test_ingest_watchlist_matches_reference_model(spark, data_set):
    watchlist_ids = {row.app_id for row in read_rows(data_set, "watchlist")}
    key_counts = Counter(map(table_model.key, read_rows(data_set, "app_metrics")))
    rows = table_model.latest_by_key(
        table_model.pages_to_metrics(table_model.observations(data_set))
    )
    expected = [
        (*row, "updated" if key_counts[key] else "inserted", key_counts[key] or 1)
        for key, row in rows.items()
        if row.app_id in watchlist_ids
    ]
    assert_same_rows(queries.ingest_watchlist(spark, data_set), expected)


def test_ingest_current_catalog_matches_reference_model(spark, data_set):
    fetch_times = {
        doc.doc_id: doc.fetched_at for doc in read_rows(data_set, "catalog_docs")
    }
    valid_rows = tuples(catalog_valid(spark, data_set))
    entries = sorted(
        (fetch_times[row.doc_id], *row) for row in valid_rows if fetch_times[row.doc_id]
    )
    latest_date = entries[-1][0].date()
    catalog_ids = [
        app for fetched_at, *_, app in entries if fetched_at.date() == latest_date
    ]
    positions = {
        app: position
        for position, app in reversed(list(enumerate(catalog_ids, start=1)))
    }
    observations_by_app = table_model.group_rows(
        table_model.observations(data_set), lambda obs: obs.page.app_id
    )
    stored_by_app = table_model.group_rows(
        read_rows(data_set, "app_metrics"), lambda row: row.app_id
    )

    def summarize_app(app):
        rows = table_model.pages_to_metrics(observations_by_app[app])
        key_counts = Counter(map(table_model.key, stored_by_app[app]))
        match_counts = [key_counts[key] for key in table_model.latest_by_key(rows)]
        merged_rows = table_model.upsert_latest(stored_by_app[app], rows)
        latest_row = max(merged_rows, key=table_model.recency, default=[None] * 7)
        counts = (
            len(observations_by_app[app]),
            len(rows),
            match_counts.count(0),
            sum(match_counts),
        )
        return app, latest_date, positions[app], *counts, *latest_row[1:7]

    assert_same_rows(
        queries.ingest_current_catalog(spark, data_set),
        [*map(summarize_app, positions)],
    )


def test_reload_day_matches_reference_model(spark, data_set):
    usable = [
        obs
        for obs in table_model.observations(data_set)
        if not table_model.failure(obs)
    ]
    latest_rows = table_model.latest_by_key(
        table_model.pages_to_metrics(usable)
    ).values()
    expected = [
        row
        for row in read_rows(data_set, "app_metrics")
        if row.scrape_date != EXPORT_DAY
    ]
    expected += [row for row in latest_rows if row.scrape_date == EXPORT_DAY]
    assert_same_rows(queries.reload_day(spark, data_set), expected)


def test_backfill_matches_reference_model(spark, data_set):
    rows = table_model.pages_to_metrics(table_model.observations(data_set))
    pages_by_key = table_model.group_rows(rows, table_model.key)

    def backfill_value(row, column):
        candidates = [
            (page.scraped_at, getattr(page, column))
            for page in pages_by_key[table_model.key(row)]
        ]
        latest = max(
            (pair for pair in candidates if pair[1] is not None), default=(None, None)
        )
        return latest[1] if getattr(row, column) is None else getattr(row, column)

    expected = [
        row._replace(
            **{column: backfill_value(row, column) for column in COUNT_COLUMNS}
        )
        for row in read_rows(data_set, "app_metrics")
    ]
    assert_same_rows(queries.backfill_missing_counts(spark, data_set), expected)

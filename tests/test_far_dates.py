"""Check that every job that collects dates preserves extreme values. All rows are synthetic."""

import pytest
from pyspark.sql.functions import col

from apptally.queries.dataset import TABLES
from apptally.queries.index import named_queries
from apptally.schema import METRIC_COLUMNS
from tests.support import catalog_body, page_html, record, tuples

# Valid timestamps mapped to their UTC dates, as formatted by Spark.
DATE_BY_TIMESTAMP = {
    "0001-01-01T00:00:00+09:00": "0000-12-31",
    "0001-01-01T00:00:00Z": "0001-01-01",
    "0224-01-30T12:00:00Z": "0224-01-30",
    "1582-10-10T12:00:00Z": "1582-10-10",
    "9999-12-31T12:00:00Z": "9999-12-31",
    "9999-12-31T23:00:00-05:00": "+10000-01-01",
}
DAYS = list(DATE_BY_TIMESTAMP.values())
STORED, NEW = 1, 2


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a dataset in which every input contains an existing app and a new app.

    The existing app starts with two rows with null counts on each date.
    """
    fetches = list(
        enumerate(
            (app_id, *ts_and_date)
            for app_id in (STORED, NEW)
            for ts_and_date in DATE_BY_TIMESTAMP.items()
        )
    )
    csv_lines = [f"{app_id},T,10,,,,{ts},{ts[:10]}" for _, (app_id, ts, _) in fetches]
    tables = {
        "app_metrics": [
            (STORED, "T", *[None] * 4, *ts_and_date)
            for ts_and_date in DATE_BY_TIMESTAMP.items()
        ]
        * 2,
        "catalog_docs": [
            (n, ts, 200, catalog_body((STORED, f"name {n}"), (NEW, "b")))
            for n, ts in enumerate(DATE_BY_TIMESTAMP)
        ],
        "watchlist": [(1, STORED), (2, NEW)],
        "page_snapshots": [
            (n, app_id, ts, 200, page_html("T")) for n, (app_id, ts, _) in fetches
        ],
        "scraped_records": [
            (n, 1, record(app_id, ts, current_followers=10))
            for n, (app_id, ts, _) in fetches
        ],
        "staged_metrics": [
            (1, app_id, "T", 10, *[None] * 3, *ts_and_date)
            for _, (app_id, *ts_and_date) in fetches
        ],
        "staging_files": [
            (1, "2024-01-01", "\n".join([",".join(METRIC_COLUMNS), *csv_lines]))
        ],
    }
    folder = tmp_path_factory.mktemp("far_dates")
    for name, rows in tables.items():
        string_rows = [
            [None if value is None else str(value) for value in row] for row in rows
        ]
        string_df = spark.createDataFrame(
            string_rows, ", ".join(f"{c.name} string" for c in TABLES[name])
        )
        typed_df = string_df.select(
            *(col(c.name).cast(c.dataType) for c in TABLES[name])
        )
        typed_df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def collect_as_strings(df, *columns):
    return sorted(tuples(df.select(*(col(name).cast("string") for name in columns))))


@pytest.mark.parametrize(
    ("name", "apps", "days"),
    [
        ("ingest_batch", "112", DAYS),
        ("ingest_watchlist", "12", DAYS),
        ("ingest_and_report", "112", DAYS[-2:]),
        ("ingest_incremental", "112", DAYS),
        ("load_records", "112", DAYS),
        ("load_staging_files", "112", DAYS[1:-1]),
        ("merge_upsert", "112", DAYS),
        ("merge_if_newer", "112", DAYS),
        ("stream_record_load", "12", DAYS),
        ("backfill_missing_counts", "11", DAYS),
    ],
)
def test_writes_rows_with_extreme_dates(spark, folder, name, apps, days):
    written_df = named_queries()[name](spark, folder).filter("current_followers = 10")
    assert collect_as_strings(written_df, "app_id", "scrape_date") == sorted(
        (a, d) for a in apps for d in days
    )


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("compact_metrics", "scrape_date", DAYS),
        ("expire_partitions", "scrape_date", DAYS[-2:] * 2),
        ("monthly_app_rollup", "month_start", [day[:-2] + "01" for day in DAYS]),
        (
            "reconcile_pages_with_table",
            "verdict",
            ["differs", "not_stored"] * len(DAYS),
        ),
        ("catalog_changes", "previous_date", DAYS[:-1]),
        ("ingest_current_catalog", "catalog_date", DAYS[-1:] * 2),
        ("merge_stats", "updated", [str(2 * len(DAYS))]),
        (
            "merge_change_feed",
            "change_type",
            ["filled", "inserted", "inserted"] * len(DAYS),
        ),
        ("stream_fetch_health", "pages", ["2"] * len(DAYS)),
        ("stream_retry_bursts", "attempts", []),
    ],
)
def test_reads_rows_with_extreme_dates(spark, folder, name, column, expected):
    assert [
        text
        for (text,) in collect_as_strings(named_queries()[name](spark, folder), column)
    ] == sorted(expected)


def test_follower_trend_spans_extreme_dates(spark, folder, tmp_path):
    staged_df = spark.read.parquet(f"{folder}/staged_metrics.parquet")
    staged_df.filter(col("app_id") == NEW).write.parquet(
        str(tmp_path / "app_metrics.parquet")
    )
    changes_df = named_queries()["stream_follower_trend"](spark, str(tmp_path))
    assert collect_as_strings(changes_df, "scrape_date", "previous_date") == sorted(
        zip(DAYS, [None, *DAYS])
    )

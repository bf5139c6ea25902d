"""Streaming queries that process all available input and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from apptally.queries.common_sql import (
    DAILY_ROWS,
    IS_CHALLENGE,
    VALID_ENTRIES,
    latest_per_key_sql,
)
from apptally.queries.dataset import Sandbox, stream
from apptally.queries.records import ACCEPTED_RECORDS
from apptally.streaming import (
    fetch_health,
    follower_changes,
    ingest,
    new_apps,
    retry_bursts,
)


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming pages without overwriting newer rows and return the daily table."""
    sandbox = Sandbox(spark)
    daily_table = sandbox.daily_table(folder)
    pages_stream = stream(spark, folder, "page_snapshots")
    ingest.ingest_pages(
        pages_stream,
        daily_table,
        sandbox.path("progress"),
        sandbox.path("rejected_pages"),
    )
    return daily_table.read()


def stream_record_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily table from a stream of JSON records, quarantining invalid ones."""
    sandbox = Sandbox(spark)
    daily_table = sandbox.daily_table()
    records_stream = stream(spark, folder, "scraped_records")
    ingest.load_records(
        records_stream,
        daily_table,
        sandbox.path("progress"),
        sandbox.path("rejected_records"),
    )
    return daily_table.read()


STREAM_RECORD_LOAD_SQL = f"SELECT * FROM {latest_per_key_sql(ACCEPTED_RECORDS)}"


def stream_follower_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Track each app's day-over-day follower changes, correcting them for late-arriving rows."""
    sandbox = Sandbox(spark)
    return follower_changes.track_follower_changes(
        stream(spark, folder, "app_metrics"),
        sandbox.empty_table("follower_changes", follower_changes.FOLLOWER_CHANGES),
        sandbox.path("progress"),
    )


STREAM_FOLLOWER_TREND_SQL = f"""
SELECT app_id, scrape_date, current_followers, lag(scrape_date) OVER series AS previous_date,
    lag(current_followers) OVER series AS previous_followers,
    current_followers - previous_followers AS followers_change
FROM {DAILY_ROWS} WHERE current_followers IS NOT NULL
WINDOW series AS (PARTITION BY app_id ORDER BY scrape_date)
"""


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count pages, failures and bot challenges per UTC hour."""
    sandbox = Sandbox(spark)
    return fetch_health.track_fetch_health(
        stream(spark, folder, "page_snapshots"),
        sandbox.empty_table("hourly_health", fetch_health.HOURLY_HEALTH),
        sandbox.path("progress"),
    )


STREAM_FETCH_HEALTH_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at, 'UTC') AS hour_start, count(*) AS pages,
    count(*) FILTER (status IS DISTINCT FROM 200) AS http_failures,
    count(*) FILTER (status = 200 AND coalesce(html, '') = '') AS empty_pages,
    count(*) FILTER ({IS_CHALLENGE}) AS challenges
FROM page_snapshots WHERE fetched_at IS NOT NULL GROUP BY hour_start
"""


def stream_retry_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each app's fetches into retry bursts with a maximum gap of ten minutes."""
    sandbox = Sandbox(spark)
    return retry_bursts.track_retry_bursts(
        stream(spark, folder, "page_snapshots"),
        sandbox.empty_table("attempts", retry_bursts.ATTEMPTS),
        sandbox.empty_table("daily_bursts", retry_bursts.DAILY_BURSTS),
        sandbox.path("progress"),
    )


STREAM_RETRY_BURSTS_SQL = """
WITH tries AS (
    SELECT app_id, fetched_at, bool_or(status = 200 AND html <> '') AS is_answered,
        epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER series) > 600000000 AS is_new
    FROM page_snapshots WHERE app_id IS NOT NULL AND fetched_at IS NOT NULL
    GROUP BY app_id, fetched_at WINDOW series AS (PARTITION BY app_id ORDER BY fetched_at)
)
SELECT app_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS attempts,
    count(*) FILTER (is_answered) AS answered
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY app_id ORDER BY fetched_at) AS burst
    FROM tries
) GROUP BY app_id, burst HAVING count(*) > 1
"""


def stream_new_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a registry of every app ever listed from a stream of catalog downloads."""
    sandbox = Sandbox(spark)
    return new_apps.register_apps(
        stream(spark, folder, "catalog_docs"),
        sandbox.empty_table("app_register", new_apps.APP_REGISTRY),
        sandbox.path("progress"),
    )


STREAM_NEW_APPS_SQL = f"""
SELECT app_id, min(fetched_at) AS first_listed_at,
    first(name ORDER BY fetched_at, doc_id, pos) AS first_name, max(fetched_at) AS last_listed_at
FROM {VALID_ENTRIES} WHERE fetched_at IS NOT NULL GROUP BY app_id
"""

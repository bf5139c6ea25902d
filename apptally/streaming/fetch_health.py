"""Streaming counts of pages, failures and bot challenges per UTC hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds, trunc
from pyspark.sql.types import DateType, LongType, TimestampType

from apptally.functions.times import time_bucket_index, utc_date
from apptally.operators.pages import has_html, is_challenge, is_http_ok
from apptally.schema import columns
from apptally.sources.tables import StoredTable, TableLayout
from apptally.streaming.increments import merge_into_partitions, run_available_now

_SECONDS_PER_HOUR = 3_600
_STATE_PARTITIONS = 4
_HEALTH_METRICS = ("pages", "http_failures", "empty_pages", "challenges")

HOURLY_HEALTH = TableLayout(
    columns(
        hour_start=TimestampType(),
        **dict.fromkeys(_HEALTH_METRICS, LongType()),
        month_start=DateType(),
    ),
    partition_by="month_start",
    cluster_by=("hour_start",),
    description="Pages, failures and bot checks of every UTC hour",
)


def track_fetch_health(
    pages: DataFrame, table: StoredTable, progress_path: str
) -> DataFrame:
    """Update an `HOURLY_HEALTH` table from the stream and return its contents.

    With one row per hour, the running totals fit in Spark's state store, which counts each page
    exactly once. Totals never decrease, so the maximum for an hour is its latest value.
    """
    hour_start = timestamp_seconds(
        time_bucket_index(col("fetched_at"), _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
    hourly_counts = (
        pages.filter(col("fetched_at").isNotNull())
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            count("*").alias("pages"),
            count_if(~is_http_ok()).alias("http_failures"),
            count_if(is_http_ok() & ~has_html()).alias("empty_pages"),
            count_if(is_challenge()).alias("challenges"),
        )
        .withColumn("month_start", trunc(utc_date(col("hour_start")), "month"))
    )
    run_available_now(
        hourly_counts,
        progress_path,
        lambda hours, _: merge_into_partitions(table, hours, _latest_hourly_counts),
        state_partitions=_STATE_PARTITIONS,
    )
    return table.read().drop("month_start")


def _latest_hourly_counts(hours: DataFrame) -> DataFrame:
    max_counts = (F.max(metric).alias(metric) for metric in _HEALTH_METRICS)
    return hours.groupBy("month_start", "hour_start").agg(*max_counts)

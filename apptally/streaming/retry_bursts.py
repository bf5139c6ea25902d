"""Sessionize each app's fetches into bursts to detect retries and runaway restart loops.

Spark's session windows would require a watermark and shuffle all of an app's fetches to one task.
Instead, deduplicated attempts are partitioned by day, and each day affected by a micro-batch is
sessionized again. Bursts that span midnight are merged on read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, unix_micros
from pyspark.sql.types import BooleanType, DateType, LongType, TimestampType

from apptally.functions.times import MICROS_PER_SECOND, time_bucket_index, utc_date
from apptally.operators.pages import has_html, is_http_ok
from apptally.schema import columns
from apptally.sources.tables import StoredTable, TableLayout
from apptally.streaming.increments import merge_into_partitions, run_available_now

# A gap longer than this between consecutive attempts starts a new burst.
SESSION_GAP_SECONDS = 600

ATTEMPTS = TableLayout(
    columns(
        app_id=LongType(),
        fetched_at=TimestampType(),
        is_answered=BooleanType(),
        fetch_date=DateType(),
    ),
    partition_by="fetch_date",
    cluster_by=("app_id", "fetched_at"),
    description="Every distinct attempt to fetch an app's page",
)
DAILY_BURSTS = TableLayout(
    columns(
        app_id=LongType(),
        first_at=TimestampType(),
        last_at=TimestampType(),
        attempts=LongType(),
        answered=LongType(),
        fetch_date=DateType(),
    ),
    partition_by="fetch_date",
    cluster_by=("app_id", "first_at"),
    description="Bursts of attempts, cut at midnight UTC",
)


def track_retry_bursts(
    pages: DataFrame,
    attempts: StoredTable,
    daily_bursts: StoredTable,
    progress_path: str,
) -> DataFrame:
    """Update both tables from the stream and return bursts with at least two attempts."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_days = merge_into_partitions(attempts, batch_df, _deduplicate_attempts)
        if affected_days:
            daily_bursts.replace_partitions(
                _sessionize_by_day(attempts.read(affected_days))
            )

    fetches = pages.dropna(subset=["app_id", "fetched_at"]).select(
        "app_id",
        "fetched_at",
        (is_http_ok() & has_html()).alias("is_answered"),
        utc_date(col("fetched_at")).alias("fetch_date"),
    )
    run_available_now(fetches, progress_path, process_batch)
    return _merge_adjacent_spans(daily_bursts.read(), ["app_id"]).filter(
        col("attempts") > 1
    )


def _deduplicate_attempts(fetches: DataFrame) -> DataFrame:
    by_attempt = fetches.groupBy("app_id", "fetched_at", "fetch_date")
    return by_attempt.agg(bool_or("is_answered").alias("is_answered"))


def _sessionize_by_day(attempts: DataFrame) -> DataFrame:
    """Group attempts into bursts per app and day.

    Attempts in a time bucket as wide as the session gap always belong to the same burst, so only
    the pre-aggregated buckets need sorting.
    """
    bucket_index = time_bucket_index(col("fetched_at"), SESSION_GAP_SECONDS)
    buckets = attempts.groupBy("app_id", "fetch_date", bucket_index).agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        count("*").alias("attempts"),
        count_if("is_answered").alias("answered"),
    )
    return _merge_adjacent_spans(buckets, ["app_id", "fetch_date"])


def _merge_adjacent_spans(spans: DataFrame, partition_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("first_at")
    gap_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    return (
        spans.withColumn(
            "starts_burst", gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        .withColumn("burst", count_if("starts_burst").over(window))
        .groupBy(*partition_cols, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("answered").alias("answered"),
        )
        .drop("burst")
    )

"""Follower trend report: the change in followers from each app's previous row.

The report keeps duplicate rows, so one app fetched in a loop can cause arbitrary data skew.
Such hot keys are processed in one-minute buckets; all other apps need a single shuffle,
including the sort.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from apptally.functions.times import day_or_today, time_bucket_index
from apptally.operators.skew import detect_hot_keys

_SORT_COLUMNS = ("scrape_date", "scraped_at", "title_name", "current_followers")
_TIME_BUCKET_SECONDS = 60
_COPIES_PER_ROW = 1_000


def follower_trend(
    metrics: DataFrame, day: date | None = None, days: int = 7
) -> DataFrame:
    """Return follower changes from `days` before `day` onwards, sorted by app and descending date.

    Rows with null followers are excluded. An app's first row in the range has no previous value,
    even if older rows exist. Rows with a null `app_id` form one series. `day` defaults to today
    in UTC.
    """
    first_day = day_or_today(day) - timedelta(days=days)
    followers = col("current_followers")
    rows = metrics.filter((col("scrape_date") >= first_day) & followers.isNotNull())
    rows = rows.select("app_id", *_SORT_COLUMNS)
    is_hot_key = detect_hot_keys(rows, "app_id")

    # Hot-key rows have their previous value precomputed, so they can be salted across partitions.
    salt = struct(-unix_date("scrape_date"), xxhash64(*_SORT_COLUMNS, "copy_no"))
    salted_rows = (
        _add_previous_followers_bucketed(rows.filter(is_hot_key))
        .withColumn("lane", salt)
        .drop("copy_no")
    )
    latest_first = Window.partitionBy("app_id", "lane").orderBy(
        *map(desc, _SORT_COLUMNS)
    )
    previous = when(col("lane").isNull(), lead(followers).over(latest_first))
    return (
        rows.filter(~is_hot_key)
        .unionByName(salted_rows, allowMissingColumns=True)
        .repartitionByRange("app_id", "lane")
        .withColumn("previous_followers", previous.otherwise(col("previous_followers")))
        .sortWithinPartitions("app_id", "lane", desc("scrape_date"))
        .select("app_id", "title_name", "scrape_date", followers, "previous_followers")
        .withColumn("followers_change", followers - col("previous_followers"))
    )


def _add_previous_followers_bucketed(rows: DataFrame) -> DataFrame:
    """Add `previous_followers`, limiting each row-level window to one minute of an app's data."""
    minute = time_bucket_index(col("scraped_at"), _TIME_BUCKET_SECONDS).alias("minute")
    bucketed = rows.withColumn("slice", struct("app_id", "scrape_date", minute))
    bucket_window = Window.partitionBy("slice.app_id").orderBy("slice")
    previous_bucket_values = (
        bucketed.groupBy("slice")
        .agg(F.max(struct(*_SORT_COLUMNS)).alias("last"))
        .select(
            "slice", lag("last.current_followers").over(bucket_window).alias("carried")
        )
    )
    row_counts = bucketed.groupBy(*bucketed.columns).count()
    previous_in_bucket = lag("current_followers").over(
        Window.partitionBy("slice").orderBy(*_SORT_COLUMNS)
    )
    first_occurrences = row_counts.join(previous_bucket_values, "slice").select(
        *rows.columns,
        lit(0).alias("copy_no"),
        coalesce(previous_in_bucket, "carried").alias("previous_followers"),
    )
    duplicates = _expand_duplicates(row_counts.drop("slice"))
    return first_occurrences.unionByName(
        duplicates.withColumn("previous_followers", col("current_followers"))
    )


def _expand_duplicates(row_counts: DataFrame) -> DataFrame:
    """Explode each row into `count - 1` duplicates numbered by `copy_no`, spread across tasks."""
    last_copy_no = col("count") - 1
    chunk_size = lit(_COPIES_PER_ROW)
    copy_numbers = sequence("start", least(col("start") + chunk_size - 1, last_copy_no))
    return (
        row_counts.filter(last_copy_no > 0)
        .withColumn("start", explode(sequence(lit(1), last_copy_no, chunk_size)))
        .repartition(*row_counts.columns, "start")
        .withColumn("copy_no", explode(copy_numbers))
        .drop("count", "start")
    )

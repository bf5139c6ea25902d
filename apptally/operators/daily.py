"""Deduplicate the metrics table to one row per app and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct

from apptally.schema import COUNT_COLUMNS, KEY_COLUMNS, METRIC_COLUMNS, RECENCY_ORDER


def has_key() -> Column:
    return col("app_id").isNotNull() & col("scrape_date").isNotNull()


def has_any_count() -> Column:
    return coalesce(*COUNT_COLUMNS).isNotNull()


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row that sorts highest by `order_cols` for each key, with nulls lowest.

    Partial aggregation means each task shuffles one row per key, regardless of duplicates.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    max_rows = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *other_cols)).alias("greatest")
    )
    return max_rows.select(*key_cols, "greatest.*").select(*df.columns)


def latest_per_day(metrics: DataFrame) -> DataFrame:
    """Return the latest row per app and day, treating null as a regular key value."""
    return max_row_per_key(metrics.select(*METRIC_COLUMNS), KEY_COLUMNS, RECENCY_ORDER)


def get_daily_rows(metrics: DataFrame) -> DataFrame:
    """Return the latest row per app and day, excluding rows where either is null."""
    return latest_per_day(metrics.filter(has_key()))


def get_daily_followers(metrics: DataFrame) -> DataFrame:
    """Return the key columns and `current_followers` of daily rows with a non-null follower count."""
    daily = get_daily_rows(metrics).select(*KEY_COLUMNS, "current_followers")
    return daily.filter(col("current_followers").isNotNull())


def get_latest_complete_rows(metrics: DataFrame, min_reviews: int = 0) -> DataFrame:
    """Return each app's latest daily row with non-null, non-negative follower and review counts."""
    positive = col("positive_reviews")
    negative = col("negative_reviews")
    is_complete = (col("current_followers") >= 0) & (positive >= 0) & (negative >= 0)
    complete_rows = get_daily_rows(metrics).filter(
        is_complete & (positive >= min_reviews - negative)
    )
    latest_values = (
        max_by(name, "scrape_date").alias(name)
        for name in ("scrape_date", *COUNT_COLUMNS)
    )
    return complete_rows.groupBy("app_id").agg(*latest_values)


def app_history_window() -> WindowSpec:
    """Return a per-app window ordered by date. On daily rows, its size is bounded by the date count."""
    return Window.partitionBy("app_id").orderBy("scrape_date")

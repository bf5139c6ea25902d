"""Queries for the latest-row view and the four standard reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apptally.analytics import reports, trend
from apptally.operators import daily
from apptally.queries.common_sql import (
    METRIC_COLUMNS_SQL,
    COUNT_COLUMNS_SQL,
    TODAY,
    latest_per_key_sql,
)
from apptally.queries.dataset import EXPORT_DAY, register_daily_view, table

_REVIEW_METRICS = f"""{METRIC_COLUMNS_SQL}, positive_reviews + negative_reviews AS total_reviews,
    CASE WHEN total_reviews > 0 THEN round(positive_reviews / total_reviews * 100 * 100) / 100 END
        AS positive_review_percentage"""


def latest_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to the latest row per app and day, keeping all of that row's values."""
    return daily.latest_per_day(table(spark, folder, "app_metrics"))


LATEST_PER_DAY_SQL = f"SELECT * FROM {latest_per_key_sql('app_metrics', 'true')}"


def review_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Add the total review count and positive review percentage to every stored row."""
    return reports.add_review_metrics(table(spark, folder, "app_metrics"))


REVIEW_METRICS_SQL = f"SELECT {_REVIEW_METRICS} FROM app_metrics"


def latest_view(spark: SparkSession, folder: str) -> DataFrame:
    """Create and query the view of latest rows with their review metrics."""
    source_view = register_daily_view(spark, folder)
    return reports.create_latest_view(spark, source_view, f"{source_view}_latest")


LATEST_VIEW_SQL = f"SELECT {_REVIEW_METRICS} FROM ({LATEST_PER_DAY_SQL})"


def top_followers(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Return the apps for `day`, sorted by follower count in descending order."""
    return reports.top_followers(table(spark, folder, "app_metrics"), day)


TOP_FOLLOWERS_SQL = f"""
SELECT title_name, {COUNT_COLUMNS_SQL}, scrape_date FROM app_metrics
WHERE scrape_date = {TODAY} AND current_followers IS NOT NULL
"""


def review_satisfaction(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Return the apps with more than 1000 reviews on `day`, sorted by positive review rate."""
    return reports.review_satisfaction(table(spark, folder, "app_metrics"), day)


REVIEW_SATISFACTION_SQL = f"""
SELECT title_name, positive_reviews, negative_reviews,
    positive_review_percentage AS satisfaction_rate, total_reviews
FROM ({REVIEW_METRICS_SQL}) WHERE scrape_date = {TODAY} AND total_reviews > 1000
"""


def owner_follower_ratio(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Return the apps for `day`, sorted by estimated owners per follower."""
    return reports.owner_follower_ratio(table(spark, folder, "app_metrics"), day)


OWNER_FOLLOWER_RATIO_SQL = f"""
SELECT title_name, current_followers, owner_estimation,
    round(owner_estimation / current_followers * 100) / 100 AS owner_follower_ratio
FROM app_metrics
WHERE scrape_date = {TODAY} AND owner_estimation IS NOT NULL AND current_followers > 0
"""


def follower_trend(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Return each app's row-over-row follower changes, starting seven days before `day`."""
    return trend.follower_trend(table(spark, folder, "app_metrics"), day)


FOLLOWER_TREND_SQL = f"""
SELECT app_id, title_name, scrape_date, current_followers,
    lag(current_followers) OVER series AS previous_followers,
    current_followers - previous_followers AS followers_change
FROM app_metrics WHERE scrape_date >= {TODAY} - 7 AND current_followers IS NOT NULL
WINDOW series AS (PARTITION BY app_id
    ORDER BY scrape_date, scraped_at NULLS FIRST, title_name NULLS FIRST, current_followers)
"""

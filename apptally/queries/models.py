"""Queries that fit models to the daily table. They are tested for accuracy, not against SQL."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from apptally.analytics import forecast, owner_model, segments, similarity, trend_breaks
from apptally.queries.dataset import EXPORT_DAY, table


def similar_growth_apps(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """For each app, find the five apps with the most similar follower changes in the past week."""
    return similarity.find_similar_growth_apps(table(spark, folder, "app_metrics"), day)


def follower_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Split each app's follower series into steady-growth segments at its change points."""
    return trend_breaks.follower_trend_breaks(table(spark, folder, "app_metrics"))


def owner_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict owners from followers and reviews, including for apps with no owner estimate."""
    return owner_model.estimate_owners(table(spark, folder, "app_metrics"))


def follower_forecast(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Forecast followers as of one week before `day`, alongside the actual values."""
    return forecast.follower_forecast(
        table(spark, folder, "app_metrics"), day - timedelta(days=7)
    )


def app_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster apps into six market segments by followers, review volume and satisfaction."""
    return segments.segment_apps(table(spark, folder, "app_metrics"))

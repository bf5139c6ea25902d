"""The latest-record view and the three daily ranking reports.

The rankings read the table directly rather than the view, so duplicate keys appear in their
output. The report date defaults to today in UTC.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from apptally.functions.numbers import percentage, two_places
from apptally.functions.times import day_or_today
from apptally.operators.ordering import highest_first
from apptally.schema import COUNT_COLUMNS, KEY_COLUMNS, METRIC_COLUMNS, RECENCY_ORDER
from apptally.sources.tables import quote_identifier

# Satisfaction is reported only for apps with more reviews than this.
MIN_REVIEWS = 1000


def total_reviews() -> Column:
    return col("positive_reviews") + col("negative_reviews")


def positive_percentage() -> Column:
    return percentage(col("positive_reviews"), total_reviews())


def owners_per_follower() -> Column:
    followers = col("current_followers")
    return when(followers > 0, col("owner_estimation") / followers)


def add_review_metrics(metrics: DataFrame) -> DataFrame:
    """Add `total_reviews` and `positive_review_percentage` (null unless the total is positive)."""
    return metrics.withColumns(
        {
            "total_reviews": total_reviews(),
            "positive_review_percentage": two_places(positive_percentage()),
        }
    )


def create_latest_view(
    spark: SparkSession, source_table: str, view_name: str
) -> DataFrame:
    """Create or replace a view of the latest row per app and day in `source_table`.

    The view includes the columns from `add_review_metrics`. It is defined in SQL, which Spark
    resolves on every query, so it reflects later changes to the table. It is temporary only if
    `source_table` is.
    """
    view_type = (
        "TEMPORARY VIEW"
        if spark.catalog.getTable(quote_identifier(source_table)).isTemporary
        else "VIEW"
    )
    key_list = ", ".join(KEY_COLUMNS)
    select_list = ", ".join(
        name if name in KEY_COLUMNS else f"newest.{name}" for name in METRIC_COLUMNS
    )
    spark.sql(f"""
        CREATE OR REPLACE {view_type} {quote_identifier(view_name)} AS
        SELECT {select_list},
            newest.positive_reviews + newest.negative_reviews AS total_reviews,
            if(total_reviews > 0, round(newest.positive_reviews / total_reviews * 100 * 100), NULL)
                / 100 AS positive_review_percentage
        FROM (
            SELECT {key_list}, max(struct({", ".join(RECENCY_ORDER)})) AS newest
            FROM {quote_identifier(source_table)} GROUP BY {key_list}
        )
        """)
    return spark.table(quote_identifier(view_name))


def _filter_by_day(metrics: DataFrame, day: date | None) -> DataFrame:
    return metrics.filter(col("scrape_date") == day_or_today(day))


def top_followers(metrics: DataFrame, day: date | None = None) -> DataFrame:
    """Return the day's rows that have a follower count, sorted by followers descending."""
    return (
        _filter_by_day(metrics, day)
        .filter(col("current_followers").isNotNull())
        .select("title_name", *COUNT_COLUMNS, "scrape_date")
        .transform(highest_first, "current_followers")
    )


def review_satisfaction(
    metrics: DataFrame, day: date | None = None, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the day's rows with more than `min_reviews` reviews, highest satisfaction first."""
    return (
        _filter_by_day(metrics, day)
        .filter(total_reviews() > min_reviews)
        .select(
            "title_name",
            "positive_reviews",
            "negative_reviews",
            two_places(positive_percentage()).alias("satisfaction_rate"),
            total_reviews().alias("total_reviews"),
        )
        .transform(highest_first, "satisfaction_rate")
    )


def owner_follower_ratio(metrics: DataFrame, day: date | None = None) -> DataFrame:
    """Return the day's rows with followers and an owner estimate, most owners per follower first."""
    return (
        _filter_by_day(metrics, day)
        .filter(col("owner_estimation").isNotNull() & (col("current_followers") > 0))
        .select(
            "title_name",
            "current_followers",
            "owner_estimation",
            two_places(owners_per_follower()).alias("owner_follower_ratio"),
        )
        .transform(highest_first, "owner_follower_ratio")
    )

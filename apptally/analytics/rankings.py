"""Cross-app comparisons: leaderboards, rank changes and owner tiers.

Catalyst rewrites the filter on `place` into a per-task top-k before the shuffle, so a leaderboard
never shuffles all of a day's apps into a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    lag,
    length,
    lit,
    max_by,
    min_by,
    row_number,
    rpad,
    trunc,
    when,
)

from apptally.analytics.reports import (
    MIN_REVIEWS,
    owners_per_follower,
    positive_percentage,
    total_reviews,
)
from apptally.functions.numbers import percentage, two_places
from apptally.operators.daily import (
    app_history_window,
    get_daily_followers,
    get_daily_rows,
)
from apptally.operators.ordering import compute_medians, with_descending_rank
from apptally.schema import KEY_COLUMNS


def _select_top_n(
    df: DataFrame, partition_columns: list[str], score_column: str, top_n: int
) -> DataFrame:
    rank_window = Window.partitionBy(*partition_columns).orderBy(
        desc(score_column), "app_id"
    )
    ranked = df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        *partition_columns, "place", *df.drop(*partition_columns).columns
    )


def daily_leaderboards(metrics: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each day's top apps by followers, satisfaction and owners per follower.

    Ties are broken by ascending `app_id`.
    """
    scores = {
        "followers": col("current_followers").cast("double"),
        "satisfaction": when(
            total_reviews() > MIN_REVIEWS, two_places(positive_percentage())
        ),
        "owner_ratio": two_places(owners_per_follower()),
    }
    scored = get_daily_rows(metrics).withColumns(scores)
    entries = scored.unpivot(
        [*KEY_COLUMNS, "title_name"], list(scores), "board", "score"
    )
    return _select_top_n(
        entries.dropna(subset="score"), ["scrape_date", "board"], "score", top_n
    )


def weekly_top_gainers(metrics: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top apps by followers gained between their first and last row of each week."""
    gains = (
        get_daily_followers(metrics)
        .groupBy(trunc("scrape_date", "week").alias("week_start"), "app_id")
        .agg(
            min_by("current_followers", "scrape_date").alias("first_followers"),
            max_by("current_followers", "scrape_date").alias("last_followers"),
        )
        .withColumn("gain", col("last_followers") - col("first_followers"))
    )
    return _select_top_n(gains.filter(col("gain") > 0), ["week_start"], "gain", top_n)


def follower_rank_moves(metrics: DataFrame) -> DataFrame:
    """Compute each app's daily follower rank and its change from the previous calendar day."""
    ranked = with_descending_rank(
        get_daily_followers(metrics),
        "scrape_date",
        "current_followers",
        "follower_rank",
    )
    app_window = app_history_window()
    has_previous_day = lag("scrape_date").over(app_window) == date_sub("scrape_date", 1)
    return ranked.withColumn(
        "previous_rank", when(has_previous_day, lag("follower_rank").over(app_window))
    ).withColumn("places_gained", col("previous_rank") - col("follower_rank"))


def _floor_to_power_of_ten(count: Column) -> Column:
    """Round down to a power of ten by counting digits, since logarithms are inexact for large counts."""
    power = rpad(lit("1"), length(count.cast("string")), "0").cast("bigint")
    return when(count >= 1, power).when(count < 1, 0)


def owner_tier_summary(metrics: DataFrame) -> DataFrame:
    """Compute app count, median owners per follower and satisfaction per day and owner tier.

    The tier is the owner estimate rounded down to a power of ten.
    """
    group_keys = ["scrape_date", "tier"]
    daily_rows = get_daily_rows(metrics).withColumns(
        {
            "tier": _floor_to_power_of_ten(col("owner_estimation")),
            "ratio": owners_per_follower(),
        }
    )
    # Cast to double, because summing misparsed counts across many apps can overflow 64 bits.
    reviews = col("positive_reviews").cast("double") + col("negative_reviews")
    positive = when(reviews.isNotNull(), col("positive_reviews").cast("double"))
    totals = daily_rows.groupBy(*group_keys).agg(
        F.count("*").alias("apps"),
        percentage(F.sum(positive), F.sum(reviews)).alias("satisfaction_rate"),
    )
    tier_stats = totals.unionByName(
        compute_medians(daily_rows, group_keys, "ratio", "median_ratio"),
        allowMissingColumns=True,
    )
    return tier_stats.groupBy(*group_keys).agg(
        *(
            F.max(name).alias(name)
            for name in ("apps", "median_ratio", "satisfaction_rate")
        )
    )

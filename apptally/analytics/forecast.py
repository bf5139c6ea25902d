"""Week-ahead forecast of follower counts."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    date_add,
    datediff,
    expm1,
    flatten,
    greatest,
    isnotnull,
    lit,
    log1p,
    max_by,
    percentile_approx,
    posexplode,
    rint,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from apptally.functions.evaluation import evaluate_once
from apptally.functions.times import day_or_today
from apptally.operators.daily import get_daily_followers

# Counts that differ from the app's median by this factor or more are treated as parsing errors.
OUTLIER_FACTOR = 10


def _sorted_pairwise_slopes(points: Column) -> Column:
    """Return the sorted slopes between all pairs of `points`.

    A zero slope is added so that a single jump is not treated as a trend.
    """

    def slopes_to_preceding(point: Column, index: Column) -> Column:
        return transform(
            F.slice(points, 1, index),
            lambda other: (point["level"] - other["level"])
            / (point["day"] - other["day"]),
        )

    return sort_array(
        array_append(flatten(transform(points, slopes_to_preceding)), 0.0)
    )


def _median_toward_zero(slopes: Column) -> Column:
    """Return the median of sorted `slopes`, using the middle value nearer 0 for even lengths."""
    lower, upper = (slopes[shiftright(size(slopes) - offset, 1)] for offset in (1, 0))
    return when(F.abs(lower) < F.abs(upper), lower).otherwise(upper)


def follower_forecast(
    metrics: DataFrame,
    cutoff: date | None = None,
    horizon_days: int = 7,
    history_days: int = 28,
) -> DataFrame:
    """Return predicted and actual daily followers for each app with a follower count on `cutoff`.

    The forecast extrapolates the app's compound growth rate, estimated as the median rate over all
    pairs of days (the Theil-Sen slope) with outliers excluded. `history_days` is the length of the
    training window ending at `cutoff`; shorter windows adapt faster and longer ones are more stable.
    Rows after `cutoff`, which defaults to today in UTC, are used only for `actual_followers`.
    """
    if min(horizon_days, history_days) < 1:
        raise ValueError("horizon_days and history_days must be at least 1")
    cutoff = day_or_today(cutoff)
    in_range = col("scrape_date").between(
        cutoff - timedelta(days=history_days - 1), cutoff + timedelta(days=horizon_days)
    )
    followers = col("current_followers")
    day = col("day")
    level = col("level")
    # The lower median is an observed value, so at least one row always passes the outlier filter.
    median_level = percentile_approx(level, 0.5).over(Window.partitionBy("app_id"))
    series = (
        get_daily_followers(metrics.filter(in_range))
        .filter(followers >= 0)
        .withColumn("day", datediff("scrape_date", lit(cutoff)))
        .withColumn("level", when(day <= 0, log1p(followers)))
        .withColumn(
            "sound_day",
            when(F.abs(level - median_level) < math.log(OUTLIER_FACTOR), day),
        )
    )
    per_app = series.groupBy("app_id").agg(
        bool_or(day == 0).alias("is_current"),
        F.max("sound_day").alias("last_day"),
        max_by(level, "sound_day").alias("last_level"),
        collect_list(when(isnotnull("sound_day"), struct(day, level))).alias("points"),
        array(
            *(
                F.max(when(day == offset + 1, followers))
                for offset in range(horizon_days)
            )
        ).alias("actuals"),
    )
    days_ahead = col("place") + 1
    predicted = expm1(
        col("last_level") + col("growth") * (days_ahead - col("last_day"))
    )
    return (
        per_app.filter("is_current")
        .withColumn("slopes", evaluate_once(_sorted_pairwise_slopes(col("points"))))
        .withColumn("growth", _median_toward_zero(col("slopes")))
        .select("*", posexplode("actuals").alias("place", "actual_followers"))
        .select(
            "app_id",
            date_add(lit(cutoff), days_ahead).alias("forecast_date"),
            "actual_followers",
            rint(greatest(predicted, lit(0.0))).alias("predicted_followers"),
        )
    )

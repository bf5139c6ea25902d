"""Change point detection on each app's follower growth rate.

Each row compares the mean growth rate of the steps before it with that of the steps after it, as
in Eichinger and Kirch, "A MOSUM procedure for the estimation of multiple random change points"
(2018). A short window detects abrupt changes, and a long window detects small but sustained ones
in between. All windows are partitioned by app, so they need only a single shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    get,
    greatest,
    lag,
    lead,
    least,
    log,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from apptally.operators.daily import app_history_window, get_daily_followers

# A count this many times above or below the rolling median is treated as an extraction error.
OUTLIER_FACTOR = 10
_NEIGHBOUR_ROWS = 3


def follower_trend_breaks(
    metrics: DataFrame,
    short_steps: int = 7,
    long_steps: int = 28,
    min_score: float = 5.0,
    min_change: float = 0.25,
) -> DataFrame:
    """Split each app's history at its change points and return one row per trend segment.

    `pace` is the compound growth rate in percent per day. A row is a change point if the rates on
    either side differ by at least `min_score` standard errors and by the fraction `min_change`,
    and no nearby row scores higher. It needs at least `short_steps` steps on each side. A change
    point's row ends one segment and starts the next.
    """
    history_window = app_history_window()
    series = _add_running_sums(_build_clean_log_series(metrics))
    for name, steps in ("sharp", short_steps), ("mild", long_steps):
        series = series.withColumn(
            name, _change_point_score(steps, short_steps, min_change)
        )
    sharp_peak = _local_peak_score("sharp", short_steps, min_score)
    no_sharp_change = (
        F.max("sharp").over(history_window.rowsBetween(-long_steps, long_steps))
        < min_score
    )
    break_score = when(
        no_sharp_change, _local_peak_score("mild", long_steps, min_score)
    ).otherwise(sharp_peak)
    is_endpoint = (
        lag("level").over(history_window).isNull()
        | lead("level").over(history_window).isNull()
    )
    scored = series.withColumns({"break_score": break_score, "is_end": is_endpoint})
    return _build_trend_segments(
        scored.filter(col("is_end") | col("break_score").isNotNull())
    )


def _build_clean_log_series(metrics: DataFrame) -> DataFrame:
    """Return daily rows with log followers as `level`, excluding zeros and outliers."""
    offsets = range(-_NEIGHBOUR_ROWS, _NEIGHBOUR_ROWS + 1)
    window_levels = array(
        *(lag("level", offset).over(app_history_window()) for offset in offsets)
    )
    median = get("around", ((array_size("around") - 1) / 2).cast("int"))
    return (
        get_daily_followers(metrics)
        .filter(col("current_followers") > 0)
        .withColumn("level", log("current_followers"))
        .withColumn("around", sort_array(array_compact(window_levels)))
        .filter(F.abs(col("level") - median) < math.log(OUTLIER_FACTOR))
        .drop("around")
    )


def _add_running_sums(series: DataFrame) -> DataFrame:
    """Add the count, sum and sum of squares of the per-step growth rates.

    `so_far` holds the running totals and `in_all` the totals over the app's full history.
    """
    history_window = app_history_window()
    days = datediff("scrape_date", lag("scrape_date").over(history_window))
    rate = col("step")
    aggregates = {
        "steps": count(rate),
        "total": F.sum(rate),
        "squares": F.sum(rate * rate),
    }
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def aggregate_over(window: WindowSpec) -> Column:
        return struct(
            *(
                zeroifnull(agg.over(window)).alias(name)
                for name, agg in aggregates.items()
            )
        )

    with_rates = series.withColumn(
        "step", (col("level") - lag("level").over(history_window)) / days
    )
    return with_rates.withColumns(
        {
            "so_far": aggregate_over(history_window),
            "in_all": aggregate_over(full_window),
        }
    )


def _change_point_score(steps: int, min_steps: int, min_change: float) -> Column:
    """Return the change in growth rate in standard errors, using up to `steps` steps on each side.

    The score is 0 if the relative change is below `min_change` or either side has fewer than
    `min_steps` steps.
    """

    def sums_before_and_after(name: str) -> tuple[Column, Column]:
        current = col("so_far")[name]
        start = zeroifnull(lag(current, steps).over(app_history_window()))
        end = coalesce(
            lead(current, steps).over(app_history_window()), col("in_all")[name]
        )
        return current - start, end - current

    sizes = sums_before_and_after("steps")
    totals = sums_before_and_after("total")
    mean_before, mean_after = map(try_divide, totals, sizes)
    residual_sum_squares = F.abs(
        sum(sums_before_and_after("squares"))
        - mean_before * totals[0]
        - mean_after * totals[1]
    )
    # Follower counts are integers, so even a noise-free series has a rounding error of up to 0.5.
    variance = residual_sum_squares / (sum(sizes) - 2) + F.pow(
        0.5 / col("current_followers"), 2
    )
    change = F.abs(mean_after - mean_before)
    meets_min_change = change >= min_change * greatest(
        F.abs(mean_before), F.abs(mean_after)
    )
    score = change / sqrt(variance * (1 / sizes[0] + 1 / sizes[1]))
    return when((least(*sizes) >= min_steps) & meets_min_change, score).otherwise(0.0)


def _local_peak_score(score_column: str, steps: int, min_score: float) -> Column:
    """Return the score if it reaches `min_score` and is the maximum within `steps` rows, else null."""
    score = col(score_column)
    max_before = F.max(score).over(app_history_window().rowsBetween(-steps, -1))
    max_after = F.max(score).over(app_history_window().rowsBetween(1, steps))
    return when(
        (score >= min_score) & (score > max_before) & (score >= max_after), score
    )


def _build_trend_segments(boundaries: DataFrame) -> DataFrame:
    """Return one row per segment between an app's consecutive endpoints and change points."""
    history_window = app_history_window()

    def end_value(name: str) -> Column:
        return coalesce(lead(name).over(history_window), name)

    days = datediff(end_value("scrape_date"), "scrape_date")
    segments = boundaries.withColumns(
        {
            "stretch_no": row_number().over(history_window),
            "end_date": end_value("scrape_date"),
            "end_followers": end_value("current_followers"),
            "pace": expm1(try_divide(end_value("level") - col("level"), days)) * 100,
        }
    )
    return segments.filter(col("pace").isNotNull() | (col("stretch_no") == 1)).select(
        "app_id",
        "stretch_no",
        col("scrape_date").alias("start_date"),
        "end_date",
        col("current_followers").alias("start_followers"),
        "end_followers",
        "pace",
        lag("pace").over(history_window).alias("previous_pace"),
        "break_score",
    )

"""Review trends: recent satisfaction rates and review bomb detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, row_number, struct, unix_date, when

from apptally.analytics.reports import positive_percentage
from apptally.functions.numbers import percentage
from apptally.operators.daily import app_history_window, get_daily_rows
from apptally.schema import KEY_COLUMNS

_REVIEW_COLUMNS = ["positive_reviews", "negative_reviews"]


def _get_daily_reviews(metrics: DataFrame) -> DataFrame:
    return (
        get_daily_rows(metrics)
        .select(*KEY_COLUMNS, *_REVIEW_COLUMNS)
        .dropna(subset=_REVIEW_COLUMNS)
    )


def recent_review_rate(metrics: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compute recent and lifetime satisfaction rates for each app and day.

    Recent reviews are those added since the baseline, which is the app's latest row at least
    `lookback_days` earlier.
    """
    baseline_window = (
        Window.partitionBy("app_id")
        .orderBy(unix_date("scrape_date"))
        .rangeBetween(Window.unboundedPreceding, -lookback_days)
    )
    positive_delta = col("new_positive")
    negative_delta = col("new_negative")
    has_valid_deltas = (positive_delta >= 0) & (negative_delta >= 0)
    recent_rate = when(
        has_valid_deltas, percentage(positive_delta, positive_delta + negative_delta)
    )
    return (
        _get_daily_reviews(metrics)
        .withColumn(
            "base", last(struct("scrape_date", *_REVIEW_COLUMNS)).over(baseline_window)
        )
        .select(
            *KEY_COLUMNS,
            col("base.scrape_date").alias("base_date"),
            (col("positive_reviews") - col("base.positive_reviews")).alias(
                "new_positive"
            ),
            (col("negative_reviews") - col("base.negative_reviews")).alias(
                "new_negative"
            ),
            positive_percentage().alias("lifetime_rate"),
        )
        .withColumn("recent_rate", recent_rate)
    )


def review_bombs(metrics: DataFrame, min_negative: int = 50) -> DataFrame:
    """Find runs of negative review spikes that start while an app's reviews are mostly positive.

    The delta between consecutive daily rows is a spike if it adds at least `min_negative` negative
    reviews, and more negative than positive ones.
    """
    app_window = app_history_window()
    deltas = (
        _get_daily_reviews(metrics)
        .withColumn(
            "start", lag(struct("scrape_date", *_REVIEW_COLUMNS)).over(app_window)
        )
        .withColumn("step_no", row_number().over(app_window))
        .withColumn("positive", col("positive_reviews") - col("start.positive_reviews"))
        .withColumn("negative", col("negative_reviews") - col("start.negative_reviews"))
    )
    negative_delta = col("negative")
    spikes = deltas.filter(
        (negative_delta >= min_negative) & (negative_delta > col("positive"))
    )
    # Gaps and islands: consecutive spikes share the same difference between the two row numbers.
    return (
        spikes.withColumn("episode", col("step_no") - row_number().over(app_window))
        .groupBy("app_id", "episode")
        .agg(
            F.min("start").alias("start"),
            F.max("scrape_date").alias("end_date"),
            F.sum("positive").alias("new_positive"),
            F.sum("negative").alias("new_negative"),
        )
        .filter(col("start.positive_reviews") > col("start.negative_reviews"))
        .select(
            "app_id",
            col("start.scrape_date").alias("start_date"),
            "end_date",
            "new_positive",
            "new_negative",
        )
    )

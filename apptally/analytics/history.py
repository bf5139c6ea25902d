"""Per-app history: current state, title versions, forward-filled series and monthly rollups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_from_unix_date,
    dayofmonth,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
)

from apptally.functions.aggregates import last_non_null
from apptally.functions.text import is_known_title
from apptally.operators.daily import app_history_window, get_daily_rows
from apptally.schema import COUNT_COLUMNS, KEY_COLUMNS

_MONTH_END_COLUMNS = ("last_followers", "last_positive", "last_negative", "last_owners")


def current_app_state(metrics: DataFrame) -> DataFrame:
    """Return each app's last known value per field, so a failed fetch does not null out data."""
    title = col("title_name")
    return (
        metrics.dropna(subset=["app_id", "scraped_at"])
        .withColumn("title_name", when(is_known_title(title), title))
        .groupBy("app_id")
        .agg(
            *(
                last_non_null(name, "scraped_at").alias(name)
                for name in ("title_name", *COUNT_COLUMNS)
            ),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
    )


def title_history(metrics: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of app titles, each version valid until the next one starts.

    Days without a title do not end a version. Reverting to an earlier title starts a new version.
    """
    app_window = app_history_window()
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    title = col("title_name")
    numbered_days = (
        get_daily_rows(metrics)
        .filter(is_known_title(title))
        .select(
            *KEY_COLUMNS,
            title,
            row_number().over(app_window).alias("day_no"),
            count("*").over(app_window.rowsBetween(*unbounded_frame)).alias("days"),
            lag(title).over(app_window).alias("title_before"),
        )
    )
    next_day_no = coalesce(lead("day_no").over(app_window), col("days") + 1)
    return numbered_days.filter(~title.eqNullSafe(col("title_before"))).select(
        "app_id",
        row_number().over(app_window).alias("version_no"),
        title,
        col("scrape_date").alias("valid_from"),
        lead("scrape_date").over(app_window).alias("valid_to"),
        (next_day_no - col("day_no")).alias("days_seen"),
    )


def daily_series_filled(metrics: DataFrame) -> DataFrame:
    """Return every date from an app's first row to its last, forward-filling each count column."""
    app_window = app_history_window()
    day = col("scrape_date")
    filled_intervals = get_daily_rows(metrics).select(
        "app_id",
        unix_date(day).alias("first"),
        unix_date(coalesce(lead(day).over(app_window) - 1, day)).alias("last"),
        *(
            last(name, ignorenulls=True).over(app_window).alias(name)
            for name in COUNT_COLUMNS
        ),
    )
    return filled_intervals.withColumn(
        "day", explode(sequence("first", "last"))
    ).select(
        "app_id",
        date_from_unix_date("day").alias("scrape_date"),
        (col("day") == col("first")).alias("is_observed"),
        *COUNT_COLUMNS,
    )


def day_of_month_bit(day: Column) -> Column:
    """Return the bit flag for the day of the month: 1 for the 1st, 2 for the 2nd, 4 for the 3rd."""
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def build_monthly_rollup(metrics: DataFrame) -> DataFrame:
    """Aggregate min, max and mean followers and each count's last non-null value per app and month.

    `day_bits` is a bitmask of the days of the month included in the aggregates.
    """
    return (
        get_daily_rows(metrics)
        .groupBy("app_id", trunc("scrape_date", "month").alias("month_start"))
        .agg(
            count("*").alias("days_seen"),
            F.min("current_followers").alias("min_followers"),
            F.max("current_followers").alias("max_followers"),
            avg("current_followers").alias("avg_followers"),
            *(
                max_by(count_column, _date_if_not_null(count_column)).alias(name)
                for count_column, name in zip(COUNT_COLUMNS, _MONTH_END_COLUMNS)
            ),
            bit_or(day_of_month_bit(col("scrape_date"))).alias("day_bits"),
        )
    )


def _date_if_not_null(column_name: str) -> Column:
    return when(col(column_name).isNotNull(), col("scrape_date"))

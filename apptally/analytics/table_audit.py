"""Data quality checks for the daily table, which enforces no constraints itself."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_multiply,
    when,
)

from apptally.functions.literals import (
    date_literal,
    collect_distinct_strings,
    is_in_null_safe,
)
from apptally.functions.text import is_known_title
from apptally.functions.times import day_or_today, utc_date
from apptally.operators.daily import (
    app_history_window,
    get_daily_rows,
    has_any_count,
    has_key,
)
from apptally.operators.pages import extract_observations, to_metric_rows
from apptally.schema import COUNT_COLUMNS, EXTRACTED_FIELDS, KEY_COLUMNS
from apptally.scratch import checkpoint_with_metrics


def audit_data_quality(metrics: DataFrame) -> DataFrame:
    """Count rows, apps, duplicate keys and each type of defect per date, including null dates."""
    defects = {
        "missing_id": col("app_id").isNull(),
        "missing_time": col("scraped_at").isNull(),
        "wrong_date": utc_date(col("scraped_at")) != col("scrape_date"),
        "no_title": ~is_known_title(col("title_name")),
        "no_counts": ~has_any_count(),
        "some_counts": has_any_count() & greatest(*map(isnull, COUNT_COLUMNS)),
    }
    counts_per_key = metrics.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("rows"),
        *(count_if(condition).alias(name) for name, condition in defects.items()),
    )
    return counts_per_key.groupBy("scrape_date").agg(
        F.sum("rows").alias("row_count"),
        count("app_id").alias("apps"),
        count_if(col("app_id").isNotNull() & (col("rows") > 1)).alias("repeated_keys"),
        *(F.sum(name).alias(name) for name in defects),
    )


def scrape_gaps(metrics: DataFrame, today: date | None = None) -> DataFrame:
    """Return the date ranges with no rows between each app's first scrape date and `today`."""
    last_day = date_literal(day_or_today(today))
    app_dates = (
        metrics.filter(has_key() & (col("scrape_date") <= last_day))
        .select(*KEY_COLUMNS)
        .distinct()
    )
    gaps = app_dates.select(
        "app_id",
        date_add("scrape_date", 1).alias("gap_start"),
        coalesce(lead("scrape_date").over(app_history_window()) - 1, last_day).alias(
            "gap_end"
        ),
    )
    return gaps.withColumns(
        {
            "missing_days": datediff("gap_end", "gap_start") + 1,
            "is_open": col("gap_end") == last_day,
        }
    ).filter(col("missing_days") > 0)


def count_spikes(metrics: DataFrame, factor: int = 100) -> DataFrame:
    """Return counts at least `factor` times above or below both the previous and next values.

    These are likely extraction errors. Nulls, zeros and missing days are skipped when looking up
    the adjacent values.
    """

    def exceeds_by_factor(large: Column, small: Column) -> Column:
        return large >= try_multiply(small, lit(factor))

    series_window = Window.partitionBy("app_id", "field").orderBy("scrape_date")
    value = col("count_value")
    previous_value = col("previous_value")
    next_value = col("next_value")
    direction = when(
        exceeds_by_factor(value, previous_value) & exceeds_by_factor(value, next_value),
        "up",
    ).when(
        exceeds_by_factor(previous_value, value) & exceeds_by_factor(next_value, value),
        "down",
    )
    return (
        get_daily_rows(metrics)
        .unpivot(list(KEY_COLUMNS), list(COUNT_COLUMNS), "field", "count_value")
        .filter(value > 0)
        .withColumn("previous_value", lag(value).over(series_window))
        .withColumn("next_value", lead(value).over(series_window))
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
    )


def reconcile(pages: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare the table with the archived pages by key, for the dates that have archived pages.

    The `verdict` column is `not_stored`, `no_page`, `same` or `differs`.
    """

    def select_for_comparison(daily: DataFrame, name: str) -> DataFrame:
        scraped_at = col("scraped_at").alias(f"{name}_at")
        return daily.select(
            *KEY_COLUMNS, struct(*EXTRACTED_FIELDS).alias(name), scraped_at
        )

    page_rows, stats = checkpoint_with_metrics(
        get_daily_rows(to_metric_rows(extract_observations(pages))),
        days=collect_distinct_strings("scrape_date"),
    )
    stored_rows = get_daily_rows(
        metrics.filter(is_in_null_safe("scrape_date", stats["days"]))
    )
    verdict = (
        when(col("stored").isNull(), "not_stored")
        .when(col("page").isNull(), "no_page")
        .when(col("page") == col("stored"), "same")
        .otherwise("differs")
    )
    joined = select_for_comparison(page_rows, "page").join(
        select_for_comparison(stored_rows, "stored"), list(KEY_COLUMNS), "full"
    )
    return joined.select(*KEY_COLUMNS, verdict.alias("verdict"), "page_at", "stored_at")

"""Collector health metrics derived from the stored pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from apptally.functions.times import utc_date
from apptally.operators.catalog import get_valid_entries
from apptally.operators.pages import (
    PAGE_ERRORS,
    accepted,
    extract_observations,
    fetch_error,
    classify_page_errors,
)
from apptally.schema import COUNT_COLUMNS


def _add_fetch_date(pages: DataFrame) -> DataFrame:
    return pages.withColumn("fetch_date", utc_date(col("fetched_at")))


def run_summary(docs: DataFrame, watchlist: DataFrame, pages: DataFrame) -> DataFrame:
    """Return a single row of run totals.

    Counts valid catalog ids, watchlist entries, watchlist entries with an accepted page, and the
    accepted pages of watchlisted apps.
    """
    request_counts = watchlist.groupBy("app_id").agg(count("*").alias("requested"))
    accepted_pages = pages.filter(fetch_error().isNull())
    record_counts = accepted_pages.groupBy("app_id").agg(count("*").alias("records"))
    per_app = request_counts.join(record_counts, "app_id", "left").withColumn(
        "succeeded", when(col("records").isNotNull(), col("requested"))
    )
    valid_entries = get_valid_entries(docs).select(lit(1).alias("valid_ids"))
    summary_columns = ("valid_ids", "requested", "succeeded", "records")
    return valid_entries.unionByName(per_app, allowMissingColumns=True).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in summary_columns)
    )


def compute_daily_fetch_health(pages: DataFrame) -> DataFrame:
    """Count pages by outcome, and attempted and successful apps, per UTC fetch date.

    Pages with a null fetch date form their own group.
    """
    error = col("error")
    per_app = (
        _add_fetch_date(classify_page_errors(pages))
        .groupBy("fetch_date", "app_id")
        .agg(
            count("*").alias("pages"),
            count_if(error.isNull()).alias("usable"),
            *(count_if(error == name).alias(name) for name in PAGE_ERRORS),
        )
    )
    return per_app.groupBy("fetch_date").agg(
        *(F.sum(name).alias(name) for name in ("pages", "usable", *PAGE_ERRORS)),
        count("app_id").alias("apps_tried"),
        count(when(col("usable") > 0, col("app_id"))).alias("apps_succeeded"),
    )


def build_refetch_queue(pages: DataFrame) -> DataFrame:
    """Return each app and UTC date for which every fetch failed, with the latest failure."""
    classified_pages = classify_page_errors(
        pages.dropna(subset=["app_id", "fetched_at"])
    )
    attempts = classified_pages.groupBy("app_id", "fetched_at").agg(
        every(col("error").isNotNull()).alias("failed"),
        F.max(struct("fetched_at", "snapshot_id", "status", "error")).alias("last"),
    )
    return (
        _add_fetch_date(attempts)
        .groupBy("app_id", "fetch_date")
        .agg(
            every("failed").alias("failed"),
            count("*").alias("attempts"),
            F.max("last").alias("last"),
        )
        .filter("failed")
        .select(
            "app_id",
            "fetch_date",
            "attempts",
            col("last.fetched_at").alias("last_fetched_at"),
            col("last.status").alias("last_status"),
            col("last.error").alias("last_error"),
        )
    )


def detect_fill_rate_drift(
    pages: DataFrame, baseline_days: int = 7, threshold_percent: int = 80
) -> DataFrame:
    """Compare each count column's daily fill rate on usable pages with a trailing baseline.

    A rate below `threshold_percent` of the baseline is flagged as drift, which likely means the
    page layout has changed.
    """
    usable_pages = accepted(extract_observations(pages, drop_blocked=True))
    daily_counts = (
        _add_fetch_date(usable_pages)
        .groupBy("fetch_date")
        .agg(
            count("*").alias("pages"),
            *(count(name).alias(name) for name in COUNT_COLUMNS),
        )
        .unpivot(["fetch_date", "pages"], list(COUNT_COLUMNS), "field", "filled")
    )
    baseline_window = (
        Window.partitionBy("field")
        .orderBy(unix_date("fetch_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_pages, baseline_filled = (
        F.sum(name).over(baseline_window) for name in ("pages", "filled")
    )
    # Cross-multiply to compare the rates exactly. Use decimals, as the products can exceed 64 bits.
    scaled_rate = col("filled").cast("decimal(19)") * baseline_pages * 100
    scaled_threshold = (
        baseline_filled.cast("decimal(19)") * col("pages") * threshold_percent
    )
    return daily_counts.select(
        "fetch_date",
        "field",
        "pages",
        "filled",
        (col("filled") / col("pages")).alias("fill_rate"),
        (baseline_filled / baseline_pages).alias("baseline_rate"),
        coalesce(scaled_rate < scaled_threshold, lit(False)).alias("is_drift"),
    )

"""Queries that run an end-to-end job against a sandbox copy of the daily table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apptally.plans import ingest, maintain, publish
from apptally.queries.common_sql import DAILY_ROWS, METRIC_COLUMNS_SQL, HAS_KEY, TODAY
from apptally.queries.dataset import EXPORT_DAY, Sandbox, documents, table


def _read_docs_and_pages(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return documents(spark, folder, "catalog_docs"), documents(
        spark, folder, "page_snapshots"
    )


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and upsert the pages of all catalog apps and return the daily table."""
    sandbox = Sandbox(spark)
    daily_table = sandbox.daily_table(folder)
    ingest.ingest_batch(
        *_read_docs_and_pages(spark, folder),
        daily_table,
        sandbox.path("rejected_pages"),
    )
    return daily_table.read()


def ingest_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the watchlist apps and return the upserted keys with their stored values."""
    docs_df, pages_df = _read_docs_and_pages(spark, folder)
    daily_table = Sandbox(spark).daily_table(folder)
    _, merged_keys_df = ingest.ingest_watchlist(
        docs_df, table(spark, folder, "watchlist"), pages_df, daily_table
    )
    return merged_keys_df


def ingest_current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the apps in the latest catalog download and return the outcome for each app."""
    daily_table = Sandbox(spark).daily_table(folder)
    _, outcomes_df = ingest.ingest_current_catalog(
        *_read_docs_and_pages(spark, folder), daily_table
    )
    return outcomes_df


def ingest_and_report(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Ingest the pages, publish the view and all four reports, and return the follower trend."""
    sandbox = Sandbox(spark)
    _, reports = publish.ingest_and_report(
        *_read_docs_and_pages(spark, folder),
        sandbox.daily_table(folder),
        sandbox.path("reports"),
        day,
    )
    return reports["follower_trend"]


def metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the partitioned, clustered and labelled daily table, populate it and read it back."""
    return Sandbox(spark).daily_table(folder).read()


METRICS_TABLE_SQL = f"SELECT {METRIC_COLUMNS_SQL} FROM app_metrics"


def delete_day(spark: SparkSession, folder: str, day: date = EXPORT_DAY) -> DataFrame:
    """Delete the partition for `day` and return the daily table."""
    daily_table = Sandbox(spark).daily_table(folder)
    maintain.delete_day(daily_table, day)
    return daily_table.read()


DELETE_DAY_SQL = f"{METRICS_TABLE_SQL} WHERE scrape_date IS DISTINCT FROM {TODAY}"


def expire_partitions(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Drop partitions past the 365-day retention period and return the daily table."""
    daily_table = Sandbox(spark).daily_table(folder)
    maintain.drop_expired_partitions(daily_table, day)
    return daily_table.read()


EXPIRE_PARTITIONS_SQL = f"""
{METRICS_TABLE_SQL} WHERE scrape_date IS NULL OR scrape_date > {TODAY} - 365
"""


def reload_day(spark: SparkSession, folder: str, day: date = EXPORT_DAY) -> DataFrame:
    """Overwrite `day` with rows re-extracted from its pages and return the daily table."""
    daily_table = Sandbox(spark).daily_table(folder)
    maintain.reload_day(documents(spark, folder, "page_snapshots"), daily_table, day)
    return daily_table.read()


def backfill_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill null counts from the archived pages and return the daily table."""
    daily_table = Sandbox(spark).daily_table(folder)
    maintain.backfill_missing_counts(
        documents(spark, folder, "page_snapshots"), daily_table
    )
    return daily_table.read()


def compact_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the daily table with only the latest row per key and return it."""
    daily_table = Sandbox(spark).daily_table(folder)
    maintain.compact(daily_table)
    return daily_table.read()


COMPACT_METRICS_SQL = f"""
SELECT * FROM {DAILY_ROWS} UNION ALL {METRICS_TABLE_SQL} WHERE NOT ({HAS_KEY})
"""


def monthly_app_rollup(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Write one row per app and month to a separate rollup table and read it back."""
    rollup_table = Sandbox(spark).empty_table("monthly_rollup", maintain.MONTHLY_ROLLUP)
    maintain.roll_up_months(table(spark, folder, "app_metrics"), rollup_table, day)
    return rollup_table.read().drop("day_bits")


MONTHLY_APP_ROLLUP_SQL = f"""
SELECT app_id, date_trunc('month', scrape_date)::DATE AS month_start, count(*) AS days_seen,
    min(current_followers) AS min_followers, max(current_followers) AS max_followers,
    avg(current_followers) AS avg_followers,
    arg_max(current_followers, scrape_date) AS last_followers,
    arg_max(positive_reviews, scrape_date) AS last_positive,
    arg_max(negative_reviews, scrape_date) AS last_negative,
    arg_max(owner_estimation, scrape_date) AS last_owners
FROM {DAILY_ROWS} GROUP BY ALL
"""

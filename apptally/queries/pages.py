"""Queries over page snapshots. Few have reference SQL, since SQL cannot parse nested HTML."""

from pyspark.sql import DataFrame, SparkSession

from apptally.analytics import collection, layouts
from apptally.operators import pages
from apptally.operators.skew import IdSet
from apptally.plans import collect
from apptally.queries.common_sql import IS_CHALLENGE, WHITESPACE_CHARS, VALID_ENTRIES
from apptally.queries.dataset import Sandbox, documents, table
from apptally.schema import COUNT_COLUMN_BY_TEXT_COLUMN
from apptally.sources.record_json import read_records


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return documents(spark, folder, "page_snapshots")


def _extract_page_fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return pages.extract_fields(_pages(spark, folder).drop("status"), fields)


def page_snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page snapshots with their declared schema."""
    return table(spark, folder, "page_snapshots")


PAGE_SNAPSHOT_SCAN_SQL = (
    "SELECT snapshot_id, app_id, fetched_at, status, html FROM page_snapshots"
)


def select_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Filter pages to the apps on the watchlist, without duplicating rows."""
    return IdSet.of(table(spark, folder, "watchlist")).keep(
        table(spark, folder, "page_snapshots")
    )


SELECT_APPS_SQL = (
    f"{PAGE_SNAPSHOT_SCAN_SQL} WHERE app_id IN (SELECT app_id FROM watchlist)"
)


def challenge_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag pages that contain a bot challenge phrase."""
    flag = pages.is_challenge().alias("is_challenge")
    return page_snapshot_scan(spark, folder).select(
        "snapshot_id", "app_id", "fetched_at", flag
    )


CHALLENGE_FLAG_SQL = f"""
SELECT snapshot_id, app_id, fetched_at, {IS_CHALLENGE} AS is_challenge FROM page_snapshots
"""


def extract_title(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title from every page, regardless of HTTP status."""
    return _extract_page_fields(spark, folder, "title_name")


def extract_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the follower count from every page, regardless of HTTP status."""
    return _extract_page_fields(spark, folder, "current_followers")


def extract_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Extract positive and negative review counts from every page, regardless of HTTP status."""
    return _extract_page_fields(spark, folder, "positive_reviews", "negative_reviews")


def extract_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's owner estimate without its error margin, regardless of HTTP status."""
    return _extract_page_fields(spark, folder, "owner_estimation")


def extract_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and four counts from each page, or report its error."""
    return pages.extract_observations(_pages(spark, folder)).drop("status")


def accepted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observations that are valid for saving: those with an app ID and no error."""
    return pages.accepted(extract_observations(spark, folder))


def extraction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the pages that yield no valid record, including bot challenges."""
    failed_df = collect.quarantine_pages(
        _pages(spark, folder), Sandbox(spark).path("quarantine")
    )
    return failed_df.drop("html")


def collect_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the watchlist's pages as JSON records and read back the accepted ones."""
    sandbox = Sandbox(spark)
    records_path = sandbox.path("records")
    errors_path = sandbox.path("errors")
    watchlist_df = table(spark, folder, "watchlist")
    collect.collect_records(
        watchlist_df, _pages(spark, folder), records_path, errors_path
    )
    return read_records(spark, records_path)


def normalize_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse display-formatted counts into integers."""
    return pages.normalize_counts(
        documents(spark, folder, "field_texts"), COUNT_COLUMN_BY_TEXT_COLUMN
    )


def _displayed_count_sql(text: str, alias: str) -> str:
    value_sql = f"""try_cast(replace(regexp_extract({text}, '[0-9.,]+'), ',', '') AS DOUBLE)
        * CASE lower(regexp_extract({text}, '[0-9.,]+[{WHITESPACE_CHARS}]*([KMBkmb]?)', 1))
            WHEN 'k' THEN 1e3 WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 ELSE 1 END"""
    return f"try_cast(trunc({value_sql}) AS BIGINT) AS {alias}"


NORMALIZE_COUNTS_SQL = f"""
SELECT capture_id, app_id,
    {", ".join(_displayed_count_sql(text, count) for text, count in COUNT_COLUMN_BY_TEXT_COLUMN.items())}
FROM field_texts
"""


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count a run's valid catalog IDs, requested IDs, successes and records."""
    return collection.run_summary(
        documents(spark, folder, "catalog_docs"),
        table(spark, folder, "watchlist"),
        table(spark, folder, "page_snapshots"),
    )


RUN_SUMMARY_SQL = f"""
WITH accepted AS (
    SELECT app_id FROM page_snapshots WHERE fetched_at IS NOT NULL AND status = 200 AND html <> ''
)
SELECT (SELECT count(*) FROM {VALID_ENTRIES}) AS valid_ids,
    (SELECT count(*) FROM watchlist) AS requested,
    (SELECT count(*) FROM watchlist SEMI JOIN accepted USING (app_id)) AS succeeded,
    (SELECT count(*) FROM accepted SEMI JOIN watchlist USING (app_id)) AS records
"""


def fetch_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of pages by outcome and of apps attempted and successfully fetched."""
    return collection.compute_daily_fetch_health(_pages(spark, folder))


def refetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (app, day) pairs for which every fetch failed."""
    return collection.build_refetch_queue(_pages(spark, folder))


def field_fill_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily fill rate of each count column and flag sudden drops."""
    return collection.detect_fill_rate_drift(_pages(spark, folder))


def page_layout_members(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each non-empty page to a layout cluster."""
    return layouts.cluster_page_layouts(_pages(spark, folder))


def page_layout_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the page layout clusters, showing which ones the extraction rules miss."""
    return layouts.summarize_layouts(page_layout_members(spark, folder))

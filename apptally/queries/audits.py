"""Data quality queries for the daily table and its inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apptally.analytics import input_audit, table_audit
from apptally.queries.common_sql import (
    DAILY_ROWS,
    COUNT_COLUMNS_SQL,
    HAS_KEY,
    TODAY,
    VALID_ENTRIES,
    utc_date_sql,
)
from apptally.queries.dataset import EXPORT_DAY, documents, table
from apptally.queries.records import ACCEPTED_RECORDS
from apptally.schema import COUNT_COLUMN_BY_TEXT_COLUMN


def metrics_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys, missing ids, empty rows and date mismatches per scrape date."""
    return table_audit.audit_data_quality(table(spark, folder, "app_metrics"))


METRICS_QUALITY_AUDIT_SQL = f"""
SELECT scrape_date, count(*) AS row_count, count(DISTINCT app_id) AS apps,
    count(DISTINCT app_id) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (app_id IS NULL) AS missing_id,
    count(*) FILTER (scraped_at IS NULL) AS missing_time,
    count(*) FILTER ({utc_date_sql("scraped_at")} <> scrape_date) AS wrong_date,
    count(*) FILTER (coalesce(title_name, '') IN ('', 'N/A')) AS no_title,
    count(*) FILTER (known = 0) AS no_counts, count(*) FILTER (known IN (1, 2, 3)) AS some_counts
FROM (
    SELECT *, list_count([{COUNT_COLUMNS_SQL}]) AS known,
        count(*) OVER (PARTITION BY app_id, scrape_date) AS copies
    FROM app_metrics
) GROUP BY scrape_date
"""


def scrape_gaps(spark: SparkSession, folder: str, day: date = EXPORT_DAY) -> DataFrame:
    """Find the date ranges missing from each app's time series, up to and including `day`."""
    return table_audit.scrape_gaps(table(spark, folder, "app_metrics"), day)


SCRAPE_GAPS_SQL = f"""
SELECT app_id, scrape_date + 1 AS gap_start,
    lead(scrape_date, 1, {TODAY} + 1) OVER (PARTITION BY app_id ORDER BY scrape_date) - 1
        AS gap_end,
    (gap_end - scrape_date)::INT AS missing_days, gap_end = {TODAY} AS is_open
FROM (SELECT DISTINCT app_id, scrape_date FROM app_metrics WHERE {HAS_KEY})
WHERE scrape_date <= {TODAY} QUALIFY missing_days > 0
"""


def count_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely parsing errors: counts at least 100x above or below both adjacent values."""
    return table_audit.count_spikes(table(spark, folder, "app_metrics"))


COUNT_SPIKES_SQL = f"""
SELECT app_id, scrape_date, field, count_value,
    lag(count_value) OVER series AS previous_value, lead(count_value) OVER series AS next_value,
    CASE WHEN count_value // 100 >= previous_value AND count_value // 100 >= next_value THEN 'up'
        WHEN previous_value // 100 >= count_value AND next_value // 100 >= count_value THEN 'down'
    END AS direction
FROM {DAILY_ROWS} UNPIVOT (count_value FOR field IN ({COUNT_COLUMNS_SQL})) WHERE count_value > 0
WINDOW series AS (PARTITION BY app_id, field ORDER BY scrape_date) QUALIFY direction IS NOT NULL
"""


def reconcile_pages_with_table(spark: SparkSession, folder: str) -> DataFrame:
    """Find lost or stale writes by comparing the daily table with the archived pages."""
    pages = documents(spark, folder, "page_snapshots")
    return table_audit.reconcile(pages, table(spark, folder, "app_metrics"))


def watchlist_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag watchlist entries that are null, duplicate, unknown, never fetched or always failing."""
    return input_audit.audit_watchlist(
        table(spark, folder, "watchlist"),
        documents(spark, folder, "catalog_docs"),
        table(spark, folder, "page_snapshots"),
    )


WATCHLIST_CHECK_SQL = f"""
WITH facts AS (
    SELECT entry_id, app_id,
        EXISTS (FROM {VALID_ENTRIES} listed WHERE listed.app_id = own.app_id) AS is_listed,
        (SELECT count(*) FROM page_snapshots WHERE app_id = own.app_id) AS pages,
        (SELECT count(fetched_at) FROM page_snapshots
            WHERE app_id = own.app_id AND status = 200 AND html <> '') AS accepted_pages
    FROM watchlist own
)
SELECT *,
    CASE WHEN app_id IS NULL THEN 'missing_id'
        WHEN entry_id > min(entry_id) OVER (PARTITION BY app_id) THEN 'repeated'
        WHEN pages = 0 AND NOT is_listed THEN 'unknown_app' WHEN pages = 0 THEN 'never_fetched'
        WHEN accepted_pages = 0 THEN 'always_failed' ELSE 'ok' END AS finding
FROM facts
"""


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each collection run's records by error type and report whether it can be loaded."""
    return input_audit.run_outcomes(documents(spark, folder, "scraped_records"))


RUN_OUTCOMES_SQL = f"""
SELECT run_id, count(*) AS records, count(scraped_at) AS sound,
    count(*) FILTER (json_type(record) IS DISTINCT FROM 'OBJECT') AS bad_json,
    count(record ->> '$."エラー"') AS error_record,
    records - bad_json - error_record - count(app_id) AS missing_id,
    count(app_id) - sound AS bad_time, bad_time > 0 AS is_failed, if(is_failed, 0, sound) AS loaded
FROM (SELECT *, try_cast(payload AS JSON) AS record FROM scraped_records)
LEFT JOIN {ACCEPTED_RECORDS} USING (record_id, run_id) GROUP BY run_id
"""


def count_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often displayed counts parse correctly, fail to parse or are likely misparsed."""
    return input_audit.audit_count_parsing(
        documents(spark, folder, "field_texts"), [*COUNT_COLUMN_BY_TEXT_COLUMN]
    )

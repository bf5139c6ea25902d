"""Queries over the stored app catalog downloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apptally.analytics import listings
from apptally.operators import catalog
from apptally.plans.collect import build_worklists
from apptally.queries.common_sql import (
    CATALOG_ENTRIES,
    COUNT_COLUMNS_SQL,
    TODAY,
    VALID_ENTRIES,
    utc_date_sql,
)
from apptally.queries.dataset import EXPORT_DAY, Sandbox, documents, table

# Maximum number of apps processed per run.
APPS_PER_RUN = 1000


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all entries of readable catalog documents, with their position and validity flag."""
    return catalog.explode_catalog_entries(
        documents(spark, folder, "catalog_docs")
    ).drop("fetched_at")


CATALOG_SCAN_SQL = f"SELECT doc_id, pos, app_id, name, is_valid FROM {CATALOG_ENTRIES}"


def catalog_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid app ids with their positions, without deduplicating."""
    entries = catalog.get_valid_entries(documents(spark, folder, "catalog_docs"))
    return entries.select("doc_id", "pos", "app_id")


CATALOG_VALID_SQL = f"SELECT doc_id, pos, app_id FROM {VALID_ENTRIES}"


def catalog_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids for a capped run: the first 1000 valid ids across all documents."""
    return catalog.limit_catalog_entries(catalog_valid(spark, folder), APPS_PER_RUN)


CATALOG_HEAD_SQL = f"{CATALOG_VALID_SQL} ORDER BY doc_id, pos LIMIT {APPS_PER_RUN}"


def catalog_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog document's validation outcome and entry counts."""
    return catalog.summarize_documents(documents(spark, folder, "catalog_docs"))


CATALOG_VALIDATE_SQL = f"""
WITH counted AS (
    SELECT doc_id, count(pos) AS entries, count(*) FILTER (is_valid) AS valid_entries,
        count(DISTINCT app_id) FILTER (is_valid) AS distinct_ids
    FROM catalog_docs LEFT JOIN {CATALOG_ENTRIES} USING (doc_id) GROUP BY doc_id
)
SELECT doc_id,
    CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
        WHEN json_type(body, '$.applist.apps') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
        WHEN valid_entries = 0 THEN 'no_valid_ids' ELSE 'ok' END AS outcome,
    entries, valid_entries, distinct_ids
FROM catalog_docs JOIN counted USING (doc_id)
"""


def catalog_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's first 1000 valid ids, with sequence numbers and page URLs."""
    docs = documents(spark, folder, "catalog_docs")
    return build_worklists(
        docs, Sandbox(spark).path("unreadable_documents"), APPS_PER_RUN
    )


CATALOG_WORKLIST_SQL = f"""
SELECT doc_id, pos, (row_number() OVER (PARTITION BY doc_id ORDER BY pos))::INT AS work_no, app_id,
    'https://charts.example/app/' || app_id || '/charts/' AS url
FROM {VALID_ENTRIES} QUALIFY work_no <= {APPS_PER_RUN}
"""


def page_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page URL for each watchlist entry with a non-null `app_id`."""
    return catalog.with_page_url(
        table(spark, folder, "watchlist").dropna(subset="app_id")
    )


PAGE_WORKLIST_SQL = """
SELECT entry_id, app_id, 'https://charts.example/app/' || app_id || '/charts/' AS url
FROM watchlist WHERE app_id IS NOT NULL
"""


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the apps added, removed or renamed between consecutive catalog downloads."""
    return listings.catalog_changes(documents(spark, folder, "catalog_docs"))


CATALOG_CHANGES_SQL = f"""
WITH listed AS (
    SELECT {utc_date_sql("fetched_at")} AS day, app_id, name
    FROM {VALID_ENTRIES} WHERE fetched_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, app_id ORDER BY fetched_at DESC, doc_id DESC, pos DESC) = 1
), steps AS (
    SELECT day AS catalog_date, lag(day) OVER (ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT day FROM listed) QUALIFY previous_date IS NOT NULL
)
SELECT catalog_date, app_id, previous_date,
    CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
        ELSE 'renamed' END AS change_type,
    old_name, new_name
FROM (SELECT steps.*, app_id, name AS old_name FROM steps JOIN listed ON day = previous_date)
FULL JOIN (SELECT steps.*, app_id, name AS new_name FROM steps JOIN listed ON day = catalog_date)
    USING (catalog_date, previous_date, app_id)
WHERE old_name IS DISTINCT FROM new_name
"""


def pending_worklist(
    spark: SparkSession, folder: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Return the catalog apps with no data for `day`, ranked stalest first."""
    docs = documents(spark, folder, "catalog_docs")
    return listings.build_pending_worklist(
        docs, table(spark, folder, "app_metrics"), day
    )


PENDING_WORKLIST_SQL = f"""
SELECT app_id, last_covered,
    row_number() OVER (ORDER BY last_covered NULLS FIRST, app_id) AS work_no
FROM (SELECT DISTINCT app_id FROM {VALID_ENTRIES})
LEFT JOIN (
    SELECT app_id, max(scrape_date) AS last_covered FROM app_metrics
    WHERE scrape_date <= {TODAY} AND coalesce({COUNT_COLUMNS_SQL}) IS NOT NULL GROUP BY app_id
) USING (app_id)
WHERE last_covered IS DISTINCT FROM {TODAY}
"""

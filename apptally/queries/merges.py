"""Queries that merge staged rows into the daily table or preview the merge."""

from pyspark.sql import DataFrame, SparkSession

from apptally.operators import batches, merge
from apptally.plans import load
from apptally.queries.common_sql import (
    DAILY_ROWS,
    METRIC_COLUMNS_SQL,
    COUNT_COLUMNS_SQL,
    HAS_KEY,
    NEWEST_FIRST,
    latest_per_key_sql,
)
from apptally.queries.dataset import Sandbox, table


def _read_staged_and_stored(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "staged_metrics"), table(spark, folder, "app_metrics")


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged batches in order, each atomically, and return the daily table."""
    daily_table = Sandbox(spark).daily_table(folder)
    load.merge_batches(table(spark, folder, "staged_metrics"), daily_table)
    return daily_table.read()


def merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Report which staged batches would be rejected and what the rest would insert and update."""
    return batches.merge_stats(*_read_staged_and_stored(spark, folder))


def merge_if_newer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all staged rows without overwriting newer rows and return the daily table."""
    sandbox = Sandbox(spark)
    daily_table = sandbox.daily_table(folder)
    load.merge_if_newer(
        table(spark, folder, "staged_metrics"), daily_table, sandbox.path("keyless")
    )
    return daily_table.read()


MERGE_IF_NEWER_SQL = f"""
WITH incoming AS {latest_per_key_sql("staged_metrics")},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM app_metrics),
rivals AS (
    SELECT * FROM numbered
    UNION ALL
    SELECT row_id, incoming.* FROM incoming JOIN numbered USING (app_id, scrape_date)
)
SELECT {METRIC_COLUMNS_SQL} FROM rivals
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {NEWEST_FIRST}) = 1
UNION ALL
SELECT * FROM incoming ANTI JOIN app_metrics USING (app_id, scrape_date)
"""


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys within each staged batch, flagging those already in the table."""
    return merge.merge_conflicts(*_read_staged_and_stored(spark, folder))


MERGE_CONFLICTS_SQL = f"""
SELECT batch_id, app_id, scrape_date, count(*) AS staged_rows,
    count(DISTINCT (title_name, {COUNT_COLUMNS_SQL}, scraped_at)) AS distinct_rows,
    coalesce(max(held), 0) AS stored_rows, stored_rows > 0 AS is_conflict
FROM staged_metrics
LEFT JOIN (SELECT app_id, scrape_date, count(*) AS held FROM app_metrics GROUP BY ALL)
    USING (app_id, scrape_date)
WHERE {HAS_KEY} GROUP BY batch_id, app_id, scrape_date HAVING count(*) > 1
"""


def merge_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return a field-level diff of what the staged rows would insert, fill, change or set to null."""
    return merge.change_feed(*_read_staged_and_stored(spark, folder))


def _field_texts_sql(source_sql: str, name: str) -> str:
    return f"""(
        SELECT app_id, scrape_date, field, {name}, true AS has_{name} FROM (
            SELECT app_id, scrape_date,
                COLUMNS(* EXCLUDE (app_id, scrape_date, scraped_at))::VARCHAR
            FROM {source_sql}
        ) UNPIVOT INCLUDE NULLS ({name} FOR field IN (title_name, {COUNT_COLUMNS_SQL}))
    )"""


MERGE_CHANGE_FEED_SQL = f"""
SELECT app_id, scrape_date, field,
    CASE WHEN has_old_value IS NULL THEN 'inserted' WHEN old_value IS NULL THEN 'filled'
        WHEN new_value IS NULL THEN 'blanked' ELSE 'changed' END AS change_type,
    old_value, new_value
FROM {_field_texts_sql(latest_per_key_sql("staged_metrics"), "new_value")}
LEFT JOIN {_field_texts_sql(DAILY_ROWS, "old_value")} USING (app_id, scrape_date, field)
WHERE old_value IS DISTINCT FROM new_value
"""

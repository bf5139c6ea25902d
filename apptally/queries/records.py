"""Queries that parse, stage and load collected records."""

from pyspark.sql import DataFrame, SparkSession

from apptally.operators.staging import explode_valid_rows
from apptally.plans import load
from apptally.queries.common_sql import (
    METRIC_COLUMNS_SQL,
    latest_per_key_sql,
    utc_date_sql,
)
from apptally.queries.dataset import Sandbox, documents, table
from apptally.sources.staging_csv import read_staging_text, write_staging_csv


def _integer_sql(key: str) -> str:
    return f"""CASE WHEN json_type(record, '$."{key}"') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> '$."{key}"' AS BIGINT) END"""


_ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

ACCEPTED_RECORDS = rf"""(
    WITH typed AS (
        SELECT record_id, run_id, {_integer_sql("AppID")} AS app_id,
            CASE WHEN json_type(record, '$."タイトル名"') = 'VARCHAR'
                THEN nullif(record ->> '$."タイトル名"', '') END AS title_name,
            {_integer_sql("現在のfollower数")} AS current_followers,
            {_integer_sql("ポジティブレビュー数")} AS positive_reviews,
            {_integer_sql("ネガティブレビュー数")} AS negative_reviews,
            {_integer_sql("オーナー推定数")} AS owner_estimation,
            record ->> '$."取得日時"' AS written,
            try_cast(CASE WHEN regexp_full_match(written, '{_ISO_TIME}') THEN written || 'Z'
                WHEN regexp_full_match(written, '{_ISO_TIME}(Z|[+-]\d\d:\d\d)') THEN written
                END AS TIMESTAMPTZ) AS scraped_at
        FROM (SELECT *, try_cast(payload AS JSON) AS record FROM scraped_records)
        WHERE (record ->> '$."エラー"') IS NULL
    )
    SELECT *, {utc_date_sql("scraped_at")} AS scrape_date FROM typed WHERE app_id IS NOT NULL
)"""


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse accepted JSON records into typed rows. An invalid timestamp rejects its entire run."""
    records_df = documents(spark, folder, "scraped_records")
    return load.normalize_records(records_df, Sandbox(spark).path("rejected_records"))


NORMALIZE_RECORDS_SQL = f"""
SELECT record_id, run_id, {METRIC_COLUMNS_SQL} FROM {ACCEPTED_RECORDS}
QUALIFY bool_and(scraped_at IS NOT NULL) OVER (PARTITION BY run_id)
"""


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON records, stage them as CSV, upsert them and return the daily table."""
    sandbox = Sandbox(spark)
    daily_table = sandbox.daily_table(folder)
    records_df = documents(spark, folder, "scraped_records")
    load.load_records(records_df, daily_table, sandbox.path("rejected_records"))
    return daily_table.read()


LOAD_RECORDS_SQL = f"""
WITH incoming AS {latest_per_key_sql(f"({NORMALIZE_RECORDS_SQL})")}
SELECT incoming.* FROM incoming LEFT JOIN app_metrics USING (app_id, scrape_date)
UNION ALL
SELECT * FROM app_metrics ANTI JOIN incoming USING (app_id, scrape_date)
"""


def staging_csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily table as staging CSV and read the fields back as strings."""
    path = Sandbox(spark).path("staging")
    write_staging_csv(table(spark, folder, "app_metrics"), path)
    return read_staging_text(spark, path)


STAGING_CSV_WRITE_SQL = """
SELECT app_id::VARCHAR AS app_id, nullif(title_name, '') AS title_name,
    current_followers::VARCHAR AS current_followers, positive_reviews::VARCHAR AS positive_reviews,
    negative_reviews::VARCHAR AS negative_reviews, owner_estimation::VARCHAR AS owner_estimation,
    replace(strftime(make_timestamp(epoch_us(scraped_at)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || '+00:00' AS scraped_at,
    scrape_date::VARCHAR AS scrape_date
FROM app_metrics
"""


def staging_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed rows from the valid staging files and quarantine the invalid files."""
    files_df = documents(spark, folder, "staging_files")
    validated_df = load.validate_staging_files(
        files_df, Sandbox(spark).path("quarantine")
    )
    return explode_valid_rows(validated_df).drop("staged_at")


def load_staging_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the valid staging files left by interrupted runs and return the daily table."""
    sandbox = Sandbox(spark)
    daily_table = sandbox.daily_table(folder)
    files_df = documents(spark, folder, "staging_files")
    load.load_staging_files(files_df, daily_table, sandbox.path("quarantine"))
    return daily_table.read()

"""Validate collected JSON records and convert them to typed rows of the daily table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from apptally.functions.json_values import (
    json_integer,
    json_member,
    json_string,
    add_parsed_json,
)
from apptally.functions.text import empty_to_null
from apptally.functions.times import iso_instant, utc_date
from apptally.operators.skew import IdSet
from apptally.schema import COUNT_COLUMNS, METRIC_COLUMNS, RECORD_ERROR_KEY, RECORD_KEYS

# Record-level reject reasons, in order of precedence.
RECORD_REJECT_REASONS = ("bad_json", "error_record", "missing_id", "bad_time")

_ID_COLUMNS = ("record_id", "run_id")


def validate_records(records: DataFrame) -> DataFrame:
    """Return each record's ids, its eight typed columns and its reject `reason` (null if valid).

    The reason is one of `RECORD_REJECT_REASONS`; any payload other than a JSON object is `bad_json`.
    A count that is not a JSON integer becomes null and does not cause a rejection.
    """

    def get_field(column: str) -> Column:
        return json_member(col("record"), RECORD_KEYS[column])

    parsed = add_parsed_json(records, "record", col("payload")).select(
        *_ID_COLUMNS,
        (col("record").isNotNull() & col("payload").rlike(r"\A\s*+\{")).alias(
            "is_object"
        ),
        json_member(col("record"), RECORD_ERROR_KEY).cast("string").alias("error"),
        *(
            json_integer(get_field(name)).alias(name)
            for name in ("app_id", *COUNT_COLUMNS)
        ),
        *(
            json_string(get_field(name)).alias(name)
            for name in ("title_name", "scraped_at")
        ),
    )
    typed = parsed.withColumns(
        {
            "title_name": empty_to_null(col("title_name")),
            "scraped_at": iso_instant(col("scraped_at")),
        }
    ).withColumn("scrape_date", utc_date(col("scraped_at")))
    reason = (
        when(~col("is_object"), "bad_json")
        .when(col("error").isNotNull(), "error_record")
        .when(col("app_id").isNull(), "missing_id")
        .when(col("scraped_at").isNull(), "bad_time")
    )
    return typed.select(*_ID_COLUMNS, *METRIC_COLUMNS, reason.alias("reason"))


def split_rejects_by_record(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into accepted rows and rejects, evaluating each record independently."""
    is_accepted = col("reason").isNull()
    return (
        validated.filter(is_accepted).drop("reason"),
        validated.filter(~is_accepted).select(*_ID_COLUMNS, "reason"),
    )


def split_rejects_by_run(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like `split_rejects_by_record`, but a `bad_time` record rejects the rest of its run as `failed_run`.

    `validated` is read several times, so it should be checkpointed.
    """
    accepted, rejects = split_rejects_by_record(validated)
    failed_runs = IdSet.of(rejects.filter(col("reason") == "bad_time"), "run_id")
    run_rejects = failed_runs.keep(accepted).select(
        *_ID_COLUMNS, lit("failed_run").alias("reason")
    )
    return failed_runs.drop(accepted), rejects.unionByName(run_rejects)

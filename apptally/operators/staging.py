"""Strict, all-or-nothing parsing of staging CSV files stored one file per DataFrame row.

Spark's CSV reader tolerates stray quotes and cannot reject individual files, so untrusted files
are parsed here instead. Each file is processed within its own row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from apptally.functions.evaluation import evaluate_once
from apptally.functions.numbers import plain_integer
from apptally.functions.times import iso_date, iso_instant
from apptally.operators.daily import max_row_per_key, has_key
from apptally.schema import KEY_COLUMNS, METRIC_COLUMNS, METRICS

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# Matches any field, even a malformed one. Only a leading quote escapes commas and line breaks.
_LENIENT_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}?+)?+(?:[^,\r\n]++|\r(?!\n))*+"
_NEXT_RECORD_PATTERN = (
    rf"\G(?:\r?\n)*+(?!\z)({_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+)"
)
_VALID_FIELD_PATTERN = rf'({_QUOTED_FIELD_PATTERN}|[^,"]*+)'
_VALID_RECORD_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"

_PARSER_BY_TYPE = {
    LongType(): plain_integer,
    StringType(): lambda text: text,
    TimestampType(): iso_instant,
    DateType(): iso_date,
}


def _unquote(field: Column) -> Column:
    """Unquote a CSV field. Empty fields, quoted or not, become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _split_fields(record: Column) -> Column:
    """Split a CSV record into fields, or return null if it has a stray or unclosed quote."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",{_VALID_FIELD_PATTERN}")
    )
    return when(record.rlike(_VALID_RECORD_PATTERN), transform(fields, _unquote))


def _parse_record(fields: Column, index: Column) -> Column:
    values = (
        _PARSER_BY_TYPE[column.dataType](get(fields, position)).alias(column.name)
        for position, column in enumerate(METRICS)
    )
    return struct(
        fields.alias("fields"),
        struct((index + 1).alias("row_no"), *values).alias("row"),
    )


def _record_error(record: Column) -> Column:
    fields, row = record["fields"], record["row"]
    error = when(fields.isNull(), "bad_quote")
    error = error.when(array_size(fields) != len(METRIC_COLUMNS), "field_count")
    for position, name in enumerate(METRIC_COLUMNS):
        error = error.when(
            get(fields, position).isNotNull() & row[name].isNull(), f"bad_{name}"
        )
    return error


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's typed `rows`, or the `reason` and `bad_row_no` of its first invalid record.

    Empty lines are skipped, and so is the header, without validation. Fields map by position.
    """
    raw_records = regexp_extract_all("content", lit(_NEXT_RECORD_PATTERN))
    data_records = F.filter(raw_records, lambda _, index: index > 0)
    first_invalid = get(
        F.filter("records", lambda record: _record_error(record).isNotNull()), 0
    )
    return (
        files.withColumn(
            "records",
            evaluate_once(
                transform(transform(data_records, _split_fields), _parse_record)
            ),
        )
        .withColumn("first_bad", evaluate_once(first_invalid))
        .select(
            *files.columns,
            when(col("first_bad").isNull(), col("records.row")).alias("rows"),
            when(col("first_bad").isNotNull(), _record_error(col("first_bad"))).alias(
                "reason"
            ),
            col("first_bad.row.row_no").alias("bad_row_no"),
        )
    )


def get_valid_files(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter(col("reason").isNull()).select("file_id", "staged_at")


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter(col("reason").isNotNull()).drop("rows")


def explode_valid_rows(validated_files: DataFrame) -> DataFrame:
    """Return the rows of all valid files, with `file_id`, `staged_at` and `row_no`."""
    return validated_files.select("file_id", "staged_at", inline("rows"))


def deduplicate_staged_rows(rows: DataFrame) -> DataFrame:
    """Keep the most recently staged row per key, plus all rows with a null key."""
    latest_rows = max_row_per_key(
        rows.filter(has_key()), KEY_COLUMNS, ("staged_at", "file_id", "row_no")
    )
    return latest_rows.unionByName(rows.filter(~has_key())).select(*METRIC_COLUMNS)

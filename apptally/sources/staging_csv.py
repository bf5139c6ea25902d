"""Read and write staging CSV: UTF-8, a header in every file, eight columns in table order.

Nulls and empty strings are both written as empty fields. Quotes are escaped by doubling,
backslashes are literal, and whitespace is not trimmed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from apptally.functions.times import iso_text
from apptally.schema import METRIC_COLUMNS, METRICS, columns
from apptally.sources.outputs import overwrite_writer

# Multiline CSV files are not splittable, so file size determines the size of each read task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def write_staging_csv(metrics: DataFrame, path: str) -> None:
    """Overwrite `path` with `metrics` as staging CSV."""
    df = metrics.withColumn("scraped_at", iso_text(col("scraped_at"))).select(
        *METRIC_COLUMNS
    )
    overwrite_writer(df, path, "csv").save(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, timeZone="UTC")
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read staging CSV, applying the declared schema by position. Fail on any malformed row."""
    return _read(spark, path, METRICS)


def read_staging_text(spark: SparkSession, path: str) -> DataFrame:
    """Read staging CSV fields as raw strings, removing only the CSV quoting."""
    return _read(spark, path, columns(**dict.fromkeys(METRIC_COLUMNS, StringType())))

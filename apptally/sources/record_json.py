"""Read and write a run's results as UTF-8 JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from apptally.functions.times import iso_instant, iso_text
from apptally.schema import METRICS, RECORD_ERROR_KEY, RECORD_KEYS
from apptally.sources.outputs import overwrite_writer

_RECORD_SCHEMA = StructType(
    [
        StructField(
            key, StringType() if column == "scraped_at" else METRICS[column].dataType
        )
        for column, key in RECORD_KEYS.items()
    ]
)


def _write_json_lines(records: DataFrame, path: str) -> None:
    overwrite_writer(records, path, "json").save(
        encoding="UTF-8", ignoreNullFields=False
    )


def write_records(observations: DataFrame, path: str) -> None:
    """Overwrite `path` with one record per accepted observation."""
    records = observations.withColumn("scraped_at", iso_text(col("fetched_at")))
    _write_json_lines(records.select(*RECORD_KEYS).toDF(*RECORD_KEYS.values()), path)


def write_error_records(failures: DataFrame, path: str) -> None:
    """Overwrite `path` with the app id and error of each failed page."""
    records = failures.select("app_id", "error").toDF(
        RECORD_KEYS["app_id"], RECORD_ERROR_KEY
    )
    _write_json_lines(records, path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_records`, using the daily table's column names."""
    records = (
        spark.read.schema(_RECORD_SCHEMA).json(path, mode="FAILFAST").toDF(*RECORD_KEYS)
    )
    return records.withColumn("scraped_at", iso_instant(col("scraped_at")))

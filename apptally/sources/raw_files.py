"""Readers that load directories of raw collector files into the declared input schemas.

The id of a page or staging file is a hash of its path and modification time, so it is stable
until the file is rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace, xxhash64

from apptally.functions.numbers import plain_integer
from apptally.operators.ordering import with_row_number

_HTTP_OK = 200


def _read_whole_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{extension}")
    return reader.load(folder, recursiveFileLookup=True).select(
        xxhash64("path", "modificationTime").alias("id"),
        "path",
        regexp_extract("path", rf"([^/]*)\.{extension}\z", 1).alias("stem"),
        col("modificationTime").alias("saved_at"),
        col("content").cast("string").alias("text"),
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 pages named `APP_ID.html`. Any other file stem yields a null `app_id`."""
    return _read_whole_files(spark, folder, "html").select(
        col("id").alias("snapshot_id"),
        plain_integer(col("stem")).alias("app_id"),
        col("saved_at").alias("fetched_at"),
        lit(_HTTP_OK).alias("status"),
        col("text").alias("html"),
    )


def read_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `*.json` catalog downloads, numbered by time and path since limits apply by `doc_id`."""
    files = _read_whole_files(spark, folder, "json")
    doc_ids = with_row_number(
        files.select("saved_at", "path"), ["saved_at", "path"], "doc_id"
    )
    return files.join(doc_ids.drop("saved_at"), "path").select(
        "doc_id",
        col("saved_at").alias("fetched_at"),
        lit(_HTTP_OK).alias("status"),
        col("text").alias("body"),
    )


def read_staging_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `*.csv` staging files unparsed, one row per file."""
    return _read_whole_files(spark, folder, "csv").select(
        col("id").alias("file_id"),
        col("saved_at").alias("staged_at"),
        col("text").alias("content"),
    )


def read_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read unparsed JSON lines. Each directory is a run; duplicate lines in a run share an id."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    run_dir = regexp_replace("_metadata.file_path", r"/[^/]*+\z", "")
    return lines.select(
        xxhash64(run_dir, "value").alias("record_id"),
        xxhash64(run_dir).alias("run_id"),
        col("value").alias("payload"),
    )

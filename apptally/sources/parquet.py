"""Batch and streaming Parquet readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def spread(documents: DataFrame) -> DataFrame:
    """Repartition a document scan across all cores if it has fewer partitions than cores.

    Documents compress well and are slow to parse, so a small file can take minutes to process.
    Large inputs already have more splits than cores and are not shuffled. The first column is the
    partitioning key and must be a unique id.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism, documents.columns[0])


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a directory or matching a glob, reading each file once."""
    # By default, Spark skips files with a modification time over a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(path)

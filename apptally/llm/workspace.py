"""Scratch storage for the intermediate tables of operators that run multiple Spark jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from apptally.llm.workers import configure_small_batches
from apptally.scratch import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Workspace:
    """A temporary folder in the shared scratch directory, deleted on exiting the `with` block.

    Tables materialized here survive executor loss, and later jobs read them instead of
    recomputing their lineage.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        configure_small_batches(spark)
        self._spark = spark
        self._folder = scratch_folder(spark, purpose)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        with _eager_shuffle_cleanup(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` like `Workspace.keep`, but leave the files for the caller to read later."""
    return Workspace(df.sparkSession, purpose).keep(df)

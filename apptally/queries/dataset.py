"""Dataset readers and the output sandbox used by the named queries."""

import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apptally import schema
from apptally.scratch import scratch_folder
from apptally.sources.filesystem import qualify_path, is_file
from apptally.sources.metrics_table import metrics_table
from apptally.sources.parquet import read_parquet_stream, read_table, spread
from apptally.sources.tables import StoredTable, TableLayout, create_database

# A static export has no rows for the current date, so named queries use this date as their
# default for "today".
EXPORT_DAY = date(2024, 1, 30)

TABLES = {
    "app_metrics": schema.METRICS,
    "catalog_docs": schema.CATALOG_DOCS,
    "field_texts": schema.FIELD_TEXTS,
    "page_snapshots": schema.PAGES,
    "scraped_records": schema.SCRAPED_RECORDS,
    "staged_metrics": schema.STAGED_METRICS,
    "staging_files": schema.STAGING_FILES,
    "watchlist": schema.WATCHLIST,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, f"{folder}/{name}.parquet", TABLES[name])


def documents(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of raw text and distribute it across partitions for parsing."""
    return spread(table(spark, folder, name))


def stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream.

    A single file is passed as a glob because a streaming source cannot open it directly.
    """
    path = f"{folder}/{name}.parquet"
    if is_file(spark, path):
        path = re.sub(r"([*?\[\]{}])", r"\\\1", str(folder)) + f"/{{{name}.parquet}}"
    return read_parquet_stream(spark, path, TABLES[name])


def register_daily_view(spark: SparkSession, folder: str) -> str:
    """Register the folder's daily table and return a SQL name that always reads its current rows.

    A DataFrame caches its initial file listing, so the view is defined in SQL over the path. Spark
    cannot create that view until a file exists, so a catalog table is registered as a fallback.
    """
    path = qualify_path(spark, f"{folder}/app_metrics.parquet")
    name = f"app_metrics_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    if not table(spark, folder, "app_metrics").inputFiles():
        return metrics_table(spark, name, path).open().name
    cast_exprs = (
        f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
        for c in schema.METRICS
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS "
        f"SELECT {', '.join(cast_exprs)} FROM parquet.`{path.replace('`', '``')}`"
    )
    return name


class Sandbox:
    """An isolated database and directory under the shared folder for one query's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark, "sandbox")

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def empty_table(self, name: str, layout: TableLayout) -> StoredTable:
        return StoredTable(self._spark, self._qualified(name), layout).open()

    def daily_table(self, folder: str | None = None) -> StoredTable:
        """Return a sandbox copy of the daily table in `folder`, or an empty table if omitted."""
        sandbox_table = metrics_table(self._spark, self._qualified("app_metrics"))
        if folder is None:
            return sandbox_table.open()
        return sandbox_table.replace(table(self._spark, folder, "app_metrics"))

    def _qualified(self, name: str) -> str:
        create_database(self._spark, self._folder.name, self.path("tables"))
        return f"{self._folder.name}.{name}"

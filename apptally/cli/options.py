"""Shared CLI options and helpers that resolve them to input DataFrames and tables."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apptally import schema
from apptally.sources import raw_files
from apptally.sources.metrics_table import metrics_table
from apptally.sources.parquet import read_parquet_stream, read_table, spread
from apptally.sources.tables import StoredTable, TableLayout

Option = Callable[[ArgumentParser], object]


def option(flag: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def path(flag: str, help_text: str) -> Option:
    return option(flag, help_text, required=True, metavar="PATH")


@dataclass(frozen=True)
class DocumentSource:
    """An input read from either a Parquet table (`--NAME`) or raw files (`--NAME-folder`)."""

    name: str
    schema: StructType
    file_kind: str
    read_files: Callable[[SparkSession, str], DataFrame]

    def __call__(self, parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        field_names = ", ".join(self.schema.fieldNames())
        group.add_argument(
            f"--{self.name}", metavar="PATH", help=f"Parquet table of {field_names}"
        )
        group.add_argument(
            f"--{self.name}-folder", metavar="PATH", help=f"folder of {self.file_kind}"
        )


CATALOG = DocumentSource(
    "catalog", schema.CATALOG_DOCS, "*.json files", raw_files.read_catalog_files
)
PAGES = DocumentSource(
    "pages", schema.PAGES, "APP_ID.html files", raw_files.read_page_files
)
RECORDS = DocumentSource(
    "records", schema.SCRAPED_RECORDS, "JSON lines", raw_files.read_record_lines
)
STAGING = DocumentSource(
    "staging", schema.STAGING_FILES, "*.csv files", raw_files.read_staging_files
)

OUTPUT = path("--output", "folder to write to")
REJECTS = path("--rejects", "folder for rejected input and the reasons")
DAY = option("--day", "YYYY-MM-DD; today in UTC by default", type=date.fromisoformat)
MAX_APPS = option(
    "--max-apps", "take only the first N catalog ids", type=int, metavar="N"
)
DROP_BLOCKED = option(
    "--drop-blocked", "reject bot checks that show nothing", action="store_true"
)
TABLE = (
    option("--table", "name of the stored table", required=True, metavar="NAME"),
    option(
        "--location",
        "the table's folder; needed where there is no metastore",
        metavar="PATH",
    ),
)
STREAM = (
    path("--landing", "folder in which Parquet files land"),
    path("--progress", "folder in which the stream keeps its progress between runs"),
    option(
        "--files-per-increment", "most files to take at once", type=int, metavar="N"
    ),
    *TABLE,
)


def app_ids_option(required: bool) -> Option:
    def add_arguments(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=required)
        group.add_argument(
            "--watchlist", metavar="PATH", help="Parquet table of entry_id, app_id"
        )
        group.add_argument("--ids", type=int, nargs="+", metavar="ID", help="app ids")

    return add_arguments


@dataclass(frozen=True)
class Invocation:
    spark: SparkSession
    args: Namespace

    def documents(self, source: DocumentSource) -> DataFrame:
        folder = getattr(self.args, f"{source.name}_folder")
        if folder:
            return source.read_files(self.spark, folder)
        return spread(
            read_table(self.spark, getattr(self.args, source.name), source.schema)
        )

    def watchlist(self) -> DataFrame | None:
        if self.args.watchlist:
            return read_table(self.spark, self.args.watchlist, schema.WATCHLIST)
        if self.args.ids:
            return self.spark.createDataFrame(
                list(enumerate(self.args.ids)), schema.WATCHLIST
            )
        return None

    def landed(self, input_schema: StructType) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.args.landing, input_schema, self.args.files_per_increment
        )

    def daily_table(self) -> StoredTable:
        """Open the daily metrics table, which must already exist."""
        return metrics_table(self.spark, self.args.table, self.args.location).open(
            create=False
        )

    def target_table(self) -> StoredTable:
        """Open the daily metrics table, creating it on the first load."""
        return metrics_table(self.spark, self.args.table, self.args.location).open()

    def table(self, layout: TableLayout, suffix: str = "") -> StoredTable:
        location = self.args.location and self.args.location.rstrip("/") + suffix
        return StoredTable(
            self.spark, self.args.table + suffix, layout, location
        ).open()

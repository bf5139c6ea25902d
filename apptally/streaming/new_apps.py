"""A registry of every app that has ever been listed in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from apptally.operators.catalog import get_valid_entries
from apptally.schema import columns
from apptally.sources.parquet import spread
from apptally.sources.tables import StoredTable, TableLayout
from apptally.streaming.increments import append_segment, run_available_now

APP_REGISTRY = TableLayout(
    columns(
        app_id=LongType(),
        first_listed_at=TimestampType(),
        first_name=StringType(),
        last_listed_at=TimestampType(),
        first_doc_id=LongType(),
        first_pos=IntegerType(),
        segment=IntegerType(),
    ),
    partition_by="segment",
    cluster_by=("app_id",),
    description="Per segment of catalog downloads, each app's first entry and last listing",
)


def register_apps(docs: DataFrame, table: StoredTable, progress_path: str) -> DataFrame:
    """Update an `APP_REGISTRY` table from a stream of catalog documents and return the registry.

    Late-arriving older documents correct first listings. Unparseable documents are ignored.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        listings = get_valid_entries(spread(batch_df)).select(
            "app_id",
            col("fetched_at").alias("first_listed_at"),
            col("fetched_at").alias("last_listed_at"),
            *(col(name).alias(f"first_{name}") for name in ("name", "doc_id", "pos")),
        )
        append_segment(table, listings, _aggregate_listings)

    run_available_now(
        docs.filter(col("fetched_at").isNotNull()), progress_path, process_batch
    )
    return read_registry(table)


def read_registry(table: StoredTable) -> DataFrame:
    """Return one row per app, aggregated across all segments of an `APP_REGISTRY` table."""
    apps = _aggregate_listings(table.read())
    return apps.select("app_id", "first_listed_at", "first_name", "last_listed_at")


def _aggregate_listings(sightings: DataFrame) -> DataFrame:
    first_listing = F.min(
        struct("first_listed_at", "first_doc_id", "first_pos", "first_name")
    )
    return (
        sightings.groupBy("app_id")
        .agg(
            first_listing.alias("first"),
            F.max("last_listed_at").alias("last_listed_at"),
        )
        .select("app_id", "first.*", "last_listed_at")
    )

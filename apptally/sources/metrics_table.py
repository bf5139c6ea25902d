"""Definition of the daily metrics table."""

from pyspark.sql import SparkSession

from apptally.schema import METRICS
from apptally.sources.tables import StoredTable, TableLayout


def metrics_table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    environment: str = "production",
    data_source: str = "app_pages",
) -> StoredTable:
    """Return a handle to the daily table `name`. Call `open` or `replace` before using it."""
    layout = TableLayout(
        METRICS,
        partition_by="scrape_date",
        cluster_by=("app_id",),
        description="Daily metrics of apps: followers, reviews and estimated owners",
        labels={"environment": environment, "data_source": data_source},
    )
    return StoredTable(spark, name, layout, location)

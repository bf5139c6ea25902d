"""The scheduled daily job: ingest, then publish the view and the four reports."""

from datetime import date

from pyspark.sql import DataFrame

from apptally.analytics import reports
from apptally.analytics.trend import follower_trend
from apptally.functions.times import day_or_today
from apptally.plans.ingest import IngestReport, ingest_batch
from apptally.sources.outputs import write_result
from apptally.sources.parquet import read_table
from apptally.sources.tables import StoredTable

REPORTS = {
    "top_followers": reports.top_followers,
    "review_satisfaction": reports.review_satisfaction,
    "owner_follower_ratio": reports.owner_follower_ratio,
    "follower_trend": follower_trend,
}


def publish_reports(
    table: StoredTable, output_dir: str, day: date | None = None
) -> dict[str, DataFrame]:
    """Replace the `TABLE_latest` view, overwrite `output_dir/DAY/REPORT` and read the reports back."""
    day = day_or_today(day)
    reports.create_latest_view(table.spark, table.name, f"{table.name}_latest")
    published = {}
    for name, build_report in REPORTS.items():
        report_df = build_report(table.read(), day)
        path = f"{output_dir}/{day}/{name}"
        write_result(report_df, path)
        published[name] = read_table(table.spark, path, report_df.schema)
    return published


def ingest_and_report(
    docs: DataFrame,
    pages: DataFrame,
    table: StoredTable,
    output_dir: str,
    day: date | None = None,
) -> tuple[IngestReport, dict[str, DataFrame]]:
    """Run `ingest_batch`, then `publish_reports`. Rejects go to `output_dir/DAY/rejected_pages`."""
    day = day_or_today(day)
    ingest_report = ingest_batch(
        docs, pages, table, f"{output_dir}/{day}/rejected_pages"
    )
    return ingest_report, publish_reports(table, output_dir, day)

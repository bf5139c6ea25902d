"""End-to-end ingestion from the catalog and stored pages into the daily table.

All jobs are idempotent, so an interrupted run can simply be restarted.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from apptally.functions.times import utc_date
from apptally.operators.catalog import (
    limit_catalog_entries,
    build_current_worklist,
    get_valid_entries,
)
from apptally.operators.daily import get_daily_rows, max_row_per_key
from apptally.operators.merge import count_rows_per_key
from apptally.operators.pages import (
    to_metric_rows,
    extract_app_observations,
    get_rejected_observations,
)
from apptally.operators.skew import IdSet
from apptally.plans.collect import PageCounts, checkpoint_observations
from apptally.plans.upsert import MergeCounts, upsert, upsert_through_csv
from apptally.schema import EXTRACTED_FIELDS, KEY_COLUMNS, METRIC_COLUMNS, RECENCY_ORDER
from apptally.scratch import checkpoint, checkpoint_with_metrics
from apptally.sources.outputs import write_side_output
from apptally.sources.tables import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    valid_ids: int = 0
    pages: PageCounts = PageCounts()
    rows: MergeCounts = MergeCounts()


@dataclass(frozen=True)
class WatchlistReport:
    """`requested` counts watchlist entries; `succeeded` counts those with an accepted page."""

    requested: int = 0
    succeeded: int = 0
    rows: MergeCounts = MergeCounts()


@dataclass(frozen=True)
class CatalogRunReport:
    """`valid_ids` counts worklist entries; `succeeded` counts apps with an accepted page."""

    valid_ids: int = 0
    succeeded: int = 0
    rows: MergeCounts = MergeCounts()


def ingest_batch(
    docs: DataFrame,
    pages: DataFrame,
    table: StoredTable,
    rejects_path: str,
    ids: DataFrame | None = None,
    max_apps: int | None = None,
    drop_blocked: bool = False,
) -> IngestReport:
    """Upsert the latest accepted page per app and day.

    Processes the `app_id`s in `ids` if given, otherwise the first `max_apps` catalog apps (all by
    default). In both cases, the run is a no-op if the catalog has no valid entry. Failed pages of
    the selected apps and pages with a null `app_id` are recorded with their error at `rejects_path`.
    """
    catalog_ids = IdSet.of(limit_catalog_entries(get_valid_entries(docs), max_apps))
    if not catalog_ids.size:
        log.warning("the catalog has no valid id; %s is left as it is", table.name)
        return IngestReport()
    app_ids = catalog_ids if ids is None else IdSet.of(ids)
    observations, page_counts = checkpoint_observations(
        extract_app_observations(pages, app_ids, drop_blocked)
    )
    missing_id_pages = pages.filter(col("app_id").isNull()).withColumn(
        "error", lit("missing_id")
    )
    rejects = write_side_output(
        get_rejected_observations(observations).unionByName(
            missing_id_pages.drop("html")
        ),
        rejects_path,
    )
    merge_counts = upsert(table, get_daily_rows(to_metric_rows(observations)))
    report = IngestReport(
        catalog_ids.listed,
        PageCounts(page_counts.accepted, rejects.count()),
        merge_counts,
    )
    log.info("%s", report)
    return report


def ingest_watchlist(
    docs: DataFrame, watchlist: DataFrame, pages: DataFrame, table: StoredTable
) -> tuple[WatchlistReport, DataFrame]:
    """Upsert the pages of the watchlist apps via staging CSV.

    The catalog is only a precondition: the run is a no-op if it has no valid entry. Returns the
    report and a DataFrame with each merged key's stored values, `merge_action` and `rows_affected`.
    """
    if get_valid_entries(docs).isEmpty():
        log.warning("the catalog has no valid id; %s is left as it is", table.name)
        empty_df = table.read([])
        return WatchlistReport(), _summarize_merged_keys(
            empty_df, _plan_merge_actions(empty_df, empty_df)
        )
    app_ids = IdSet.of(watchlist)
    rows = to_metric_rows(
        checkpoint_observations(extract_app_observations(pages, app_ids))[0]
    )
    partitions = table.partitions_of(rows)
    actions = checkpoint(_plan_merge_actions(rows, table.read_for_update(partitions)))
    merge_counts = upsert_through_csv(table, rows)
    report = WatchlistReport(
        app_ids.listed, IdSet.of(actions).keep(watchlist).count(), merge_counts
    )
    log.info("%s", report)
    return report, _summarize_merged_keys(table.read(partitions), actions)


def ingest_current_catalog(
    docs: DataFrame, pages: DataFrame, table: StoredTable, max_apps: int | None = None
) -> tuple[CatalogRunReport, DataFrame]:
    """Upsert pages for the apps in the latest catalog download, up to its first `max_apps` ids.

    The run is a no-op if there is no such download. Returns the report and a summary of each
    worklist app: its first `work_no`, its `pages`, `accepted_pages`, `rows_inserted` and
    `rows_updated` counts, and the values of its latest table row after the merge.
    """
    worklist = build_current_worklist(docs, max_apps)
    app_ids = IdSet.of(worklist)
    if not app_ids.size:
        log.warning("there is no current catalog; %s is left as it is", table.name)
        empty_df = table.read([])
        app_stats = _compute_app_stats(
            extract_app_observations(pages.limit(0), app_ids), empty_df
        )
        return CatalogRunReport(), _build_app_outcomes(worklist, app_stats, empty_df)
    observations, _ = checkpoint_observations(extract_app_observations(pages, app_ids))
    rows = to_metric_rows(observations)
    app_stats, metrics = checkpoint_with_metrics(
        _compute_app_stats(
            observations, app_ids.keep(table.read_for_update(table.partitions_of(rows)))
        ),
        succeeded=count_if(col("accepted_pages") > 0),
    )
    report = CatalogRunReport(
        app_ids.listed, metrics["succeeded"], upsert(table, get_daily_rows(rows))
    )
    log.info("%s", report)
    return report, _build_app_outcomes(worklist, app_stats, app_ids.keep(table.read()))


def _compute_app_stats(observations: DataFrame, target: DataFrame) -> DataFrame:
    """Count each app's pages and the rows that a merge into `target` would insert and update."""
    scrape_date = utc_date(col("fetched_at")).alias("scrape_date")
    page_counts = observations.groupBy("app_id", scrape_date).agg(
        count("*").alias("pages"), count_if(col("error").isNull()).alias("accepted")
    )
    has_accepted_page = col("accepted") > 0
    return (
        page_counts.join(count_rows_per_key(target), list(KEY_COLUMNS), "left")
        .groupBy("app_id")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("accepted").alias("accepted_pages"),
            count_if(has_accepted_page & col("stored_rows").isNull()).alias(
                "rows_inserted"
            ),
            F.sum(when(has_accepted_page, col("stored_rows"))).alias("rows_updated"),
        )
    )


def _build_app_outcomes(
    worklist: DataFrame, app_stats: DataFrame, target: DataFrame
) -> DataFrame:
    worklist_apps = worklist.groupBy("app_id", "catalog_date").agg(
        F.min("work_no").alias("work_no")
    )
    latest_rows = max_row_per_key(target.drop("scrape_date"), ["app_id"], RECENCY_ORDER)
    count_cols = (
        zeroifnull(name).alias(name) for name in app_stats.drop("app_id").columns
    )
    joined = worklist_apps.join(app_stats, "app_id", "left").join(
        latest_rows, "app_id", "left"
    )
    return joined.select(
        *worklist_apps.columns, *count_cols, *EXTRACTED_FIELDS, "scraped_at"
    )


def _plan_merge_actions(source: DataFrame, target: DataFrame) -> DataFrame:
    keys = (
        source.select(*KEY_COLUMNS)
        .distinct()
        .join(count_rows_per_key(target), list(KEY_COLUMNS), "left")
    )
    action = when(col("stored_rows").isNull(), "inserted").otherwise("updated")
    return keys.select(*KEY_COLUMNS, action.alias("merge_action"))


def _summarize_merged_keys(target: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each merged key's stored values, merge action and affected row count.

    All rows of a merged key are identical, so grouping by every column yields one row per key.
    """
    row_counts = target.groupBy(*METRIC_COLUMNS).agg(count("*").alias("rows_affected"))
    return row_counts.join(actions, list(KEY_COLUMNS)).select(
        *METRIC_COLUMNS, "merge_action", "rows_affected"
    )

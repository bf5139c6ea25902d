"""Upserts into the daily table. Only partitions with changed values are rewritten."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from apptally.functions.literals import collect_distinct_strings
from apptally.operators.daily import get_daily_rows
from apptally.operators.merge import summarize_merge, merge_rows
from apptally.operators.skew import detect_hot_keys
from apptally.scratch import checkpoint_with_metrics, scratch_folder
from apptally.sources.staging_csv import read_staging_csv, write_staging_csv
from apptally.sources.tables import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeCounts:
    """Row counts for a merge. A matched target row counts as updated even if no value changes."""

    inserted: int = 0
    updated: int = 0
    affected: int = 0


def upsert(
    table: StoredTable,
    source: DataFrame,
    only_if_newer: bool = False,
    receipts: DataFrame | None = None,
) -> MergeCounts:
    """Merge `source`, which must have unique keys, into `table`.

    Unchanged rows, and stale rows skipped by `only_if_newer`, do not trigger a partition rewrite.
    """
    source, metrics = checkpoint_with_metrics(
        source, days=collect_distinct_strings("scrape_date"), size=count("*")
    )
    if not metrics["size"]:
        return MergeCounts()
    target = table.read_for_update(metrics["days"])
    hot_keys = detect_hot_keys(target, "app_id")
    summary = summarize_merge(
        target, source, metrics["size"], only_if_newer, hot_keys
    ).first()
    if summary.days or receipts is not None:
        pruned_source = source.filter(table.is_in(summary.days))
        merged = merge_rows(
            table.read(summary.days), pruned_source, only_if_newer, hot_keys
        )
        table.replace_partitions(merged, receipts)
    counts = MergeCounts(
        summary.inserted, summary.updated, summary.inserted + summary.updated
    )
    log.info("%s: %s", table.name, counts)
    return counts


def upsert_through_csv(table: StoredTable, source: DataFrame) -> MergeCounts:
    """Stage the latest row per key as CSV, read it back as typed rows and upsert them.

    The staging files are deleted only on success, so a failed run can be recovered from them.
    """
    staging_dir = scratch_folder(table.spark, "staging")
    log.info("staging rows in %s", staging_dir.path)
    write_staging_csv(get_daily_rows(source), staging_dir.path)
    counts = upsert(table, read_staging_csv(table.spark, staging_dir.path))
    staging_dir.remove()
    return counts

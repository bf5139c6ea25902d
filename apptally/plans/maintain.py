"""Maintenance jobs for the daily table. All jobs are idempotent."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from apptally.analytics.history import day_of_month_bit, build_monthly_rollup
from apptally.functions.literals import date_literal, collect_distinct_strings
from apptally.functions.times import day_or_today, is_on_utc_day, utc_date
from apptally.operators.daily import get_daily_rows, has_key
from apptally.operators.merge import (
    fill_missing_counts,
    prefilter_by_keys,
    get_latest_counts,
    count_rows_per_key,
)
from apptally.operators.pages import extract_observations, to_metric_rows
from apptally.plans.upsert import MergeCounts
from apptally.schema import COUNT_COLUMNS, KEY_COLUMNS, columns
from apptally.scratch import checkpoint, checkpoint_with_metrics
from apptally.sources.tables import PartitionValue, StoredTable, TableLayout

log = logging.getLogger(__name__)

RETENTION_DAYS = 365

MONTHLY_ROLLUP = TableLayout(
    columns(
        app_id=LongType(),
        month_start=DateType(),
        days_seen=LongType(),
        min_followers=LongType(),
        max_followers=LongType(),
        avg_followers=DoubleType(),
        last_followers=LongType(),
        last_positive=LongType(),
        last_negative=LongType(),
        last_owners=LongType(),
        day_bits=IntegerType(),
    ),
    partition_by="month_start",
    cluster_by=("app_id",),
    description="Monthly figures of apps, kept beyond the retention of the daily table",
)


def delete_day(table: StoredTable, day: date | None = None) -> list[PartitionValue]:
    """Drop the partition for `day` (default: today in UTC) and list it if it existed."""
    return table.drop_partitions(table.is_in([day_or_today(day)]))


def _retention_cutoff(today: date | None, retention_days: int) -> Column:
    if retention_days < 1:
        raise ValueError(f"retention_days must be at least 1, got {retention_days}")
    return date_literal(day_or_today(today) - timedelta(days=retention_days))


def drop_expired_partitions(
    table: StoredTable, today: date | None = None, retention_days: int = RETENTION_DAYS
) -> list[PartitionValue]:
    """Drop and return the partitions dated at least `retention_days` before `today`.

    Rows with a null date are retained.
    """
    return table.drop_partitions(
        col("scrape_date") <= _retention_cutoff(today, retention_days)
    )


def reload_day(pages: DataFrame, table: StoredTable, day: date | None = None) -> int:
    """Rebuild the partition for `day` (default: today in UTC) and return the reloaded row count.

    The existing partition is left unchanged if the day has no usable pages.
    """
    day_pages = pages.filter(is_on_utc_day(col("fetched_at"), day_or_today(day)))
    rows, metrics = checkpoint_with_metrics(
        get_daily_rows(
            to_metric_rows(extract_observations(day_pages, drop_blocked=True))
        ),
        rows=count("*"),
    )
    if metrics["rows"]:
        table.replace_partitions(rows)
    log.info("%s: %d rows reloaded", table.name, metrics["rows"])
    return metrics["rows"]


def backfill_missing_counts(pages: DataFrame, table: StoredTable) -> MergeCounts:
    """Backfill each null count from the latest accepted page with a value for that app and day.

    Only pages for rows with a null count are parsed, and only changed partitions are rewritten.
    """
    dated_pages = pages.withColumn("scrape_date", utc_date(col("fetched_at")))
    incomplete_rows = table.read_for_update(table.partitions_of(dated_pages)).filter(
        has_key() & greatest(*map(isnull, COUNT_COLUMNS))
    )
    null_flags = (
        bool_or(isnull(name)).alias(f"lacks_{name}") for name in COUNT_COLUMNS
    )
    incomplete_keys = checkpoint(incomplete_rows.groupBy(*KEY_COLUMNS).agg(*null_flags))
    observations = extract_observations(
        prefilter_by_keys(dated_pages, incomplete_keys).drop("scrape_date")
    )
    can_backfill = greatest(
        *(col(f"lacks_{name}") & isnotnull(name) for name in COUNT_COLUMNS)
    )
    backfill_values, metrics = checkpoint_with_metrics(
        get_latest_counts(to_metric_rows(observations))
        .join(incomplete_keys, list(KEY_COLUMNS))
        .filter(can_backfill),
        days=collect_distinct_strings("scrape_date"),
    )
    if not metrics["days"]:
        return MergeCounts()
    backfilled = fill_missing_counts(table.read(metrics["days"]), backfill_values)
    update_metrics = Observation()
    table.replace_partitions(
        backfilled.observe(update_metrics, expr("count_if(merge_action = 'updated')"))
    )
    (updated_count,) = update_metrics.get.values()
    log.info("%s: %d rows filled", table.name, updated_count)
    return MergeCounts(updated=updated_count, affected=updated_count)


def compact(table: StoredTable) -> list[PartitionValue]:
    """Deduplicate the table to the latest row per key and return the rewritten partitions.

    All rows with a null key are retained.
    """
    duplicate_keys = count_rows_per_key(table.read_for_update()).filter(
        col("stored_rows") > 1
    )
    partitions = table.partitions_of(duplicate_keys)
    if partitions:
        existing_rows = table.read(partitions)
        table.replace_partitions(
            get_daily_rows(existing_rows).unionByName(existing_rows.filter(~has_key()))
        )
    log.info("%s: %d days compacted", table.name, len(partitions))
    return partitions


def roll_up_months(
    daily_metrics: DataFrame,
    rollup: StoredTable,
    today: date | None = None,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Refresh a `MONTHLY_ROLLUP` table from the daily table.

    A month's stored aggregates are preserved if they cover an expired day that is no longer in the
    daily table. All other months are recomputed, or dropped if they no longer have any rows.
    """
    recomputed = checkpoint(build_monthly_rollup(daily_metrics))

    def aggregate_day_bits(monthly_rows: DataFrame, alias: str) -> DataFrame:
        return monthly_rows.groupBy("month_start").agg(bit_or("day_bits").alias(alias))

    cutoff = _retention_cutoff(today, retention_days)
    month_start = col("month_start")
    cutoff_bit = when(
        month_start <= cutoff, day_of_month_bit(least(cutoff, last_day(month_start)))
    )
    # Aggregates with a null day bitmask are assumed to cover every day of the month.
    missing_day_bits = coalesce("stored", lit(-1)).bitwiseAND(
        bitwise_not(zeroifnull("held"))
    )
    coverage = aggregate_day_bits(rollup.read_for_update(), "stored").join(
        aggregate_day_bits(recomputed, "held"), "month_start", "left"
    )
    finalized_months = rollup.partitions_of(
        coverage.filter(missing_day_bits.bitwiseAND(cutoff_bit + (cutoff_bit - 1)) != 0)
    )
    updates = recomputed.filter(~rollup.is_in(finalized_months))
    rollup.replace_partitions(updates)
    rollup.drop_partitions(
        ~rollup.is_in(finalized_months + rollup.partitions_of(updates))
    )

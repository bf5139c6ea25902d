"""Catalog change detection and coverage of the catalog in the daily table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    get,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from apptally.functions.literals import date_literal
from apptally.functions.times import day_or_today, utc_date
from apptally.operators.catalog import get_valid_entries
from apptally.operators.daily import max_row_per_key, has_any_count
from apptally.operators.ordering import with_row_number
from apptally.scratch import checkpoint_with_metrics


def catalog_changes(docs: DataFrame) -> DataFrame:
    """Return the apps `added`, `removed` or `renamed` between consecutive catalog snapshots.

    An app's name on each date comes from its latest entry. Dates with no valid entries are skipped.
    """
    entries = get_valid_entries(docs.filter(col("fetched_at").isNotNull()))
    dated_entries = entries.withColumn("day", utc_date(col("fetched_at")))
    latest_entries = max_row_per_key(
        dated_entries, ("app_id", "day"), ("fetched_at", "doc_id", "pos")
    )
    sorted_dates = sort_array(collect_set("day")).cast("array<string>")
    listings, stats = checkpoint_with_metrics(
        latest_entries.select("app_id", "day", "name"), days=sorted_dates
    )
    snapshot_dates = lit(list(stats["days"])).cast("array<date>")

    snapshot_index = col("turn")
    name = col("name")
    app_window = Window.partitionBy("app_id").orderBy("turn")

    def name_at_offset(offset: int) -> Column:
        is_listed = (
            lead(snapshot_index, offset).over(app_window) == snapshot_index + offset
        )
        return when(is_listed, lead(name, offset).over(app_window))

    def build_transition(target_index: Column, old: Column, new: Column) -> Column:
        return struct(
            target_index.alias("turn"), old.alias("old_name"), new.alias("new_name")
        )

    # Each listing emits the transition into its snapshot, plus a removal if the next one lacks the app.
    prev_name = col("name_before")
    next_name = col("name_after")
    transitions = array(
        build_transition(snapshot_index, prev_name, name),
        when(next_name.isNull(), build_transition(snapshot_index + 1, name, next_name)),
    )
    old_name = col("old_name")
    new_name = col("new_name")
    change_type = (
        when(old_name.isNull(), "added")
        .when(new_name.isNull(), "removed")
        .otherwise("renamed")
    )
    return (
        listings.withColumn(
            "turn", array_position(snapshot_dates, col("day")).cast("int") - 1
        )
        .withColumns(
            {"name_before": name_at_offset(-1), "name_after": name_at_offset(1)}
        )
        .select("app_id", inline(transitions))
        .filter(
            snapshot_index.between(1, len(stats["days"]) - 1)
            & ~old_name.eqNullSafe(new_name)
        )
        .select(
            get(snapshot_dates, snapshot_index).alias("catalog_date"),
            "app_id",
            get(snapshot_dates, snapshot_index - 1).alias("previous_date"),
            change_type.alias("change_type"),
            old_name,
            new_name,
        )
    )


def build_pending_worklist(
    docs: DataFrame, metrics: DataFrame, day: date | None = None
) -> DataFrame:
    """Return the catalog apps with no counts on `day`, numbered with the stalest first."""
    as_of_date = date_literal(day_or_today(day))
    coverage = (
        metrics.filter((col("scrape_date") <= as_of_date) & has_any_count())
        .groupBy("app_id")
        .agg(F.max("scrape_date").alias("last_covered"))
    )
    apps = (
        get_valid_entries(docs)
        .select("app_id")
        .distinct()
        .join(coverage, "app_id", "left")
    )
    pending_apps = apps.filter(~col("last_covered").eqNullSafe(as_of_date))
    return with_row_number(pending_apps, ["last_covered", "app_id"], "work_no")

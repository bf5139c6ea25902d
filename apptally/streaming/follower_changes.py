"""Streaming day-over-day follower changes per app, with corrections for late-arriving rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, last, struct, when
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from apptally.functions.literals import date_literal, collect_distinct_strings
from apptally.operators.daily import app_history_window, get_daily_rows
from apptally.operators.merge import prefilter_by_keys
from apptally.operators.skew import IdSet
from apptally.schema import KEY_COLUMNS, columns
from apptally.scratch import checkpoint_with_metrics
from apptally.sources.tables import StoredTable, TableLayout
from apptally.streaming.increments import append_segment, run_available_now

# Sort key for selecting the latest row per app and day, which supplies the follower count.
_VERSION_COLUMNS = ("scraped_at", "title_name", "current_followers")
_DERIVED_COLUMNS = ("previous_date", "previous_followers", "followers_change")

FOLLOWER_CHANGES = TableLayout(
    columns(
        app_id=LongType(),
        scrape_date=DateType(),
        current_followers=LongType(),
        previous_date=DateType(),
        previous_followers=LongType(),
        followers_change=LongType(),
        scraped_at=TimestampType(),
        title_name=StringType(),
    ),
    partition_by="scrape_date",
    cluster_by=("app_id",),
    description="The newest row of every app and day, with its change in followers",
)
LAST_DAYS = TableLayout(
    columns(app_id=LongType(), last_day=DateType(), segment=IntegerType()),
    partition_by="segment",
    cluster_by=("app_id",),
    description="Per segment of increments, the last day on which each app has a row",
)


def track_follower_changes(
    metrics: DataFrame, table: StoredTable, progress_path: str
) -> DataFrame:
    """Update a `FOLLOWER_CHANGES` table from the stream and return rows with a follower count.

    Days whose latest row has a null count are also stored, so a stale row cannot overwrite them.
    An auxiliary table, `TABLE_last_days`, indexes the date of each app's latest row.
    """
    last_days = table.companion("_last_days", LAST_DAYS)
    if table.partitions() and not last_days.partitions():
        append_segment(
            last_days,
            table.read().select(*KEY_COLUMNS).toDF("app_id", "last_day"),
            _latest,
        )
    run_available_now(
        metrics,
        progress_path,
        lambda batch_df, _: _apply_micro_batch(table, last_days, batch_df),
    )
    with_followers = table.read().filter(col("current_followers").isNotNull())
    return with_followers.select(*KEY_COLUMNS, "current_followers", *_DERIVED_COLUMNS)


def _latest(days: DataFrame) -> DataFrame:
    return days.groupBy("app_id").agg(F.max("last_day").alias("last_day"))


def _apply_micro_batch(
    table: StoredTable, last_days: StoredTable, batch_df: DataFrame
) -> None:
    """Rewrite only the date partitions in which the micro-batch inserts or updates a row."""
    incoming, incoming_stats = checkpoint_with_metrics(
        get_daily_rows(batch_df).select(*KEY_COLUMNS, *_VERSION_COLUMNS),
        rows=count("*"),
    )
    if not incoming_stats["rows"]:
        return
    context = get_stored_context(
        table.read_for_update(), last_days.read_for_update(), incoming
    )
    changed, change_stats = checkpoint_with_metrics(
        _compute_changed_rows(context, incoming),
        days=collect_distinct_strings("scrape_date"),
    )
    if change_stats["days"]:
        unchanged = table.read(change_stats["days"]).join(
            changed, list(KEY_COLUMNS), "left_anti"
        )
        table.replace_partitions(unchanged.unionByName(changed))
    append_segment(
        last_days, incoming.select(*KEY_COLUMNS).toDF("app_id", "last_day"), _latest
    )


def get_stored_context(
    stored: DataFrame, last_days: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the stored rows that `incoming` depends on or may update.

    For an app with in-order data, this is its latest row. For an app with late data, it is every
    row from the earliest late date onward. An app missing from `last_days` is either new or being
    replayed after an interrupted run.
    """
    first_days = incoming.groupBy("app_id").agg(F.min("scrape_date").alias("first_day"))
    is_late = col("first_day") < col("last_day")
    existing_apps, stats = checkpoint_with_metrics(
        first_days.join(_latest(last_days), "app_id"),
        size=count("*"),
        earliest=F.min(when(is_late, col("first_day"))).cast("string"),
    )
    if not stats["size"]:
        return stored.limit(0)
    latest_keys = (
        existing_apps.filter(~is_late).select("app_id", "last_day").toDF(*KEY_COLUMNS)
    )
    context = prefilter_by_keys(stored, latest_keys).join(
        latest_keys, list(KEY_COLUMNS), "left_semi"
    )
    if stats["earliest"] is None:
        return context
    late_apps = existing_apps.filter(is_late)
    candidates = IdSet.of(late_apps).keep(
        stored.filter(col("scrape_date") >= date_literal(stats["earliest"]))
    )
    affected = candidates.join(late_apps, "app_id").filter(
        col("scrape_date") >= col("first_day")
    )
    return context.unionByName(affected.select(*stored.columns))


def _compute_changed_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge `incoming` with `stored`, recompute follower changes and return new or updated rows.

    Earlier history is not needed: each app's first row in `stored` already carries the previous
    date and follower count.
    """
    derived = struct(*_DERIVED_COLUMNS)
    old = stored.select(
        *KEY_COLUMNS,
        struct(*_VERSION_COLUMNS).alias("old"),
        derived.alias("old_derived")
    )
    new = incoming.select(*KEY_COLUMNS, struct(*_VERSION_COLUMNS).alias("new"))
    followers = col("current_followers")
    preceding_window = app_history_window().rowsBetween(Window.unboundedPreceding, -1)
    non_null_reading = when(followers.isNotNull(), struct("scrape_date", followers))
    app_window = Window.partitionBy("app_id")
    stored_previous = struct(
        col("old_derived.previous_date").alias("scrape_date"),
        col("old_derived.previous_followers").alias("current_followers"),
    )
    baseline = F.max(
        when(stored_previous["scrape_date"] < col("start"), stored_previous)
    ).over(app_window)
    is_unchanged = col("newest").eqNullSafe(col("old")) & (
        derived == col("old_derived")
    )
    return (
        old.join(new, list(KEY_COLUMNS), "full")
        .withColumn("newest", greatest("old", "new"))
        .select("*", "newest.*")
        .withColumn("start", F.min("scrape_date").over(app_window))
        .withColumn(
            "previous",
            coalesce(last(non_null_reading, True).over(preceding_window), baseline),
        )
        .withColumns(
            {
                "previous_date": col("previous.scrape_date"),
                "previous_followers": col("previous.current_followers"),
                "followers_change": followers - col("previous.current_followers"),
            }
        )
        .filter(~is_unchanged)
        .select(*stored.columns)
    )

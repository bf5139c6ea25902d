"""CLI command handlers. Each handler's docstring is its help text, and its result is printed."""

import inspect
from collections.abc import Callable

from apptally import schema
from apptally.cli.options import (
    CATALOG,
    DAY,
    DROP_BLOCKED,
    MAX_APPS,
    OUTPUT,
    PAGES,
    RECORDS,
    REJECTS,
    STAGING,
    STREAM,
    TABLE,
    Invocation,
    Option,
    app_ids_option,
    option,
    path,
)
from apptally.functions.times import day_or_today
from apptally.operators.catalog import DEFAULT_URL_TEMPLATE
from apptally.plans import collect, ingest, load, maintain, publish
from apptally.queries.index import named_queries
from apptally.sources.metrics_table import metrics_table
from apptally.sources.outputs import write_result
from apptally.sources.parquet import read_table
from apptally.sources.staging_csv import write_staging_csv
from apptally.streaming import fetch_health, follower_changes, new_apps, retry_bursts
from apptally.streaming import ingest as streamed

COMMANDS: dict[str, tuple[Callable[[Invocation], object], tuple[Option, ...]]] = {}

_STAGED_OPTION = path(
    "--staged", "Parquet table of batch_id and the eight columns of the daily table"
)
_RETENTION_OPTION = option(
    "--retention-days", "days kept", type=int, default=maintain.RETENTION_DAYS
)


def command(*options: Option):
    def register(handler: Callable[[Invocation], object]):
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command(
    option("--rows", "Parquet table to fill it with; empty by default", metavar="PATH"),
    option("--environment", "label to store", default="production"),
    option("--data-source", "label to store", default="app_pages"),
    *TABLE,
)
def create_table(run: Invocation):
    """Create or replace the daily table."""
    spark, args = run.spark, run.args
    table = metrics_table(
        spark, args.table, args.location, args.environment, args.data_source
    )
    empty_df = spark.createDataFrame([], schema.METRICS)
    table.replace(
        read_table(spark, args.rows, schema.METRICS) if args.rows else empty_df
    )
    return {"rows": table.read().count()}


@command(CATALOG, PAGES, *TABLE, OUTPUT, DAY)
def daily_run(run: Invocation):
    """Ingest the pages, then publish the view and the four reports."""
    inputs = run.documents(CATALOG), run.documents(PAGES), run.target_table()
    report, _ = publish.ingest_and_report(*inputs, run.args.output, run.args.day)
    return report


@command(
    CATALOG,
    PAGES,
    *TABLE,
    REJECTS,
    app_ids_option(required=False),
    MAX_APPS,
    DROP_BLOCKED,
)
def ingest_batch(run: Invocation):
    """Extract the pages of the catalog's apps and upsert the daily table."""
    return ingest.ingest_batch(
        run.documents(CATALOG),
        run.documents(PAGES),
        run.target_table(),
        run.args.rejects,
        ids=run.watchlist(),
        max_apps=run.args.max_apps,
        drop_blocked=run.args.drop_blocked,
    )


@command(CATALOG, PAGES, *TABLE, OUTPUT, MAX_APPS)
def ingest_current_catalog(run: Invocation):
    """Ingest the pages of apps in the latest catalog download and write each app's status."""
    inputs = run.documents(CATALOG), run.documents(PAGES), run.target_table()
    report, app_statuses = ingest.ingest_current_catalog(*inputs, run.args.max_apps)
    write_result(app_statuses, run.args.output)
    return report


@command(CATALOG, app_ids_option(required=True), PAGES, *TABLE)
def ingest_watchlist(run: Invocation):
    """Extract the pages of watchlist apps, stage them as CSV and merge them."""
    inputs = run.documents(CATALOG), run.watchlist(), run.documents(PAGES)
    report, _ = ingest.ingest_watchlist(*inputs, run.target_table())
    return report


@command(
    CATALOG,
    OUTPUT,
    REJECTS,
    option(
        "--max-apps", "take only each document's first N ids", type=int, metavar="N"
    ),
    option(
        "--url-template",
        "page address containing {app_id}",
        default=DEFAULT_URL_TEMPLATE,
    ),
)
def worklist(run: Invocation):
    """Build a numbered list of page URLs from each catalog document."""
    args = run.args
    docs = run.documents(CATALOG)
    worklists = collect.build_worklists(
        docs, args.rejects, args.max_apps, args.url_template
    )
    return {"rows": write_result(worklists, args.output)}


@command(app_ids_option(required=True), PAGES, OUTPUT, REJECTS)
def collect_records(run: Invocation):
    """Write the selected apps' pages as JSON records."""
    pages = run.documents(PAGES)
    return collect.collect_records(
        run.watchlist(), pages, run.args.output, run.args.rejects
    )


@command(PAGES, OUTPUT)
def quarantine_pages(run: Invocation):
    """Quarantine pages that yield no usable record, including bot checks."""
    return {
        "rows": collect.quarantine_pages(run.documents(PAGES), run.args.output).count()
    }


@command(RECORDS, *TABLE, REJECTS)
def load_records(run: Invocation):
    """Parse JSON records into typed rows, stage them as CSV and merge them."""
    return load.load_records(
        run.documents(RECORDS), run.target_table(), run.args.rejects
    )


@command(STAGING, *TABLE, REJECTS)
def load_staging(run: Invocation):
    """Merge the valid staging files left by interrupted runs."""
    return load.load_staging_files(
        run.documents(STAGING), run.target_table(), run.args.rejects
    )


@command(_STAGED_OPTION, *TABLE)
def merge_batches(run: Invocation):
    """Merge staged batches in order, applying each atomically and at most once."""
    staged = read_table(run.spark, run.args.staged, schema.STAGED_METRICS)
    return load.merge_batches(staged, run.target_table())


@command(_STAGED_OPTION, *TABLE, REJECTS)
def merge_if_newer(run: Invocation):
    """Merge staged rows without letting older data replace newer."""
    staged = read_table(run.spark, run.args.staged, schema.STAGED_METRICS)
    return load.merge_if_newer(staged, run.target_table(), run.args.rejects)


@command(*TABLE, OUTPUT)
def export_csv(run: Invocation):
    """Write the daily table as staging CSV."""
    write_staging_csv(run.daily_table().read(), run.args.output)
    return {"output": run.args.output}


@command(*TABLE, OUTPUT, DAY)
def report(run: Invocation):
    """Publish the latest view and the four reports."""
    published = publish.publish_reports(
        run.daily_table(), run.args.output, run.args.day
    )
    return {name: df.count() for name, df in published.items()}


@command(*TABLE, DAY)
def delete_day(run: Invocation):
    """Remove one day from the daily table."""
    return {"removed": maintain.delete_day(run.daily_table(), run.args.day)}


@command(*TABLE, DAY, _RETENTION_OPTION)
def expire(run: Invocation):
    """Drop the partitions that are past retention as of the given day."""
    args = run.args
    return {
        "removed": maintain.drop_expired_partitions(
            run.daily_table(), args.day, args.retention_days
        )
    }


@command(PAGES, *TABLE, DAY)
def reload_day(run: Invocation):
    """Overwrite one day with rows re-extracted from its pages."""
    return {
        "rows": maintain.reload_day(
            run.documents(PAGES), run.daily_table(), run.args.day
        )
    }


@command(PAGES, *TABLE)
def backfill(run: Invocation):
    """Fill null counts from archived pages."""
    return maintain.backfill_missing_counts(run.documents(PAGES), run.daily_table())


@command(*TABLE)
def compact(run: Invocation):
    """Deduplicate the daily table, keeping the latest row per app and day."""
    return {"rewritten": maintain.compact(run.daily_table())}


@command(*TABLE, DAY, _RETENTION_OPTION)
def roll_up(run: Invocation):
    """Update TABLE_monthly, one row per app and month. Run it before `expire`."""
    daily = run.daily_table()
    rollup = run.table(maintain.MONTHLY_ROLLUP, "_monthly")
    maintain.roll_up_months(daily.read(), rollup, run.args.day, run.args.retention_days)
    return {"rows": rollup.read().count()}


@command(*STREAM, REJECTS, DROP_BLOCKED)
def stream_pages(run: Invocation):
    """Merge the page files that have landed since the last run."""
    args, table = run.args, run.target_table()
    pages = run.landed(schema.PAGES)
    streamed.ingest_pages(pages, table, args.progress, args.rejects, args.drop_blocked)
    return {"rows": table.read().count()}


@command(*STREAM, REJECTS)
def stream_records(run: Invocation):
    """Merge the JSON records that have landed since the last run."""
    records = run.landed(schema.SCRAPED_RECORDS)
    table = run.target_table()
    streamed.load_records(records, table, run.args.progress, run.args.rejects)
    return {"rows": table.read().count()}


@command(*STREAM)
def stream_follower_trend(run: Invocation):
    """Update a table of day-to-day follower changes from landed metric rows."""
    rows = run.landed(schema.METRICS)
    table = run.table(follower_changes.FOLLOWER_CHANGES)
    return {
        "rows": follower_changes.track_follower_changes(
            rows, table, run.args.progress
        ).count()
    }


@command(*STREAM)
def stream_fetch_health(run: Invocation):
    """Update a table of hourly failures and bot checks from landed pages."""
    pages = run.landed(schema.PAGES)
    table = run.table(fetch_health.HOURLY_HEALTH)
    return {
        "rows": fetch_health.track_fetch_health(pages, table, run.args.progress).count()
    }


@command(*STREAM, OUTPUT)
def stream_retry_bursts(run: Invocation):
    """Update TABLE and TABLE_attempts from landed pages, and write out the retry bursts."""
    tables = run.table(retry_bursts.ATTEMPTS, "_attempts"), run.table(
        retry_bursts.DAILY_BURSTS
    )
    bursts = retry_bursts.track_retry_bursts(
        run.landed(schema.PAGES), *tables, run.args.progress
    )
    return {"rows": write_result(bursts, run.args.output)}


@command(*STREAM)
def stream_new_apps(run: Invocation):
    """Update the registry of all apps ever listed from landed catalog documents."""
    docs = run.landed(schema.CATALOG_DOCS)
    table = run.table(new_apps.APP_REGISTRY)
    return {"rows": new_apps.register_apps(docs, table, run.args.progress).count()}


@command(
    option(
        "name", "one of: %(choices)s", choices=sorted(named_queries()), metavar="NAME"
    ),
    path("--data", "folder with one NAME.parquet per input table"),
    OUTPUT,
    DAY,
)
def query(run: Invocation):
    """Run a named query over a data set, which is left unchanged, and write the result."""
    args = run.args
    query_fn = named_queries()[args.name]
    accepts_day = "day" in inspect.signature(query_fn).parameters
    if args.day and not accepts_day:
        raise ValueError(f"{args.name} has no day to set")
    day_kwargs = {"day": day_or_today(args.day)} if accepts_day else {}
    return {
        "rows": write_result(query_fn(run.spark, args.data, **day_kwargs), args.output)
    }

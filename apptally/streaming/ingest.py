"""Streaming upserts of pages and records into the daily table.

A row replaces a stored row only if it is newer, so arrival order and replays do not affect the
result. Rejected rows are written to `rejects_path/increment=N`, which is overwritten on replay.
"""

from pyspark.sql import DataFrame

from apptally.operators.daily import get_daily_rows
from apptally.operators.pages import (
    extract_observations,
    to_metric_rows,
    get_rejected_observations,
)
from apptally.operators.records import validate_records, split_rejects_by_record
from apptally.plans.collect import checkpoint_observations
from apptally.plans.upsert import upsert
from apptally.scratch import checkpoint
from apptally.sources.outputs import write_result
from apptally.sources.parquet import spread
from apptally.sources.tables import StoredTable
from apptally.streaming.increments import run_available_now


def ingest_pages(
    pages: DataFrame,
    table: StoredTable,
    progress_path: str,
    rejects_path: str,
    drop_blocked: bool = False,
) -> None:
    """Extract metrics from the stream's unprocessed pages and upsert them into `table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations, _ = checkpoint_observations(
            extract_observations(spread(batch_df), drop_blocked)
        )
        write_result(
            get_rejected_observations(observations),
            f"{rejects_path}/increment={batch_id}",
        )
        upsert(table, get_daily_rows(to_metric_rows(observations)), only_if_newer=True)

    run_available_now(pages, progress_path, process_batch)


def load_records(
    records: DataFrame, table: StoredTable, progress_path: str, rejects_path: str
) -> None:
    """Validate and upsert unprocessed records. An invalid timestamp rejects only that record."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_rows, rejects = split_rejects_by_record(
            checkpoint(validate_records(spread(batch_df)))
        )
        write_result(rejects, f"{rejects_path}/increment={batch_id}")
        upsert(table, get_daily_rows(valid_rows), only_if_newer=True)

    run_available_now(records, progress_path, process_batch)

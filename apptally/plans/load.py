"""Load jobs: merge collected records, staging files and staged rows into the daily table."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from apptally.operators import staging
from apptally.operators.batches import BatchSequence, batch_groups
from apptally.operators.daily import get_daily_rows, has_key
from apptally.operators.merge import count_rows_per_key
from apptally.operators.records import validate_records, split_rejects_by_run
from apptally.operators.skew import IdSet
from apptally.plans.upsert import MergeCounts, upsert, upsert_through_csv
from apptally.scratch import checkpoint
from apptally.sources.outputs import write_side_output
from apptally.sources.tables import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    batch_id: int
    outcome: str
    staged_rows: int
    inserted: int
    updated: int
    affected: int


def normalize_records(records: DataFrame, rejects_path: str) -> DataFrame:
    """Return accepted records as typed rows and write rejects, with reasons, to `rejects_path`."""
    rows, rejects = split_rejects_by_run(checkpoint(validate_records(records)))
    write_side_output(rejects, rejects_path)
    return rows


def load_records(
    records: DataFrame, table: StoredTable, rejects_path: str
) -> MergeCounts:
    """Upsert the latest accepted record per app and day via staging CSV."""
    return upsert_through_csv(table, normalize_records(records, rejects_path))


def validate_staging_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate and checkpoint the files, quarantining rejects with their content and reason."""
    validated_files = checkpoint(
        staging.validate_files(files).withColumn(
            "content", when(col("reason").isNotNull(), col("content"))
        )
    )
    write_side_output(staging.get_rejected_files(validated_files), quarantine_path)
    return validated_files


def load_staging_files(
    files: DataFrame, table: StoredTable, quarantine_path: str
) -> MergeCounts:
    """Merge valid files that have not been loaded yet, keeping the last staged row per key.

    A rerun would duplicate rows with a null key, so the table records a load receipt for each
    file to keep the job idempotent.
    """
    pending_files = IdSet.of(table.receipts("file_id"), "file_id").drop(files)
    validated_files = validate_staging_files(pending_files, quarantine_path)
    rows = staging.deduplicate_staged_rows(staging.explode_valid_rows(validated_files))
    return upsert(
        table, rows, receipts=staging.get_valid_files(validated_files).select("file_id")
    )


def merge_batches(staged: DataFrame, table: StoredTable) -> list[BatchReport]:
    """Merge the batches that have no load receipt yet, in ascending `batch_id` order.

    A batch is rejected entirely if multiple source rows match the same target row. Later batches
    are still processed.
    """
    pending_rows = IdSet.of(table.receipts("batch_id"), "batch_id").drop(staged)
    reports = []
    for partitions_by_batch in batch_groups(pending_rows):
        reports += _merge_batch_group(staged, partitions_by_batch, table)
    return reports


def _merge_batch_group(
    staged: DataFrame,
    partitions_by_batch: dict[int, set[str | None]],
    table: StoredTable,
) -> list[BatchReport]:
    def read_affected_partitions(batch_ids: Iterable[int]) -> DataFrame:
        return table.read_for_update(
            {day for batch_id in batch_ids for day in partitions_by_batch[batch_id]}
        )

    sequence = BatchSequence.resolve(
        staged,
        partitions_by_batch,
        count_rows_per_key(read_affected_partitions(partitions_by_batch)),
    )
    if merged_ids := sequence.merged_ids:
        receipts = table.spark.createDataFrame(pa.table({"batch_id": merged_ids}))
        table.replace_partitions(
            sequence.apply_to(read_affected_partitions(merged_ids)), receipts
        )
    reports = [
        BatchReport(**row.asDict()) for row in sorted(sequence.outcomes().collect())
    ]
    for report in reports:
        log.info("%s: %s", table.name, report)
    return reports


def merge_if_newer(
    staged: DataFrame, table: StoredTable, null_key_path: str
) -> MergeCounts:
    """Merge staged rows without overwriting newer data, regardless of arrival order or duplicates.

    Rows with a null key are written to `null_key_path` instead.
    """
    write_side_output(staged.filter(~has_key()), null_key_path)
    return upsert(table, get_daily_rows(staged), only_if_newer=True)

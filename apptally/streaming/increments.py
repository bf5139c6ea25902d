"""Micro-batch helpers shared by the streaming jobs.

The jobs accept arbitrarily late data, so they use no watermark. State that grows with the data is
kept in stored tables rather than in Spark's state store. Spark replays the last micro-batch after
an interrupted run, so every job must be idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from apptally.functions.literals import collect_distinct_strings
from apptally.scratch import checkpoint_with_metrics
from apptally.sources.tables import PartitionValue, StoredTable

# Tiered compaction factor: this many segments of one tier are merged into one of the next tier.
SEGMENTS_PER_FOLD = 8

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_available_now(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
    state_partitions: int | None = None,
) -> None:
    """Call `process_batch` on each available, unprocessed micro-batch of `stream`, then stop.

    Set `state_partitions` for streams with little state. Otherwise Spark maintains one state store
    for each of the session's shuffle partitions.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    # The query copies the session config on start, so the override can be reverted right after.
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
    try:
        query = writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_into_partitions(
    table: StoredTable, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> list[PartitionValue]:
    """Merge `rows` into the table using `merge_fn` and return the affected partitions."""
    partition_values = collect_distinct_strings(table.layout.partition_by)
    rows, stats = checkpoint_with_metrics(merge_fn(rows), partitions=partition_values)
    if affected_partitions := stats["partitions"]:
        table.replace_partitions(
            merge_fn(table.read_for_update(affected_partitions).unionByName(rows))
        )
    return affected_partitions


def append_segment(
    table: StoredTable, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Append `merge_fn(rows)` as a new partition of a table partitioned by `segment`.

    Apart from periodic compaction, a micro-batch writes only its own data, and readers apply
    `merge_fn` across all segments. `merge_fn` must be unaffected by duplicate rows, which a replay
    or an interrupted compaction can leave behind.
    """
    stored = table.read_for_update()
    segments = table.partitions()
    segment_id, compaction_span = max(segments, default=0) + 1, 1
    while segment_id % (compaction_span * SEGMENTS_PER_FOLD) == 0:
        compaction_span *= SEGMENTS_PER_FOLD
    should_compact = table.is_in(
        [segment for segment in segments if segment > segment_id - compaction_span]
    )
    merged = merge_fn(stored.filter(should_compact).drop("segment").unionByName(rows))
    table.replace_partitions(merged.withColumn("segment", lit(segment_id)))
    if compaction_span > 1:
        table.drop_partitions(should_compact)

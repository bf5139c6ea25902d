"""Compute the result of merging staged batches in sequence, processing them all at once.

A batch is refused, and has no effect, if it contains duplicates of a key that is already in the
table when the batch is applied. Keys are never deleted, so this depends only on whether the key is
in the stored table or in an earlier merged batch. A single pass collects those sources into one
bitmask per batch, the outcomes are derived from the bitmasks, and the table is rewritten once
instead of once per batch.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    create_map,
    lit,
    struct,
    when,
    zeroifnull,
)

from apptally.functions.literals import collect_distinct_strings
from apptally.operators.daily import has_key
from apptally.operators.merge import (
    merge_rows,
    prefilter_by_keys,
    values_struct,
    count_rows_per_key,
    build_merged_rows,
)
from apptally.operators.skew import detect_hot_keys, skew_aware_join
from apptally.schema import KEY_COLUMNS
from apptally.scratch import checkpoint

# A bitmask has 63 usable bits, and the lowest is reserved for the stored table.
BATCHES_PER_PASS = 62
_TABLE_BIT = 1


def batch_groups(staged: DataFrame) -> Iterator[dict[int, set[str | None]]]:
    """Yield batch ids with their scrape dates, in ascending order, in groups that fit one pass."""
    pending_df = staged.groupBy("batch_id").agg(collect_distinct_strings("scrape_date"))
    while group := pending_df.orderBy("batch_id").take(BATCHES_PER_PASS):
        yield {batch_id: set(dates) for batch_id, dates in group}
        if len(group) < BATCHES_PER_PASS:
            return
        pending_df = pending_df.filter(col("batch_id") > group[-1].batch_id)


@dataclass(frozen=True)
class BatchSequence:
    """Staged batches whose merge outcomes have been resolved.

    `tallies` has one row per batch and key. A batch's rows without a key are aggregated into a
    single row in which both key columns are null.
    """

    staged: DataFrame
    tallies: DataFrame
    merged_ids: list[int]

    @classmethod
    def resolve(
        cls, staged: DataFrame, batch_ids: Collection[int], stored_keys: DataFrame
    ) -> "BatchSequence":
        """Resolve `batch_ids`, in ascending order, against the table's `count_rows_per_key`."""
        staged = staged.filter(col("batch_id").isin(list(batch_ids)))
        key_cols = (when(has_key(), col(name)).alias(name) for name in KEY_COLUMNS)
        batch_keys = staged.groupBy("batch_id", *key_cols).agg(
            count("*").alias("staged_rows"), F.max(values_struct()).alias("values")
        )
        tallies = checkpoint(batch_keys.join(stored_keys, list(KEY_COLUMNS), "left"))
        return cls(staged, tallies, _mergeable_batch_ids(tallies, batch_ids))

    def outcomes(self) -> DataFrame:
        """Return each batch's `outcome`, `staged_rows`, `inserted`, `updated` and `affected`."""
        inserted = when(col("batch_id") == col("founder"), col("staged_rows"))
        updated = when(self._is_merged() & inserted.isNull(), col("table_rows"))
        return (
            self._with_founder()
            .groupBy("batch_id")
            .agg(
                when(self._is_merged(), "merged").otherwise("refused").alias("outcome"),
                F.sum("staged_rows").alias("staged_rows"),
                F.sum(zeroifnull(inserted)).alias("inserted"),
                F.sum(zeroifnull(updated)).alias("updated"),
            )
            .withColumn("affected", col("inserted") + col("updated"))
        )

    def added_keys(self) -> DataFrame:
        """Return the keys these batches insert, in the schema of `count_rows_per_key`."""
        new_keys = self._with_founder().filter(
            has_key() & (col("batch_id") == col("founder"))
        )
        return new_keys.select(*KEY_COLUMNS, col("staged_rows").alias("stored_rows"))

    def apply_to(self, stored: DataFrame) -> DataFrame:
        """Upsert the merged batches into `stored` and return each row with its `merge_action`."""
        per_key = self.tallies.filter(self._is_merged() & has_key()).groupBy(
            *KEY_COLUMNS
        )
        changes = per_key.agg(
            F.max("stored_rows").isNull().alias("is_new"),
            F.min("batch_id").alias("first_batch"),
            F.max(struct("batch_id", "values")).alias("last"),
        )
        updates = changes.filter(~col("is_new")).select(*KEY_COLUMNS, "last.values.*")

        # For a new key, insert all rows from its first batch; later batches overwrite their values.
        accepted_rows = self.staged.filter(self._is_merged())
        hot_keys = detect_hot_keys(accepted_rows, "app_id")
        new_key_rows = skew_aware_join(
            accepted_rows, changes.filter("is_new"), KEY_COLUMNS, "inner", hot_keys
        )
        inserts = new_key_rows.filter(col("batch_id") == col("first_batch"))
        is_overwritten = col("last.batch_id") > col("batch_id")
        values = when(is_overwritten, col("last.values")).otherwise(values_struct())
        insert_action = lit("inserted")
        return (
            merge_rows(stored, updates)
            .unionByName(build_merged_rows(inserts, values, insert_action))
            .unionByName(
                build_merged_rows(
                    accepted_rows.filter(~has_key()), values_struct(), insert_action
                )
            )
        )

    def _is_merged(self) -> Column:
        return col("batch_id").isin(self.merged_ids)

    def _with_founder(self) -> DataFrame:
        """Add `founder` (the batch that inserts the key, if any) and the key's `table_rows`."""
        can_insert = self._is_merged() & col("stored_rows").isNull()
        candidate = when(can_insert, struct("batch_id", "staged_rows"))
        first_insert = when(
            has_key(), F.min(candidate).over(Window.partitionBy(*KEY_COLUMNS))
        ).otherwise(candidate)
        return self.tallies.withColumn("first", first_insert).withColumns(
            {
                "founder": col("first.batch_id"),
                "table_rows": coalesce("stored_rows", "first.staged_rows"),
            }
        )


def _mergeable_batch_ids(tallies: DataFrame, batch_ids: Collection[int]) -> list[int]:
    """Return batches with no duplicate key that exists in the table or an earlier merged batch."""
    if not batch_ids:
        return []
    batch_bits = {
        batch_id: _TABLE_BIT << shift
        for shift, batch_id in enumerate(batch_ids, start=1)
    }
    bit_map = create_map(
        *(lit(item).cast("bigint") for pair in batch_bits.items() for item in pair)
    )
    batch_bit = bit_map[col("batch_id")]
    table_bit = when(col("stored_rows").isNotNull(), _TABLE_BIT).otherwise(0)
    per_key = tallies.filter(has_key()).groupBy(*KEY_COLUMNS)
    key_masks = per_key.agg(
        bit_or(batch_bit.bitwiseOR(table_bit)).alias("holders"),
        bit_or(when(col("staged_rows") > 1, batch_bit)).alias("repeaters"),
    )
    conflict_masks = key_masks.dropna().agg(
        *(
            bit_or(when(col("repeaters").bitwiseAND(bit) != 0, col("holders")))
            for bit in batch_bits.values()
        )
    )
    merged_ids, merged_mask = [], _TABLE_BIT
    for batch_id, conflict_mask in zip(batch_ids, conflict_masks.first()):
        if not (conflict_mask or 0) & merged_mask:
            merged_ids.append(batch_id)
            merged_mask |= batch_bits[batch_id]
    return merged_ids


def merge_stats(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute `BatchSequence.outcomes` for any number of batches without modifying the table."""
    stored_keys = count_rows_per_key(prefilter_by_keys(stored, staged))
    sequences: list[BatchSequence] = []
    for batch_ids in list(batch_groups(staged)) or [[]]:
        if sequences:
            stored_keys = checkpoint(
                stored_keys.unionByName(sequences[-1].added_keys())
            )
        sequences.append(BatchSequence.resolve(staged, batch_ids, stored_keys))
    return reduce(
        DataFrame.unionByName, (sequence.outcomes() for sequence in sequences)
    )

"""Skew-aware joins for data in which one app or run accounts for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, when

from apptally.scratch import checkpoint_with_metrics

# A key with more rows than this is a hot key: too large to shuffle to a single task.
CROWDED_ROWS = 50_000
# Maximum number of hot keys; any remaining key then accounts for under 0.1% of the rows.
CROWDED_VALUES = 1_000
# Maximum number of ids to broadcast, about 50 MB as a hash table.
BROADCAST_IDS = 1_000_000


def detect_hot_keys(rows: DataFrame, column: str) -> Column:
    """Return a non-null predicate matching the hot keys in `column`. Null can be a hot key.

    This eagerly runs a count over that column. With no hot keys, the predicate is a literal false,
    so Catalyst prunes any plan branch that depends on it.
    """
    hot_key_counts = rows.groupBy(column).count().filter(col("count") > CROWDED_ROWS)
    hot_keys = [
        row[0] for row in hot_key_counts.orderBy(desc("count")).take(CROWDED_VALUES)
    ]
    if not hot_keys:
        return lit(False)
    is_hot_key = col(column).isin([value for value in hot_keys if value is not None])
    return when(col(column).isNull(), None in hot_keys).otherwise(is_hot_key)


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str, is_hot_key: Column
) -> DataFrame:
    """Join `rows` to `lookup`, using a broadcast join for hot keys to avoid shuffling their rows.

    `is_hot_key` comes from `detect_hot_keys`. `lookup` must have at most one row per hot key and date,
    which bounds the broadcast side to `CROWDED_VALUES` times the number of dates at any data size.
    """
    key = list(key)
    hot_rows = rows.filter(is_hot_key)
    hot_lookup = lookup.filter(is_hot_key)
    non_hot_joined = rows.filter(~is_hot_key).join(lookup.filter(~is_hot_key), key, how)
    if how != "full":
        return non_hot_joined.unionByName(
            hot_rows.join(broadcast(hot_lookup), key, how)
        )
    # A full outer join cannot use a broadcast hash join, so union a left join and an anti join.
    unmatched = hot_lookup.join(hot_rows.select(key).distinct(), key, "left_anti")
    return non_hot_joined.unionByName(
        hot_rows.join(broadcast(hot_lookup), key, "left")
    ).unionByName(unmatched, allowMissingColumns=True)


@dataclass(frozen=True)
class IdSet:
    """The distinct ids of a column, with their count for choosing a join strategy when filtering."""

    ids: DataFrame
    column: str
    size: int
    listed: int

    @classmethod
    def of(cls, rows: DataFrame, column: str = "app_id") -> "IdSet":
        """Build a set of the non-null ids in `rows`. `listed` counts all rows, including nulls and duplicates."""
        id_counts, metrics = checkpoint_with_metrics(
            rows.groupBy(column).count(), size=count(column), listed=F.sum("count")
        )
        return cls(
            id_counts.select(column).dropna(),
            column,
            metrics["size"],
            metrics["listed"] or 0,
        )

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_IDS

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set (semi join)."""
        return self._filter(rows, "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set (anti join)."""
        return self._filter(rows, "left_anti") if self.size else rows

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            joined = rows.join(broadcast(self.ids), self.column, how)
        else:
            joined = skew_aware_join(
                rows, self.ids, [self.column], how, detect_hot_keys(rows, self.column)
            )
        return joined.select(*rows.columns)

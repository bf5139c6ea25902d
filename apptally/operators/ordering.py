"""Distributed sorts and exact ranks, medians and row numbers for groups too large for one task.

Ranks and medians split each group into narrow value buckets (the `band` column). Bucket sizes give
each bucket's offset, so only the distinct values within one bucket are ever sorted together. The
grouping key must have bounded cardinality, such as a date, because bucket statistics are broadcast.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from apptally.operators.skew import detect_hot_keys, skew_aware_join
from apptally.scratch import checkpoint

# Each bucket is 1/128 wide on a natural log scale, so its values differ by less than 1%.
_BUCKETS_PER_LOG_UNIT = 128
# Keeps the logarithm of even the smallest double positive.
_LOG_OFFSET = 800
# `monotonically_increasing_id` stores the row index in its low bits and the partition id above them.
_ROW_INDEX_BITS = 33


def _bucket_id(value: Column) -> Column:
    """Return an integer bucket id that is monotonically non-decreasing in `value`."""
    magnitude = floor(
        (log(F.abs(value.cast("double"))) + _LOG_OFFSET) * _BUCKETS_PER_LOG_UNIT
    )
    return zeroifnull(when(value < 0, -magnitude).otherwise(magnitude))


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Return row counts per `group` and `band`: bucket `size`, offset (`below`) and group `total`."""
    group_window = Window.partitionBy("group")
    bucket_sizes = counts.groupBy("group", "band").agg(F.sum("count").alias("size"))
    return bucket_sizes.withColumns(
        {
            "below": F.sum("size").over(group_window.orderBy("band")) - col("size"),
            "total": F.sum("size").over(group_window),
        }
    )


def _cumulative_count() -> Column:
    """Count the rows in the group whose value is less than or equal to the current value."""
    bucket_window = Window.partitionBy("group", "band").orderBy("value")
    return col("below") + F.sum("count").over(bucket_window)


def highest_first(rows: DataFrame, value: str) -> DataFrame:
    """Sort `rows` by `value` in descending order.

    Ties are broken by source partition id to avoid skew: a plain sort would send all rows with the
    same value to one task.
    """
    with_partition_id = rows.withColumn("origin", spark_partition_id())
    return with_partition_id.orderBy(desc(value), "origin").drop("origin")


def with_descending_rank(
    rows: DataFrame, group_col: str, value: str, output_col: str
) -> DataFrame:
    """Add the descending rank as `output_col`: 1 plus the number of the group's rows with a greater value.

    Neither `group_col` nor `value` may contain nulls.
    """
    rows = checkpoint(rows)
    value_counts = (
        rows.groupBy(group_col, value).count().toDF("group", "value", "count")
    )
    value_counts = value_counts.withColumn("band", _bucket_id(col("value")))
    ranks = value_counts.join(
        _compute_bucket_offsets(value_counts), ["group", "band"]
    ).select("group", "value", col("total") - _cumulative_count() + 1)
    ranked = skew_aware_join(
        rows,
        ranks.toDF(group_col, value, output_col),
        [group_col, value],
        "inner",
        detect_hot_keys(rows, value),
    )
    return ranked.select(*rows.columns, output_col)


def compute_medians(
    rows: DataFrame, group_cols: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value` per group, ignoring nulls and omitting all-null groups.

    For an even count, the median is the mean of the two middle values.
    """
    bucketed = rows.filter(col(value).isNotNull()).select(
        struct(*group_cols).alias("group"),
        _bucket_id(col(value)).alias("band"),
        col(value).alias("value"),
    )
    lower_pos = floor((col("total") + 1) / 2)
    upper_pos = floor(col("total") / 2) + 1

    def contains_median(end_pos: Column, size: Column) -> Column:
        return (end_pos >= lower_pos) & (end_pos - size < upper_pos)

    # At most two buckets per group, so this is safe to broadcast.
    median_buckets = _compute_bucket_offsets(
        bucketed.withColumn("count", lit(1))
    ).filter(contains_median(col("below") + col("size"), col("size")))
    return (
        bucketed.join(broadcast(median_buckets), ["group", "band"])
        .groupBy("group", "band", "below", "total", "value")
        .count()
        .withColumn("last", _cumulative_count())
        .filter(contains_median(col("last"), col("count")))
        .groupBy("group")
        .agg(avg("value").alias(output_col))
        .select("group.*", output_col)
    )


def with_row_number(
    rows: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as `output_col`, ascending by `order_cols` with nulls first.

    The sorted rows are checkpointed, so the numbering is stable across task retries.
    """
    indexed = checkpoint(
        rows.orderBy(*order_cols).withColumn(output_col, monotonically_increasing_id())
    )
    indexed = indexed.withColumn("part", shiftright(output_col, _ROW_INDEX_BITS))
    partition_sizes = sorted(indexed.groupBy("part").count().collect())
    partition_starts = list(
        accumulate((size for _, size in partition_sizes), initial=1)
    )[:-1]
    # One row per partition.
    offsets = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "part": [partition_id for partition_id, _ in partition_sizes],
                "start": partition_starts,
            },
            pa.schema({"part": pa.int64(), "start": pa.int64()}),
        )
    )
    row_number = col("start") + col(output_col) % (1 << _ROW_INDEX_BITS)
    return indexed.join(broadcast(offsets), "part").select(
        *rows.columns, row_number.alias(output_col)
    )

"""Upsert on (`app_id`, `scrape_date`), with dry-run reports of the resulting changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from apptally.functions.aggregates import last_non_null
from apptally.functions.literals import collect_distinct_strings, is_in_null_safe
from apptally.operators import skew
from apptally.operators.daily import get_daily_rows, has_key
from apptally.operators.skew import detect_hot_keys, skew_aware_join
from apptally.schema import (
    COUNT_COLUMNS,
    EXTRACTED_FIELDS,
    KEY_COLUMNS,
    METRIC_COLUMNS,
    RECENCY_ORDER,
)


def values_struct() -> Column:
    """Pack the six non-key columns into a struct that compares greater for the newer row."""
    return struct(*RECENCY_ORDER)


def build_merged_rows(keys: DataFrame, values: Column, action: Column) -> DataFrame:
    """Build daily table rows, plus `merge_action`, from keys and a `values_struct` column."""
    packed = keys.select(
        *KEY_COLUMNS, values.alias("values"), action.alias("merge_action")
    )
    return packed.select(*KEY_COLUMNS, "values.*", "merge_action").select(
        *METRIC_COLUMNS, "merge_action"
    )


def count_rows_per_key(stored: DataFrame) -> DataFrame:
    """Count the rows for each non-null key as `stored_rows`."""
    return (
        stored.filter(has_key())
        .groupBy(*KEY_COLUMNS)
        .agg(count("*").alias("stored_rows"))
    )


def _broadcast_filter_by_keys(
    df: DataFrame, keys: DataFrame, num_keys: int
) -> DataFrame:
    """Semi-join `df` to `keys` if `num_keys` is within the broadcast limit; otherwise return `df`."""
    if num_keys > skew.BROADCAST_IDS:
        return df
    return df.join(
        broadcast(keys.select(*KEY_COLUMNS)), list(KEY_COLUMNS), "left_semi"
    ).select(*df.columns)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows whose key is in `keys`, without shuffling `df`.

    Only matching dates are read. If `keys` is small enough to broadcast, rows are also filtered by key.
    """
    dates, num_keys = (
        keys.filter(has_key())
        .agg(collect_distinct_strings("scrape_date"), count("*"))
        .first()
    )
    return _broadcast_filter_by_keys(
        df.filter(is_in_null_safe("scrape_date", dates)),
        keys.filter(has_key()),
        num_keys,
    )


def _join_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, is_hot_key: Column
) -> DataFrame:
    """Full outer join stored and incoming rows, returning the key with `old` and `new` value structs."""
    old = stored.select(*KEY_COLUMNS, values_struct().alias("old"))
    new = incoming.select(*KEY_COLUMNS, values_struct().alias("new"))
    joined = skew_aware_join(
        old, new.filter(has_key()), KEY_COLUMNS, "full", is_hot_key
    )
    return joined.unionByName(new.filter(~has_key()), allowMissingColumns=True)


def _merge_action(only_if_newer: bool) -> Column:
    should_update = col("new") > col("old") if only_if_newer else col("new").isNotNull()
    return (
        when(col("old").isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("kept")
    )


def merge_rows(
    stored: DataFrame,
    incoming: DataFrame,
    only_if_newer: bool = False,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Upsert `incoming` into `stored`, setting `merge_action` to kept, updated or inserted.

    An update replaces the whole row, so its nulls overwrite stored values. Stored rows are never
    deleted. Null keys never match, so such rows are inserted. `incoming` must have unique keys; see
    `batches` for input with duplicates. `is_hot_key` is an optional precomputed `detect_hot_keys`
    predicate for the stored app ids.
    """
    joined = _join_stored_and_incoming(
        stored,
        incoming,
        detect_hot_keys(stored, "app_id") if is_hot_key is None else is_hot_key,
    )
    action = _merge_action(only_if_newer)
    values = when(action == "kept", col("old")).otherwise(col("new"))
    return build_merged_rows(joined, values, action)


def summarize_merge(
    stored: DataFrame,
    incoming: DataFrame,
    incoming_count: int,
    only_if_newer: bool,
    is_hot_key: Column,
) -> DataFrame:
    """Return a one-row dry-run summary of `merge_rows` for `incoming_count` incoming rows.

    It counts the rows `inserted` and `updated`, and lists the `days` on which any value changes.
    """
    action = _merge_action(only_if_newer)
    is_changed = (action != "kept") & ~col("new").eqNullSafe(col("old"))
    changed_day = when(
        is_changed, struct(col("scrape_date").cast("string").alias("day"))
    )
    return _join_stored_and_incoming(
        _broadcast_filter_by_keys(stored, incoming, incoming_count),
        incoming,
        is_hot_key,
    ).agg(
        *(count_if(action == name).alias(name) for name in ("inserted", "updated")),
        collect_set(changed_day)["day"].alias("days"),
    )


def get_latest_counts(df: DataFrame) -> DataFrame:
    """Return the latest non-null value of each count per key, breaking ties by the greater value."""
    return df.groupBy(*KEY_COLUMNS).agg(
        *(last_non_null(name, "scraped_at").alias(name) for name in COUNT_COLUMNS)
    )


def fill_missing_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Return all stored rows with null counts backfilled from `counts`, which must have unique keys."""
    lookup = counts.select(*KEY_COLUMNS, struct(*COUNT_COLUMNS).alias("found"))
    joined = skew_aware_join(
        stored, lookup, KEY_COLUMNS, "left", detect_hot_keys(stored, "app_id")
    )
    filled_counts = {name: coalesce(name, f"found.{name}") for name in COUNT_COLUMNS}
    is_unchanged = array(*filled_counts.values()) == array(*COUNT_COLUMNS)
    action = when(is_unchanged, "kept").otherwise("updated")
    return joined.withColumns({**filled_counts, "merge_action": action}).select(
        *METRIC_COLUMNS, "merge_action"
    )


def merge_conflicts(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the duplicate keys in each staged batch, flagging those already stored as conflicts."""
    versions = staged.filter(has_key()).groupBy("batch_id", *METRIC_COLUMNS).count()
    duplicate_keys = (
        versions.groupBy("batch_id", *KEY_COLUMNS)
        .agg(F.sum("count").alias("staged_rows"), count("*").alias("distinct_rows"))
        .filter(col("staged_rows") > 1)
    )
    return duplicate_keys.join(
        count_rows_per_key(prefilter_by_keys(stored, staged)), list(KEY_COLUMNS), "left"
    ).select(
        "batch_id",
        *KEY_COLUMNS,
        "staged_rows",
        "distinct_rows",
        zeroifnull("stored_rows").alias("stored_rows"),
        col("stored_rows").isNotNull().alias("is_conflict"),
    )


def change_feed(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per key and field where the latest staged row differs from the stored row."""

    def pack_latest_fields(df: DataFrame, alias: str) -> DataFrame:
        return get_daily_rows(df).select(
            *KEY_COLUMNS, struct(*EXTRACTED_FIELDS).alias(alias)
        )

    comparisons = [
        struct(
            lit(field).alias("field"),
            col(f"old.{field}").cast("string").alias("old_value"),
            col(f"new.{field}").cast("string").alias("new_value"),
        )
        for field in EXTRACTED_FIELDS
    ]
    old_value = col("old_value")
    new_value = col("new_value")
    change_type = (
        when(col("is_new_key"), "inserted")
        .when(old_value.isNull(), "filled")
        .when(new_value.isNull(), "blanked")
        .otherwise("changed")
    )
    return (
        pack_latest_fields(staged, "new")
        .join(
            pack_latest_fields(prefilter_by_keys(stored, staged), "old"),
            list(KEY_COLUMNS),
            "left",
        )
        .select(
            *KEY_COLUMNS,
            col("old").isNull().alias("is_new_key"),
            inline(array(*comparisons)),
        )
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            *KEY_COLUMNS,
            "field",
            change_type.alias("change_type"),
            old_value,
            new_value,
        )
    )

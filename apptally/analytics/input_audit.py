"""Data quality audits that explain why input is missing from or incorrect in the daily table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from apptally.functions.numbers import (
    NUMBER_PREFIX_PATTERN,
    SUFFIX_MULTIPLIERS,
    displayed_count,
)
from apptally.functions.text import WHITESPACE_PATTERN
from apptally.operators.catalog import get_valid_entries
from apptally.operators.pages import fetch_error
from apptally.operators.records import RECORD_REJECT_REASONS, validate_records
from apptally.operators.skew import detect_hot_keys, skew_aware_join

_SUFFIX_PATTERN = f"{WHITESPACE_PATTERN}*+(?i:[{''.join(SUFFIX_MULTIPLIERS)}])"
# Patterns that cause the first number in a string to be misparsed, in evaluation order.
_PARSE_ISSUE_PATTERNS = {
    "word_as_suffix": rf"[0-9.,]++{_SUFFIX_PATTERN}(?!illion)\p{{L}}",
    "foreign_separators": rf"(?![0-9.,]++{_SUFFIX_PATTERN})[0-9,]*+(?:\.|['’{WHITESPACE_PATTERN}](?=[0-9]{{3}}))[0-9]"
    r"|[0-9.]++,[0-9]{1,2}(?![0-9,])",
    "range": rf"[0-9.,]+?(?:{_SUFFIX_PATTERN})?{WHITESPACE_PATTERN}*+(?:\.\.|[-–]){WHITESPACE_PATTERN}*+[0-9]",
    "sign": r"(?<=[-−])",
}


def audit_watchlist(
    watchlist: DataFrame, docs: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return each watchlist entry with its app's page counts and the first matching `finding`.

    The findings are `missing_id`, `repeated`, `unknown_app` (not in the catalog and never fetched,
    so likely a typo), `never_fetched`, `always_failed` and `ok`.
    """
    catalog_apps = (
        get_valid_entries(docs).groupBy("app_id").agg(lit(True).alias("is_listed"))
    )
    page_counts = pages.groupBy("app_id").agg(
        count("*").alias("pages"),
        count_if(fetch_error().isNull()).alias("accepted_pages"),
    )
    app_stats = (
        watchlist.groupBy("app_id")
        .agg(F.min("entry_id").alias("first_entry"))
        .join(catalog_apps, "app_id", "left")
        .join(page_counts, "app_id", "left")
    )
    finding = (
        when(col("app_id").isNull(), "missing_id")
        .when(col("entry_id") > col("first_entry"), "repeated")
        .when(col("accepted_pages") > 0, "ok")
        .when(col("pages") > 0, "always_failed")
        .when(col("is_listed"), "never_fetched")
        .otherwise("unknown_app")
    )
    return (
        skew_aware_join(
            watchlist,
            app_stats,
            ["app_id"],
            "left",
            detect_hot_keys(watchlist, "app_id"),
        )
        .fillna({"is_listed": False, "pages": 0, "accepted_pages": 0})
        .withColumn("finding", finding)
        .select("entry_id", "app_id", "is_listed", "pages", "accepted_pages", "finding")
    )


def run_outcomes(records: DataFrame) -> DataFrame:
    """Count each run's records by reject reason and report how many would be loaded.

    Any invalid timestamp fails the whole run, in which case no records are loaded.
    """
    reason = col("reason")
    per_run = (
        validate_records(records)
        .groupBy("run_id")
        .agg(
            count("*").alias("records"),
            count_if(reason.isNull()).alias("sound"),
            *(count_if(reason == name).alias(name) for name in RECORD_REJECT_REASONS),
        )
    )
    is_failed = col("bad_time") > 0
    loaded_count = when(is_failed, 0).otherwise(col("sound"))
    return per_run.withColumns({"is_failed": is_failed, "loaded": loaded_count})


def audit_count_parsing(raw_counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the parse outcomes for each column of displayed counts, with an example of each.

    `reading` is `no_number`, `unreadable`, a known parse issue (`word_as_suffix` for "5 members",
    `foreign_separators` for "1.234", `range` for "20 .. 50", `sign` for "-5"), or else `sound`.
    """
    text = col("text")
    outcome = when(text.isNull() | ~text.rlike(r"\p{Nd}"), "no_number")
    outcome = outcome.when(displayed_count(text).isNull(), "unreadable")
    for issue, pattern in _PARSE_ISSUE_PATTERNS.items():
        outcome = outcome.when(
            text.rlike(f"{NUMBER_PREFIX_PATTERN}(?:{pattern})"), issue
        )
    return (
        raw_counts.unpivot([], list(fields), "field", "text")
        .groupBy("field", outcome.otherwise("sound").alias("reading"))
        .agg(count("*").alias("texts"), F.min(text).alias("example"))
        .withColumn("example_count", displayed_count(col("example")))
    )

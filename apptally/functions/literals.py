"""Helpers for collecting values from one job and using them as literals in the next.

Values are passed as strings. A Python date cannot represent years 0 and 10000, which a valid
timestamp with an offset can reach, and PySpark cannot convert a date before year 1000 to a literal.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_set, expr, lit, struct


def quote_sql_string(value: object) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal(day: object) -> Column:
    """Build a date literal from a date or a date string."""
    return lit(str(day)).cast("date")


def collect_distinct_strings(column: str) -> Column:
    """Collect distinct values as strings, including null. Use only on low-cardinality columns."""
    return collect_set(struct(column))[column].cast("array<string>")


def is_in_null_safe(
    column: str, values: Collection[object], data_type: str = "date"
) -> Column:
    """Build a null-safe `column IN values` predicate that supports partition pruning."""
    literals = (quote_sql_string(value) for value in values if value is not None)
    in_list = ", ".join(f"CAST({literal} AS {data_type})" for literal in literals)
    predicate = expr(f"`{column}` IN ({in_list})") if in_list else lit(False)
    return predicate | col(column).isNull() if None in values else predicate

"""Aggregate functions whose null handling differs from Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def last_non_null(value_col: str, time_col: str) -> Column:
    """Return the latest non-null `value_col` by `time_col`, breaking ties by the greater value."""
    return F.max(when(col(value_col).isNotNull(), struct(time_col, value_col)))[
        value_col
    ]

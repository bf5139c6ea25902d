"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Wrap `expression` as a top-level column that is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    which would reparse a document for each predicate. Catalyst does not push through a generator.
    """
    return explode(array(expression))

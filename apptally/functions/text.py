"""String helpers that handle all Unicode whitespace, whereas `trim` only removes ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace

from apptally.schema import MISSING_TITLE

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def has_text(text: Column) -> Column:
    """Check whether `text` contains a non-whitespace character. Returns false for null."""
    return coalesce(text.rlike(f"[^{WHITESPACE_PATTERN}]"), lit(False))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from `text`."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def is_known_title(title: Column) -> Column:
    """Check that `title` is not null, empty or the missing-title placeholder."""
    return title.isNotNull() & ~title.isin("", MISSING_TITLE)

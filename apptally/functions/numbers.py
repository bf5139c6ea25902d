"""Number parsing, plus percentage and rounding helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_element_at,
    when,
)

from apptally.functions.text import WHITESPACE_PATTERN, empty_to_null

# Multiplier for each magnitude suffix of an abbreviated number.
SUFFIX_MULTIPLIERS = {"K": 1e3, "M": 1e6, "B": 1e9}

NUMBER_PREFIX_PATTERN = r"\A[^0-9.,]*+"
# Matches the first run of digits, dots and commas if it has a digit and at most one dot.
_NUMBER_PATTERN = rf"{NUMBER_PREFIX_PATTERN}(?=[.,]*+[0-9])([0-9,]*+\.?+[0-9,]*+)(?!\.)"
_NUMBER_SUFFIX_PATTERN = rf"{NUMBER_PREFIX_PATTERN}[0-9.,]++{WHITESPACE_PATTERN}*+(.)"


def displayed_count(text: Column) -> Column:
    """The whole number that text such as `12,345 followers` or `~1.5M` shows, else null.

    The first run of digits, dots and commas counts, and a K, M or B after it scales it even if
    the letter starts a word. The product is taken in doubles and truncated, so `8.2M` gives
    8,199,999: that keeps new values comparable with those already stored.
    """
    digits = empty_to_null(regexp_extract(text, _NUMBER_PATTERN, 1))
    number = replace(digits, lit(",")).cast("double")
    multiplier_map = create_map(
        *(
            lit(item)
            for suffix, multiplier in SUFFIX_MULTIPLIERS.items()
            for item in (suffix, multiplier, suffix.lower(), multiplier)
        )
    )
    multiplier = try_element_at(
        multiplier_map, regexp_extract(text, _NUMBER_SUFFIX_PATTERN, 1)
    )
    value = number * coalesce(multiplier, lit(1.0))
    # The cast returns null above 2^63 but would clamp 2^63 itself.
    return nullif(value, lit(2.0**63)).try_cast("bigint")


def plain_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer; null for anything else, including padded text."""
    return when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null unless `total` is positive."""
    return when(total > 0, part / total * 100)


def two_places(value: Column) -> Column:
    """Round a double to two decimal places by its binary value, with ties away from zero.

    `round(value, 2)` uses the shortest decimal representation instead, so it rounds 23 / 40 to
    0.58 even though the double is just below 0.575.
    """
    return F.round(value * 100) / 100

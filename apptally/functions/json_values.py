"""Strict JSON parsing using Spark's variant type, which keeps `"14"`, `14.0` and `14` distinct."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from apptally.functions.evaluation import evaluate_once

# Generated randomly per process so that input data cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex
# Make `from_json` follow the JSON standard, and lift its number and string length limits.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap `text` in a JSON array, followed by a sentinel element.

    Spark's parsers stop after the first value and ignore trailing content. The text is a single
    well-formed value only if the sentinel is parsed as the second element.
    """
    return concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))


def add_parsed_json(
    df: DataFrame, output_col: str, text: Column, retry: bool = True
) -> DataFrame:
    """Parse `text` into the variant column `output_col`, null unless it is one valid JSON value.

    A variant is limited to 128 MiB; use `json_elements` for larger documents. With `retry`, rejected
    text goes to a fallback parser that also accepts numbers of over 1000 digits. As a side effect,
    the session is configured to keep the last value of a duplicate key instead of rejecting the text.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    elements = try_variant_get(
        try_parse_json(_wrap_with_sentinel(text)), "$", "array<variant>"
    )
    if retry:
        fallback = from_json(
            _wrap_with_sentinel(text), "array<variant>", _STRICT_JSON_OPTIONS
        )
        elements = coalesce(elements, fallback)
    is_valid = get(output_col, 1).try_cast("string") == _END_SENTINEL
    return df.withColumn(output_col, evaluate_once(elements)).withColumn(
        output_col, when(is_valid, get(output_col, 0))
    )


def is_valid_json(text: Column) -> Column:
    """Check whether `text`, of any size, is a single valid JSON value. Never returns null."""
    elements = from_json(
        _wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return get(elements, 1).eqNullSafe(_END_SENTINEL)


def json_elements(text: Column, keys: Sequence[str]) -> Column:
    """Extract the array at the nested path `keys` from valid JSON of any size, as variants.

    Returns null if there is no array at that path.
    """
    schema = "array<variant>"
    for key in reversed(keys):
        schema = f"struct<`{key}`: {schema}>"
    value = from_json(text, schema, _STRICT_JSON_OPTIONS)
    for key in keys:
        value = value[key]
    return value


def json_member(value: Column, key: str) -> Column:
    """Return the variant at `key`, or null if `value` is not an object or lacks the key."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def json_integer(value: Column) -> Column:
    """Return the variant as a bigint if it is a JSON integer that fits in 64 bits, else null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def json_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))

"""From stored pages to titles, counts and errors. No step here shuffles HTML."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    lower,
    split_part,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from apptally.functions.numbers import displayed_count
from apptally.functions.text import empty_to_null
from apptally.functions.times import utc_date
from apptally.operators import markup
from apptally.operators.daily import has_any_count
from apptally.operators.skew import IdSet
from apptally.schema import COUNT_COLUMNS, EXTRACTED_FIELDS, MISSING_TITLE
from apptally.scratch import checkpoint

# Lower-case phrases by which a bot check gives itself away.
CHALLENGE_PHRASES = ("cloudflare", "checking your browser")
# What separates the estimate of owners from its margin.
MARGIN_SEPARATOR = " ± "
# Why a page gives no record, in the order in which the reasons are tested.
PAGE_ERRORS = ("missing_id", "http_status", "empty_html", "missing_time", "blocked")

_RULE_BY_FIELD = {
    "title_name": markup.title_text,
    "current_followers": markup.followers_text,
    "positive_reviews": markup.reviews_text,
    "negative_reviews": markup.reviews_text,
    "owner_estimation": markup.owners_text,
}


def is_http_ok() -> Column:
    return col("status").eqNullSafe(200)


def has_html() -> Column:
    return col("html").isNotNull() & (col("html") != "")


def is_challenge() -> Column:
    """True if the page mentions a bot-check phrase anywhere, in any case; never null."""
    mentions = (lower("html").contains(phrase) for phrase in CHALLENGE_PHRASES)
    # Unlike a chain of ORs, `greatest` lets Spark lower-case the page only once.
    return greatest(*mentions, lit(False))


def fetch_error() -> Column:
    """Why a page is not worth parsing, or null if it is accepted."""
    return (
        when(col("app_id").isNull(), "missing_id")
        .when(~is_http_ok(), "http_status")
        .when(~has_html(), "empty_html")
        .when(col("fetched_at").isNull(), "missing_time")
    )


def _with_rule_texts(
    pages: DataFrame, html: Column, rules: list[markup.ExtractionRule]
) -> DataFrame:
    """Replace the `html` column by a text column per rule, named after it, in one Python pass."""
    carried = pages.drop("html").schema
    schema = StructType(
        [*carried, *(StructField(rule.__name__, StringType()) for rule in rules)]
    )
    names = schema.fieldNames()

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *others, contents = batch.columns
            found = [
                markup.apply_extraction_rules(content.as_py(), rules)
                for content in contents
            ]
            texts = [pa.array(column, pa.string()) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays([*others, *texts], names=names)

    return pages.select(*carried.fieldNames(), html.cast("binary")).mapInArrow(
        read_pages, schema
    )


def _parse_field(field: str) -> Column:
    """A field, read from the text that its rule found."""
    text = col(_RULE_BY_FIELD[field].__name__)
    bar = lit("|")
    if field == "title_name":
        return coalesce(text, lit(MISSING_TITLE))
    shown = {
        "current_followers": text,
        "positive_reviews": when(text.contains(bar), split_part(text, bar, lit(1))),
        "negative_reviews": split_part(text, bar, lit(2)),
        "owner_estimation": substring_index(text, MARGIN_SEPARATOR, 1),
    }
    return displayed_count(shown[field])


def extract_fields(
    pages: DataFrame,
    fields: Sequence[str] = EXTRACTED_FIELDS,
    only: Column | None = None,
    extra_rules: Sequence[markup.ExtractionRule] = (),
) -> DataFrame:
    """Replace `html` by the `fields` that it shows, parsing each page once.

    Pages that fail the test `only` are not parsed, and come out like pages that show nothing.
    Each of the `extra_rules` adds a text column named after it.
    """
    html = col("html") if only is None else when(only, col("html"))
    rules = [*dict.fromkeys(_RULE_BY_FIELD[field] for field in fields), *extra_rules]
    return _with_rule_texts(pages, html, rules).select(
        *pages.drop("html").columns,
        *(_parse_field(field).alias(field) for field in fields),
        *(rule.__name__ for rule in extra_rules),
    )


def _is_blocked() -> Column:
    """A bot check that shows no field. A good page may mention a phrase and is not blocked."""
    return col("is_challenge") & (col("title_name") == MISSING_TITLE) & ~has_any_count()


def _with_blocked_error(extracted: DataFrame) -> DataFrame:
    error = coalesce("error", when(_is_blocked(), "blocked"))
    return extracted.withColumn("error", error).drop("is_challenge")


def extract_observations(pages: DataFrame, drop_blocked: bool = False) -> DataFrame:
    """Replace `html` by the five fields and `error`. A page with an error has no fields.

    A bot check is accepted as a page that shows nothing, unless `drop_blocked` makes it an error
    so that it cannot blank a good row.
    """
    checked = pages.withColumn("error", fetch_error())
    is_accepted = col("error").isNull()
    if drop_blocked:
        flagged = checked.withColumn("is_challenge", is_challenge())
        extracted = _with_blocked_error(extract_fields(flagged, only=is_accepted))
    else:
        extracted = extract_fields(checked, only=is_accepted)
    title = when(is_accepted, col("title_name")).alias("title_name")
    return extracted.select(*pages.drop("html").columns, title, *COUNT_COLUMNS, "error")


def classify_page_errors(pages: DataFrame) -> DataFrame:
    """Replace `html` by `error`, one of `PAGE_ERRORS` or null for a usable page.

    Only pages that mention a bot-check phrase can be blocked, so only those are parsed.
    """
    checked = pages.withColumns(
        {"error": fetch_error(), "is_challenge": is_challenge()}
    )
    extracted = extract_fields(
        checked, only=col("error").isNull() & col("is_challenge")
    )
    return _with_blocked_error(extracted).drop(*EXTRACTED_FIELDS)


def get_failed_pages(pages: DataFrame) -> DataFrame:
    """The pages that give no usable record, with their `html` and `error`."""
    suspects = pages.filter(fetch_error().isNotNull() | is_challenge())
    checked = classify_page_errors(suspects.withColumn("evidence", col("html")))
    return checked.withColumnRenamed("evidence", "html").filter(
        col("error").isNotNull()
    )


def extract_app_observations(
    pages: DataFrame, apps: IdSet, drop_blocked: bool = False
) -> DataFrame:
    """`extract_observations` of the pages of `apps`.

    A set small enough to broadcast spares the other pages their parsing. A larger one is joined
    afterwards, since parsing a page costs less than shuffling it.
    """
    if apps.is_small:
        return extract_observations(apps.keep(pages), drop_blocked)
    return apps.keep(checkpoint(extract_observations(pages, drop_blocked)))


def accepted(observations: DataFrame) -> DataFrame:
    """The observations without an error. One with four null counts is accepted too."""
    return observations.filter(col("error").isNull()).drop("error")


def get_rejected_observations(observations: DataFrame) -> DataFrame:
    return observations.filter(col("error").isNotNull()).drop(*EXTRACTED_FIELDS)


def to_metric_rows(observations: DataFrame) -> DataFrame:
    """A row of the daily table for each accepted observation, dated by its fetch in UTC."""
    return accepted(observations).select(
        "app_id",
        empty_to_null(col("title_name")).alias("title_name"),
        *COUNT_COLUMNS,
        col("fetched_at").alias("scraped_at"),
        utc_date(col("fetched_at")).alias("scrape_date"),
    )


def normalize_counts(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Replace columns of displayed counts by whole numbers; `names` maps old names to new."""
    counts = {old: displayed_count(col(old)) for old in names}
    return rows.withColumns(counts).withColumnsRenamed(names)

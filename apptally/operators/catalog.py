"""Parse stored app list downloads and build worklists from them.

A download is `{"applist": {"apps": [{"appid": 30, "name": "..."}, ...]}}`. Each document is
processed within its own row, so only worklists that span documents require a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    posexplode,
    replace,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from apptally.functions.evaluation import evaluate_once
from apptally.functions.json_values import (
    is_valid_json,
    json_elements,
    json_integer,
    json_string,
    add_parsed_json,
)
from apptally.functions.literals import date_literal
from apptally.functions.text import has_text
from apptally.functions.times import utc_date
from apptally.operators.ordering import with_row_number
from apptally.scratch import checkpoint_with_metrics

DEFAULT_URL_TEMPLATE = "https://charts.example/app/{app_id}/charts/"
_URL_PLACEHOLDER = "{app_id}"
_APP_SCHEMA = "struct<appid: variant, name: variant>"


def _is_http_success() -> Column:
    return coalesce(col("status") < 400, lit(False))


def _is_valid_entry(entry: Column) -> Column:
    return entry["app_id"].isNotNull() & has_text(entry["name"])


def _with_parsed_document(docs: DataFrame) -> DataFrame:
    return add_parsed_json(
        docs, "document", when(_is_http_success(), col("body")), retry=False
    )


def _parse_app_list() -> Column:
    """Parse the document's app list, or return null if it has none. Non-object elements are null.

    Valid JSON that exceeds the variant size limit falls back to element-by-element parsing.
    """
    body = col("body")
    from_variant = try_variant_get(
        "document", "$.applist.apps", f"array<{_APP_SCHEMA}>"
    )
    from_elements = transform(
        json_elements(body, ["applist", "apps"]),
        lambda app: try_variant_get(app, "$", _APP_SCHEMA),
    )
    return when(isnotnull("document"), from_variant).when(
        _is_http_success() & is_valid_json(body), from_elements
    )


def _document_error(app_list: Column) -> Column:
    """Return the error code for an unreadable document, or null if it is readable."""
    return (
        when(~_is_http_success(), "http_error")
        .when(col("document").isNull() & ~is_valid_json(col("body")), "bad_json")
        .when(app_list.isNull(), "no_list")
    )


def _with_entries(docs: DataFrame) -> DataFrame:
    """Add `entries`, an array of (`pos`, `app_id`, `name`) structs. Mistyped values become null."""
    entries = transform(
        _parse_app_list(),
        lambda app, pos: struct(
            pos.alias("pos"),
            json_integer(app["appid"]).alias("app_id"),
            json_string(app["name"]).alias("name"),
        ),
    )
    return _with_parsed_document(docs).withColumn("entries", evaluate_once(entries))


def _validate_max_apps(max_apps: int | None) -> None:
    if max_apps is not None and max_apps < 0:
        raise ValueError(f"max_apps must not be negative, got {max_apps}")


def explode_catalog_entries(docs: DataFrame) -> DataFrame:
    """Explode each readable document into one row per entry, with its zero-based `pos`.

    An entry is valid if its id is a JSON integer within 64 bits and its name a non-blank string.
    """
    entries = _with_entries(docs).withColumn("entry", explode("entries"))
    return entries.select(
        "doc_id",
        "fetched_at",
        "entry.*",
        _is_valid_entry(col("entry")).alias("is_valid"),
    )


def get_valid_entries(docs: DataFrame) -> DataFrame:
    """Return the valid catalog entries, without deduplicating ids."""
    return explode_catalog_entries(docs).filter("is_valid").drop("is_valid")


def limit_catalog_entries(entries: DataFrame, max_apps: int | None = None) -> DataFrame:
    """Return the first `max_apps` entries by document and position; None or 0 means no limit."""
    _validate_max_apps(max_apps)
    return entries.orderBy("doc_id", "pos").limit(max_apps) if max_apps else entries


def build_current_worklist(docs: DataFrame, max_apps: int | None = None) -> DataFrame:
    """Return the valid entries of the latest download, with `catalog_date` and `work_no`.

    The latest download is all documents of the latest UTC date that has a valid entry. Entries are
    numbered from 1 by fetch time, document and position, and limited to `max_apps`; None or 0 means
    no limit. Older documents are parsed only if the most recent date has no valid entries.
    """
    _validate_max_apps(max_apps)
    fetch_date = utc_date(col("fetched_at"))
    for candidates in docs.filter(_is_http_success()), get_valid_entries(docs):
        latest_date = candidates.agg(F.max(fetch_date).cast("string")).first()[0]
        latest_docs = (
            docs.filter(fetch_date == date_literal(latest_date))
            if latest_date
            else docs.limit(0)
        )
        entries, metrics = checkpoint_with_metrics(
            get_valid_entries(latest_docs).drop("name"), size=count("*")
        )
        if metrics["size"]:
            break
    numbered = with_row_number(entries, ["fetched_at", "doc_id", "pos"], "work_no")
    limited = numbered.filter(col("work_no") <= max_apps) if max_apps else numbered
    return limited.select("app_id", fetch_date.alias("catalog_date"), "work_no")


def summarize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's validation outcome and its entry, valid entry and distinct id counts."""
    valid_ids = col("valid")["app_id"]
    readable_outcome = when(array_size("valid") > 0, "ok").otherwise("no_valid_ids")
    arrays_to_count = {
        "entries": col("entries"),
        "valid_entries": valid_ids,
        "distinct_ids": array_distinct(valid_ids),
    }
    return (
        _with_entries(docs)
        .withColumn("valid", F.filter("entries", _is_valid_entry))
        .select(
            "doc_id",
            coalesce(_document_error(col("entries")), readable_outcome).alias(
                "outcome"
            ),
            *(
                zeroifnull(array_size(array)).cast("bigint").alias(name)
                for name, array in arrays_to_count.items()
            ),
        )
    )


def get_unreadable_documents(docs: DataFrame) -> DataFrame:
    """Return the documents with no parsable app list, with the error code in `outcome`."""
    return (
        _with_parsed_document(docs)
        .select("doc_id", _document_error(_parse_app_list()).alias("outcome"))
        .dropna()
    )


def with_page_url(
    apps: DataFrame, url_template: str = DEFAULT_URL_TEMPLATE
) -> DataFrame:
    """Add `url` by substituting each row's id for `{app_id}` in the template."""
    if _URL_PLACEHOLDER not in url_template:
        raise ValueError(f"the address template must contain {_URL_PLACEHOLDER}")
    app_id = col("app_id").cast("string")
    return apps.withColumn(
        "url", replace(lit(url_template), lit(_URL_PLACEHOLDER), app_id)
    )


def build_document_worklists(
    docs: DataFrame,
    max_apps: int | None = None,
    url_template: str = DEFAULT_URL_TEMPLATE,
) -> DataFrame:
    """Return each document's first `max_apps` valid entries, numbered from 1; None or 0 means no limit."""
    _validate_max_apps(max_apps)
    valid_entries = F.filter("entries", _is_valid_entry)
    if max_apps:
        valid_entries = F.filter(valid_entries, lambda _, index: index < max_apps)
    exploded = _with_entries(docs).select(
        "doc_id", posexplode(valid_entries).alias("place", "entry")
    )
    work_no = (col("place") + 1).alias("work_no")
    return with_page_url(
        exploded.select("doc_id", "entry.pos", work_no, "entry.app_id"), url_template
    )

"""Collection jobs: build worklists, write result records and quarantine failed pages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from apptally.operators import catalog
from apptally.operators.pages import (
    accepted,
    get_failed_pages,
    extract_app_observations,
    get_rejected_observations,
)
from apptally.operators.skew import IdSet
from apptally.scratch import checkpoint_with_metrics
from apptally.sources.outputs import write_side_output
from apptally.sources.record_json import write_error_records, write_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PageCounts:
    accepted: int = 0
    rejected: int = 0


def checkpoint_observations(observations: DataFrame) -> tuple[DataFrame, PageCounts]:
    """Checkpoint and count observations so that downstream steps do not reparse the pages."""
    checkpointed, metrics = checkpoint_with_metrics(
        observations, accepted=count_if(col("error").isNull()), rejected=count("error")
    )
    counts = PageCounts(**metrics)
    log.info("%s", counts)
    return checkpointed, counts


def build_worklists(
    docs: DataFrame,
    unreadable_path: str,
    max_apps: int | None = None,
    url_template: str = catalog.DEFAULT_URL_TEMPLATE,
) -> DataFrame:
    """Build a worklist per document and record unreadable documents at `unreadable_path`."""
    worklists = catalog.build_document_worklists(docs, max_apps, url_template)
    write_side_output(catalog.get_unreadable_documents(docs), unreadable_path)
    return worklists


def collect_records(
    watchlist: DataFrame, pages: DataFrame, records_path: str, errors_path: str
) -> PageCounts:
    """Write a JSON record for each page of the watchlist apps. Failures go to `errors_path`."""
    observations, counts = checkpoint_observations(
        extract_app_observations(pages, IdSet.of(watchlist))
    )
    write_records(accepted(observations), records_path)
    write_error_records(get_rejected_observations(observations), errors_path)
    return counts


def quarantine_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages that yield no usable record, with their HTML and reason, and read them back."""
    return write_side_output(get_failed_pages(pages), path)

"""Compare page archive metrics against a row-by-row reference computation."""

from collections import Counter
from fractions import Fraction

from apptally.analytics import collection
from apptally.operators.pages import PAGE_ERRORS
from apptally.queries import audits
from apptally.queries import pages as queries
from apptally.schema import COUNT_COLUMNS, PAGES
from tests import table_model
from tests.support import (
    Page,
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    page_html,
    read_rows,
    tuples,
)
from tests.table_model import failure, group_rows, observations


def fetch_date(observed):
    return observed.page.fetched_at and observed.page.fetched_at.date()


def test_daily_fetch_health_matches_reference(spark, data_set):
    expected = []
    for date, pages in group_rows(observations(data_set), fetch_date).items():
        outcomes = Counter(map(failure, pages))
        attempted_ids = {obs.page.app_id for obs in pages} - {None}
        succeeded_ids = {obs.page.app_id for obs in pages if not failure(obs)}
        outcome_counts = (outcomes[name] for name in (None, *PAGE_ERRORS))
        expected.append(
            (date, len(pages), *outcome_counts, len(attempted_ids), len(succeeded_ids))
        )
    assert_same_rows(queries.fetch_health_daily(spark, data_set), expected)


def test_refetch_queue_matches_reference(spark, data_set):
    expected = []
    groups = group_rows(
        observations(data_set), lambda obs: (obs.page.app_id, fetch_date(obs))
    )
    for key, pages in groups.items():
        if None not in key and all(map(failure, pages)):
            latest = max(
                pages, key=lambda obs: (obs.page.fetched_at, obs.page.snapshot_id)
            )
            attempts = len({obs.page.fetched_at for obs in pages})
            expected.append(
                (
                    *key,
                    attempts,
                    latest.page.fetched_at,
                    latest.page.status,
                    failure(latest),
                )
            )
    assert_same_rows(queries.refetch_queue(spark, data_set), expected)


def test_fill_rate_drift_matches_reference(spark, data_set):
    valid_pages = [obs for obs in observations(data_set) if not failure(obs)]
    expected = []
    for date, pages in group_rows(valid_pages, fetch_date).items():
        baseline_pages = [
            obs for obs in valid_pages if 1 <= (date - fetch_date(obs)).days <= 7
        ]
        for index, field in enumerate(COUNT_COLUMNS, start=1):
            filled, baseline_filled = (
                sum(obs.fields[index] is not None for obs in group)
                for group in (pages, baseline_pages)
            )
            fill_rate = Fraction(filled, len(pages))
            baseline_rate = (
                baseline_filled / len(baseline_pages) if baseline_pages else None
            )
            is_drift = bool(baseline_pages) and fill_rate < Fraction(
                4 * baseline_filled, 5 * len(baseline_pages)
            )
            expected.append(
                (
                    date,
                    field,
                    len(pages),
                    filled,
                    float(fill_rate),
                    baseline_rate,
                    is_drift,
                )
            )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.field_fill_drift(spark, data_set), expected)


def test_fill_rate_exactly_at_threshold_is_not_drift(spark):
    # Synthetic pages: the baseline fill rate for owners is 3/4, so the 80% threshold is 3/5.
    owners_by_day = {1: "111-", 8: "111--", 20: "111-", 21: "11---"}
    pages = [
        Page(0, 1, timestamp_at(n), 200, page_html(owners=text))
        for n in owners_by_day
        for text in owners_by_day[n]
    ]
    drift_df = collection.detect_fill_rate_drift(make_df(spark, pages, PAGES)).filter(
        "is_drift"
    )
    assert [row[:2] for row in tuples(drift_df)] == [(day(21), "owner_estimation")]


def test_page_reconciliation_matches_reference(spark, data_set):
    pages = table_model.latest_by_key(
        table_model.pages_to_metrics(observations(data_set))
    )
    dates = {date for _, date in pages}
    stored = table_model.latest_by_key(read_rows(data_set, "app_metrics"))
    expected = []
    for key in pages.keys() | {key for key in stored if key[1] in dates}:
        page, row = pages.get(key), stored.get(key)
        if page and row:
            verdict = "same" if page[1:6] == row[1:6] else "differs"
        else:
            verdict = "not_stored" if page else "no_page"
        expected.append(
            (*key, verdict, page and page.scraped_at, row and row.scraped_at)
        )
    assert_same_rows(audits.reconcile_pages_with_table(spark, data_set), expected)

"""Edge-case tests for named queries, using small synthetic inputs and hand-computed results.

Day 1 is Monday 2024-01-01, and the queries treat day 30 as the current date.
"""

import pytest

from apptally.queries.index import named_queries
from tests.support import (
    Page,
    assert_same_rows,
    timestamp_at,
    catalog_body,
    day,
    make_metric,
    record,
    tuples,
    write_data_set,
)


@pytest.fixture
def query(spark, tmp_path):
    def run(name, stored=(), **tables):
        return named_queries()[name](
            spark, write_data_set(tmp_path, app_metrics=stored, **tables)
        )

    return run


def make_follower_series(app, *followers):
    return [
        make_metric(app, day_num, count)
        for day_num, count in enumerate(followers, start=1)
    ]


def make_review_series(app, *counts):
    return [
        make_metric(app, day_num, None, *pair)
        for day_num, pair in enumerate(counts, start=1)
    ]


def test_spike_requires_100x_ratio_to_both_neighbours(query):
    rows = (
        make_follower_series(1, 10, 1000, 0, None, 9)
        + make_follower_series(2, 10, 999, 9)
        + make_follower_series(3, 500, 5, 600, 60_000)
    )
    expected = [
        (1, day(2), "current_followers", 1000, 10, 9, "up"),
        (3, day(2), "current_followers", 5, 500, 600, "down"),
    ]
    assert_same_rows(query("count_spikes", rows), expected)


def test_scrape_gaps_are_detected_from_first_scrape_to_today(query):
    rows = [make_metric(1, day_num) for day_num in (25, 25, 27, 30)]
    rows += [make_metric(2, 28), make_metric(2, 31), make_metric(3, 31)]
    expected = [
        (1, day(26), day(26), 1, False),
        (1, day(28), day(29), 2, False),
        (2, day(29), day(30), 2, True),
    ]
    assert_same_rows(query("scrape_gaps", rows), expected)


def test_quality_audit_counts_each_issue_type(query):
    rows = [
        make_metric(1, 1, 1, 1, 1, 1, hour=23),
        make_metric(1, 1, 1, 1, 1, None, title="N/A", hour=24),
        make_metric(2, 1, title="n/a")._replace(scraped_at=None),
        make_metric(None, 1, 0, title=""),
        make_metric(None, 1, title=None),
        make_metric(3, None, 1, 1, 1, 1),
    ]
    expected = [(day(1), 5, 2, 1, 2, 1, 1, 3, 2, 2), (None, 1, 1, 0, 0, 0, 0, 0, 0, 0)]
    assert_same_rows(query("metrics_quality_audit", rows), expected)


def test_current_state_uses_last_known_value_per_column(query):
    rows = [make_metric(1, 1, 5, 6, title="Old"), make_metric(1, 2, 7, title="N/A")]
    rows += [
        make_metric(1, 2, 8, title=""),
        make_metric(1, 9, 99)._replace(scraped_at=None),
    ]
    assert_same_rows(
        query("current_app_state", rows),
        [(1, "Old", 8, 6, None, None, timestamp_at(1), timestamp_at(2))],
    )


def test_reverted_title_creates_new_version(query):
    titles = {1: "A", 2: "N/A", 5: "A", 6: "a", 7: "A"}
    expected = [
        (1, 1, "A", day(1), day(6), 2),
        (1, 2, "a", day(6), day(7), 1),
        (1, 3, "A", day(7), None, 1),
    ]
    rows = [make_metric(1, day_num, title=title) for day_num, title in titles.items()]
    assert_same_rows(query("title_history", rows), expected)


def test_counts_are_forward_filled_but_not_backward_filled(query):
    expected = [
        (1, day(1), True, 5, None, None, None),
        (1, day(2), False, 5, None, None, None),
        (1, day(3), True, 5, 7, None, None),
    ]
    rows = [make_metric(1, 1, 5), make_metric(1, 3, None, 7)]
    assert_same_rows(query("daily_series_filled", rows), expected)


def test_recent_review_rate_uses_baseline_at_least_30_days_old(query):
    counts = {1: (30, 10), 2: (60, 40), 30: (0, 0), 31: (40, 40), 32: (50, 50)}
    expected = [
        (1, day(1), None, None, None, 75.0, None),
        (1, day(2), None, None, None, 60.0, None),
        (1, day(30), None, None, None, None, None),
        (1, day(31), day(1), 10, 30, 50.0, 25.0),
        (1, day(32), day(2), -10, 10, 50.0, None),
    ]
    rows = [make_metric(1, day_num, None, *pair) for day_num, pair in counts.items()]
    assert_same_rows(query("recent_review_rate", rows), expected)


def test_review_bomb_requires_50_new_negative_reviews_per_interval(query):
    rows = make_review_series(1, (100, 0), (149, 50), (149, 100), (149, 149))
    rows += make_review_series(2, (100, 0), (150, 50)) + make_review_series(
        3, (10, 10), (10, 500)
    )
    assert_same_rows(query("review_bombs", rows), [(1, day(1), day(3), 49, 100)])


def test_leaderboards_keep_top_100_and_satisfaction_requires_over_1000_reviews(query):
    rows = [make_metric(app, 1, 7) for app in range(3, 103)]
    rows += [make_metric(1, 1, 0, 1000, 0, 5), make_metric(2, 1, 8, 1000, 1, 1)]
    expected = [(day(1), "followers", app - 1, app, "T", 7.0) for app in range(3, 102)]
    scores = {"followers": 8.0, "satisfaction": 99.9, "owner_ratio": 0.13}
    expected += [
        (day(1), leaderboard, 1, 2, "T", score) for leaderboard, score in scores.items()
    ]
    assert_same_rows(query("daily_leaderboards", rows), expected)


def test_weekly_gainers_use_monday_to_sunday_weeks_and_keep_top_100(query):
    rows = [
        make_metric(app, day_num, day_num)
        for app in range(1, 102)
        for day_num in (1, 7, 8)
    ]
    rows += [make_metric(200, 8, 5), make_metric(200, 14, 5)]
    expected = [(day(1), app, app, 1, 7, 6) for app in range(1, 101)]
    assert_same_rows(query("weekly_top_gainers", rows), expected)


def test_ties_share_rank_and_rank_change_requires_previous_day(query):
    rows = (
        make_follower_series(1, 9, 1)
        + make_follower_series(2, 9, None, 4)
        + make_follower_series(3, 5, 2)
    )
    expected = [
        (1, day(1), 9, 1, None, None),
        (2, day(1), 9, 1, None, None),
        (3, day(1), 5, 3, None, None),
        (3, day(2), 2, 1, 3, 2),
        (1, day(2), 1, 2, 1, -1),
        (2, day(3), 4, 1, None, None),
    ]
    assert_same_rows(query("follower_rank_moves", rows), expected)


def test_owner_tiers_start_at_powers_of_ten(query):
    rows = [make_metric(1, 1, 10, 3, 1, 1000), make_metric(2, 1, 9, 9, None, 9999)]
    rows += [
        make_metric(3, 1, 0, 0, 0, 999),
        make_metric(4, 1, 1, owners=0),
        make_metric(5, 1, 1),
    ]
    expected = [
        (day(1), 1000, 2, 605.5, 75.0),
        (day(1), 100, 1, None, None),
        (day(1), 0, 1, 0.0, None),
        (day(1), None, 1, None, None),
    ]
    assert_same_rows(query("owner_tier_summary", rows), expected)


def test_title_families_link_apps_transitively_by_shared_title(query):
    titles = [
        (4, " A"),
        (3, "a　"),
        (3, "B"),
        (2, "b"),
        (5, "N/A"),
        (6, "n/a"),
        (7, "a b"),
    ]
    rows = [make_metric(app, 1, title=title) for app, title in [*titles, (8, "a  b")]]
    expected = [(app, 2, 3) for app in (2, 3, 4)] + [
        (app, app, 1) for app in (5, 6, 7, 8)
    ]
    assert_same_rows(query("title_families", rows), expected)


def test_duplicate_key_conflicts_only_if_present_in_target(query):
    rows = [
        make_metric(1, 1),
        make_metric(1, 1),
        make_metric(2, 1),
        make_metric(2, 1, 0),
        make_metric(3, 1),
    ]
    staged = [(1, *row) for row in rows + [make_metric(None, 1)] * 2] + [
        (2, *make_metric(3, 1))
    ]
    result = query(
        "merge_conflicts",
        [make_metric(1, 1)] * 3 + [make_metric(2, 2)],
        staged_metrics=staged,
    )
    assert_same_rows(
        result, [(1, 1, day(1), 2, 1, 3, True), (1, 2, day(1), 2, 2, 0, False)]
    )


def test_change_feed_labels_each_change_type(query):
    staged = [
        (1, *make_metric(1, 1, 6, 2, None, 4)),
        (2, *make_metric(1, 1, 0, hour=1)),
        (1, *make_metric(2, 1)),
    ]
    expected = [
        (1, day(1), "current_followers", "changed", "5", "6"),
        (1, day(1), "positive_reviews", "filled", None, "2"),
        (1, day(1), "negative_reviews", "blanked", "3", None),
        (2, day(1), "title_name", "inserted", None, "T"),
    ]
    result = query(
        "merge_change_feed", [make_metric(1, 1, 5, None, 3, 4)], staged_metrics=staged
    )
    assert_same_rows(result, expected)


def test_run_summary_counts_duplicate_entries_but_each_page_once(query):
    pages = [(1, 200, html) for html in " xy"] + [
        (2, 200, ""),
        (2, 404, "x"),
        (3, 200, "x"),
    ]
    result = query(
        "run_summary",
        catalog_docs=[
            (1, timestamp_at(1), 200, catalog_body((1, "a"), (1, "a"), (2, " ")))
        ],
        watchlist=list(enumerate([1, 1, 2, None])),
        page_snapshots=[
            Page(n, app, timestamp_at(1), *response)
            for n, (app, *response) in enumerate(pages)
        ],
    )
    assert_same_rows(result, [(2, 4, 2, 3)])


def test_single_invalid_timestamp_fails_its_run(query):
    timestamp = "2024-01-01T00:00:00Z"
    first_run = [
        record(1, timestamp),
        "{",
        record(2, None, error=""),
        record(None, timestamp),
    ]
    payloads = [(1, payload) for payload in first_run]
    payloads += [(2, record(1, timestamp)), (2, record(2, "yesterday"))]
    result = query(
        "run_outcomes", scraped_records=[(n, *row) for n, row in enumerate(payloads)]
    )
    assert_same_rows(
        result, [(1, 4, 1, 1, 1, 1, 0, False, 1), (2, 2, 1, 0, 0, 0, 1, True, 0)]
    )


def test_worklist_builds_url_for_each_entry_with_app_id(query):
    result = tuples(
        query("page_worklist", watchlist=list(enumerate([0, None, 2**40, 0])))
    )
    url_paths = {
        row.entry_id: row.url.removeprefix("https://charts.example/") for row in result
    }
    assert url_paths == {
        0: "app/0/charts/",
        2: "app/1099511627776/charts/",
        3: "app/0/charts/",
    }

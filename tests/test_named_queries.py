"""Tests for every named query against its reference SQL and on empty inputs."""

import inspect
import random
import re
from pathlib import Path

import pytest

from apptally.queries.index import named_queries
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    run_sql,
    tuples,
    write_data_set,
)

QUERIES = named_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def test_every_query_is_documented():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", markdown, re.MULTILINE))
    assert documented == {name: query.__doc__ for name, query in QUERIES.items()}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_set, name):
    actual = QUERIES[name](spark, data_set)
    expected = run_sql(REFERENCE_SQL[name], data_set)
    assert actual.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def hostile_data_set(tmp_path_factory):
    """Write a random dataset with many ties, nulls, boundary values and negative or huge counts."""
    choice = random.Random(1).choice
    counts = [
        None,
        -1000,
        -1,
        0,
        1,
        9,
        10,
        50,
        51,
        99,
        100,
        101,
        999,
        1000,
        10**17 - 1,
        10**17,
    ]
    titles = [
        None,
        "",
        " ",
        "N/A",
        " n/a",
        "A",
        "a\u3000",
        "é",
        "e\u0301",
        "\uff5e",
        "😀",
        "a  b",
    ]
    days = [None, -19724, -19722, -335, -334, *range(-12, 34)]

    def make_row():
        app_id = choice([None, -(2**63), 2**63 - 1, *range(30)])
        title = choice(titles)
        title = (
            title
            if app_id is None or app_id % 3 == 0
            else choice([None, f"{app_id}", f"{app_id // 2}"])
        )
        values = (choice(counts) for _ in range(4))
        timestamp = choice(
            [
                None,
                timestamp_at(30, 0),
                timestamp_at(30, 0, microseconds=-1),
                timestamp_at(-19723, 23),
            ]
        )
        return (app_id, title, *values, timestamp, day(choice(days)))

    return write_data_set(
        tmp_path_factory.mktemp("hostile"),
        app_metrics=[make_row() for _ in range(3000)],
        staged_metrics=[(choice([1, 2]), *make_row()) for _ in range(1000)],
    )


@pytest.mark.parametrize(
    "name",
    """count_spikes current_app_state daily_leaderboards daily_series_filled follower_rank_moves
    follower_trend latest_view merge_change_feed merge_conflicts merge_if_newer
    metrics_quality_audit monthly_app_rollup owner_follower_ratio owner_tier_summary
    recent_review_rate review_bombs review_satisfaction scrape_gaps staging_csv_write
    stream_follower_trend title_families title_history weekly_top_gainers""".split(),
)
def test_query_matches_reference_sql_on_edge_cases(spark, hostile_data_set, name):
    expected = run_sql(REFERENCE_SQL[name], hostile_data_set)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, hostile_data_set), expected)


@pytest.fixture(scope="module")
def empty_data_set(tmp_path_factory):
    return write_data_set(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_data_set, name):
    expected = [(0, 0, 0, 0)] if name == "run_summary" else []
    assert tuples(QUERIES[name](spark, empty_data_set)) == expected

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from apptally.analytics import reports, trend
from apptally.functions.times import day_or_today
from apptally.operators import skew
from apptally.operators.daily import latest_per_day
from apptally.plans.publish import REPORTS
from apptally.queries import reports as queries
from apptally.schema import METRICS
from apptally.scratch import checkpoint
from tests import table_model
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    make_metric,
    tuples,
)

ROWS = [
    make_metric(1, 22, 90, 800, 100, 1000, "Alpha"),
    make_metric(1, 23, 100, 850, 100, 1000, "Alpha"),
    make_metric(1, 25, None, 880, 100, 1000, "Alpha"),
    make_metric(1, 30, 130, 901, 100, 2000, "Alpha"),
    make_metric(2, 30, 0, 900, 100, 500, "Beta"),
    make_metric(2, 31, 7, 900, 100, 500, "Beta"),
    make_metric(3, 30, 40, 0, 0, 23, "N/A"),
    make_metric(4, 30, None, 5000, None, None, "Delta"),
    make_metric(5, 10, 10, 1, 1, 100, "Echo", hour=8),
    make_metric(5, 10, None, 3, 1, 100, "Echo", hour=20),
]


@pytest.fixture
def metrics(spark):
    return make_df(spark, ROWS, METRICS)


def test_follower_satisfaction_and_owner_ratio_rankings(metrics):
    top = tuples(reports.top_followers(metrics, day(30)))
    assert [row[:2] for row in top] == [("Alpha", 130), ("N/A", 40), ("Beta", 0)]
    satisfaction = tuples(reports.review_satisfaction(metrics, day(30)))
    assert satisfaction == [("Alpha", 901, 100, 90.01, 1001)]
    ratios = tuples(reports.owner_follower_ratio(metrics, day(30)))
    assert ratios == [("Alpha", 130, 2000, 15.38), ("N/A", 40, 23, 0.57)]


def test_latest_per_day_keeps_entire_row_including_nulls(metrics):
    view = reports.add_review_metrics(latest_per_day(metrics)).filter("app_id >= 3")
    assert_same_rows(
        view, [(*ROWS[6], 0, None), (*ROWS[7], None, None), (*ROWS[9], 4, 75.0)]
    )


def test_trend_includes_eight_day_window_and_later_dates(metrics):
    assert tuples(trend.follower_trend(metrics, day(30))) == [
        (1, "Alpha", day(30), 130, 100, 30),
        (1, "Alpha", day(23), 100, None, None),
        (2, "Beta", day(31), 7, 0, 7),
        (2, "Beta", day(30), 0, None, None),
        (3, "N/A", day(30), 40, None, None),
    ]


@pytest.mark.parametrize("report", REPORTS.values())
def test_duplicate_rows_do_not_skew_partitions(
    spark, many_partitions, as_if_large, report
):
    rows = [ROWS[3]] * 4000 + [
        make_metric(app, 30, app, app, 1000, 5) for app in range(2, 4002)
    ]
    result = report(make_df(spark, rows, METRICS).repartition(16), day(30))
    sizes = Counter(tuples(checkpoint(result).select(spark_partition_id()))).values()
    assert sum(sizes) == 8000
    assert max(sizes) < 2000


@pytest.mark.parametrize("report", REPORTS.values())
def test_report_date_defaults_to_today(spark, report):
    rows = [*ROWS, ROWS[3]._replace(scrape_date=day_or_today(None))]
    assert report(make_df(spark, rows, METRICS)).count() == 1


@pytest.mark.parametrize("crowded_rows", [300, 10**6])
def test_trend_handles_skewed_keys_duplicates_and_nulls(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", crowded_rows)
    rng = random.Random(1)
    rows = [make_metric(7, 24, 3)] * 2500
    for _ in range(3000):
        row = make_metric(
            rng.choice([7, 7, None, rng.randrange(20)]),
            rng.randrange(23, 27),
            rng.randrange(5),
            title=rng.choice([None, "a", "T"]),
        )
        scraped_at = rng.choice(
            [None, timestamp_at(24, seconds=20 * rng.randrange(30))]
        )
        rows.append(row._replace(scraped_at=scraped_at))

    expected = []
    for series in table_model.group_rows(rows, lambda row: row.app_id).values():
        previous = None
        for row in sorted(
            series, key=lambda row: (row.scrape_date, table_model.recency(row))
        ):
            change = None if previous is None else row.current_followers - previous
            expected.append(
                (*row[:2], row.scrape_date, row.current_followers, previous, change)
            )
            previous = row.current_followers
    result = tuples(trend.follower_trend(make_df(spark, rows, METRICS), day(30)))
    assert_same_rows(result, expected)
    sort_keys = [
        (row.app_id is not None, row.app_id, day(30) - row.scrape_date)
        for row in result
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.top_followers, "current_followers"),
        (queries.review_satisfaction, "satisfaction_rate"),
        (queries.owner_follower_ratio, "owner_follower_ratio"),
    ],
)
def test_ranking_queries_are_sorted_descending(spark, data_set, query, column):
    values = [getattr(row, column) for row in tuples(query(spark, data_set))]
    assert values == sorted(values, reverse=True)

"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from apptally.analytics import reports
from apptally.operators import batches, merge
from apptally.plans.publish import REPORTS
from apptally.queries import dataset
from apptally.queries.index import named_queries
from apptally.schema import STAGED_METRICS
from tests.support import day, make_df, make_metric


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, data_root, monkeypatch):
    """Return a function that plans a named query as if its scan had enough splits for all cores."""
    monkeypatch.setattr(dataset, "spread", lambda df: df)
    return lambda name: get_physical_plan(
        named_queries()[name](spark, str(data_root / "sf0.001"))
    )


def count_shuffles(plan_text):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan_text))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_prune_partitions_and_shuffle_once(store, name):
    plan_text = get_physical_plan(
        REPORTS[name](
            store([make_metric(1, 1, 5), make_metric(1, 30, 6)]).read(), day(30)
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*scrape_date#\d+ >?= 2024-01-(23|30)", plan_text
    )
    assert count_shuffles(plan_text) == 1
    assert "Arrow" not in plan_text and "Python" not in plan_text


def test_date_filter_on_view_is_pushed_down_to_partitions(spark, store):
    table = store([make_metric(1, 1)])
    view_df = reports.create_latest_view(spark, table.name, f"{table.name}_latest")
    plan_text = get_physical_plan(view_df.filter("scrape_date = '2024-01-01'"))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-01-01", plan_text)
    assert "partial_max" in plan_text


@pytest.mark.parametrize(
    "preview", [merge.merge_conflicts, merge.change_feed, batches.merge_stats]
)
def test_merge_previews_scan_only_affected_partitions(
    spark, store, monkeypatch, preview
):
    plans = []
    original_checkpoint = batches.checkpoint
    monkeypatch.setattr(
        batches,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    staged_df = make_df(spark, [(1, *make_metric(1, 2))] * 2, STAGED_METRICS)
    plans.append(
        get_physical_plan(
            preview(staged_df, store([make_metric(1, 1), make_metric(1, 2)]).read())
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-01-02", plans[0])
    assert re.search("BroadcastHashJoin .* LeftSemi", plans[0])


@pytest.mark.parametrize(
    "name", ["extract_observations", "accepted_records", "extract_title"]
)
def test_pages_are_parsed_once_and_never_shuffled(plan, name):
    assert (plan(name).count("MapInArrow"), count_shuffles(plan(name))) == (1, 0)


@pytest.mark.parametrize(
    "name", ["catalog_valid", "catalog_validate", "catalog_worklist"]
)
def test_catalogs_are_parsed_once_and_never_shuffled(plan, name):
    assert (plan(name).count("parseJson"), count_shuffles(plan(name))) == (1, 0)


@pytest.mark.parametrize("name", ["daily_leaderboards", "weekly_top_gainers"])
def test_leaderboards_apply_top_n_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "count_spikes",
        "daily_series_filled",
        "follower_forecast",
        "follower_trend_breaks",
        "recent_review_rate",
        "review_bombs",
        "scrape_gaps",
        "title_history",
    ],
)
def test_time_series_queries_shuffle_once_after_daily_deduplication(plan, name):
    assert count_shuffles(plan(name)) == 2

"""Tests for estimates and models against exact results, brute force or held-out accuracy."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from apptally.analytics import (
    forecast,
    owner_model,
    segments,
    similarity,
    sketches,
    trend_breaks,
)
from apptally.queries import models, rankings
from apptally.queries.dataset import EXPORT_DAY
from apptally.schema import COUNT_COLUMNS, METRICS
from tests.support import assert_same_rows, day, make_df, make_metric, read_rows, tuples
from tests.table_model import group_rows, latest_by_key


def series_by_app(rows):
    """Return each app's deduplicated daily rows in date order."""
    return group_rows(
        (row for _, row in sorted(latest_by_key(rows).items())), lambda row: row.app_id
    )


def latest_complete(rows, min_reviews=0):
    def is_complete(row):
        return (
            None not in row[2:5] and min(row[2:5]) >= 0 and sum(row[3:5]) >= min_reviews
        )

    return {
        row.app_id: row
        for _, row in sorted(latest_by_key(rows).items())
        if is_complete(row)
    }


def test_coverage_estimate_is_within_five_percent(spark):
    rows = [
        make_metric(app_id, n)
        for n in (1, 2, 8, 31, 32)
        for app_id in range(n * 900, n * 900 + 6000)
    ]
    rows += [
        make_metric(1, 90),
        make_metric(1, 90),
        make_metric(None, 91),
        make_metric(5, None),
    ]
    result = tuples(sketches.estimate_app_coverage(make_df(spark, rows, METRICS)))
    assert sorted(row.scrape_date for row in result) == [
        day(n) for n in (1, 2, 8, 31, 32, 90)
    ]
    for date, *estimates in result:
        for window_days, estimate in zip(sketches.COVERAGE_DAYS, estimates):
            app_ids = {
                app_id
                for app_id, scrape_date in latest_by_key(rows)
                if 0 <= (date - scrape_date).days < window_days
            }
            assert estimate == pytest.approx(len(app_ids), rel=0.05)


def assert_valid_quantiles(result, rows):
    values = {}
    for date, daily_rows in group_rows(
        latest_by_key(rows).values(), lambda row: row.scrape_date
    ).items():
        for field in COUNT_COLUMNS:
            counts = [getattr(row, field) for row in daily_rows]
            if sorted_counts := sorted(count for count in counts if count is not None):
                values[date, field] = sorted_counts
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(values[key])) for key in values
    )
    for date, field, num_apps, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            sorted_counts = values[date, field]
            ranks = range(
                bisect_left(sorted_counts, estimate),
                bisect_right(sorted_counts, estimate),
            )
            assert any(
                abs(rank + 1 - quantile * num_apps) <= 0.002 * num_apps + 1
                for rank in ranks
            )


def test_quantiles_on_sample_data(spark, data_set):
    result = tuples(rankings.approx_count_quantiles(spark, data_set))
    assert_valid_quantiles(result, read_rows(data_set, "app_metrics"))


def test_quantiles_with_many_apps_and_counts_beyond_double_precision(spark):
    rows = [
        make_metric(n, 1, n * 7919 % 60_013, n % 3, -n, 2**62 + 2 * n + 1)
        for n in range(60_000)
    ]
    result_df = sketches.estimate_count_quantiles(
        make_df(spark, rows, METRICS).repartition(8)
    )
    assert_valid_quantiles(tuples(result_df), rows)


def assert_valid_matches(result_df, rows, end_date, tolerance):
    deltas = {}
    for app_id, series in series_by_app(rows).items():
        followers = [
            row[2] for row in series if 0 <= (end_date - row.scrape_date).days <= 7
        ]
        if (
            len(followers) == 8
            and None not in followers
            and len(set(np.diff(followers))) > 1
        ):
            deltas[app_id] = np.diff(followers)
    index_by_app = {app_id: index for index, app_id in enumerate(deltas)}
    corr_matrix = np.corrcoef(list(deltas.values()))
    np.fill_diagonal(corr_matrix, -2)
    matches_by_app = group_rows(sorted(tuples(result_df)), lambda row: row.app_id)
    assert matches_by_app.keys() == deltas.keys()
    for app_id, matches in matches_by_app.items():
        top_k = np.sort(corr_matrix[index_by_app[app_id]])[:0:-1][:5]
        assert [match.place for match in matches] == list(range(1, len(top_k) + 1))
        assert len({match.similar_app_id for match in matches} - {app_id}) == len(top_k)
        reported = np.array([match.correlation for match in matches])
        exact = corr_matrix[
            index_by_app[app_id],
            [index_by_app[match.similar_app_id] for match in matches],
        ]
        assert np.abs(reported - exact).max() < 1e-9
        assert (np.diff(reported) <= 0).all()
        assert (top_k - reported).max() <= tolerance + 1e-9


def test_similar_apps_on_sample_data(spark, data_set):
    rows = read_rows(data_set, "app_metrics")
    assert_valid_matches(
        models.similar_growth_apps(spark, data_set), rows, EXPORT_DAY, 0.02
    )


@pytest.mark.parametrize(
    ("apps", "tolerance"), [(3, 0.02), (150, 0), (3000, 0.02), (3000, 0)]
)
def test_similar_apps_with_duplicate_and_near_duplicate_series(
    spark, monkeypatch, apps, tolerance
):
    monkeypatch.setattr(similarity, "_BLOCK_ROWS", 107)
    deltas = np.random.default_rng(1).integers(-50, 50, size=(apps, 8))
    deltas[::3] = deltas[0]
    deltas[1::3] += 100 * deltas[1]
    rows = [
        make_metric(app_id, day_num, 10**15 + int(followers))
        for app_id, series in enumerate(deltas.cumsum(axis=1))
        for day_num, followers in enumerate(series, start=1)
    ]
    rows += [make_metric(-1, day_num, 5 * day_num) for day_num in range(1, 9)]
    metrics_df = make_df(spark, rows, METRICS)
    result_df = similarity.find_similar_growth_apps(
        metrics_df, day(8), tolerance=tolerance
    )
    assert_valid_matches(result_df, rows, day(8), tolerance)


def test_forecast_outperforms_linear_baseline(spark, data_set):
    cutoff = EXPORT_DAY - timedelta(days=7)
    actual, baseline = {}, {}
    for app_id, series in series_by_app(read_rows(data_set, "app_metrics")).items():
        observed = {
            (row.scrape_date - cutoff).days: row[2]
            for row in series
            if row[2] is not None
        }
        if observed.get(0, -1) >= 0:
            first_offset = min(offset for offset in observed if offset > -14)
            slope = (observed[0] - observed[first_offset]) / max(1, -first_offset)
            for horizon in range(1, 8):
                key = app_id, cutoff + timedelta(days=horizon)
                actual[key], baseline[key] = observed.get(horizon), max(
                    0, observed[0] + slope * horizon
                )

    def median_log_error(predicted):
        pairs = (
            (predicted[key], actual[key]) for key in actual if actual[key] is not None
        )
        return np.median(
            [abs(math.log1p(y_pred) - math.log1p(y_true)) for y_pred, y_true in pairs]
        )

    result = tuples(models.follower_forecast(spark, data_set))
    assert_same_rows(
        [row[:3] for row in result], [(*key, value) for key, value in actual.items()]
    )
    assert median_log_error(
        {row[:2]: row.predicted_followers for row in result}
    ) < median_log_error(baseline)


def test_forecast_ignores_outliers_and_data_after_cutoff(spark):
    rows = [make_metric(1, day_num, 1000 + 10 * day_num) for day_num in range(1, 10)]
    rows += [
        make_metric(1, 10, 1_100_000),
        make_metric(1, 11, 5),
        make_metric(2, 10, 0),
        make_metric(3, 9, 7),
    ]
    rows += [make_metric(4, 10, -1), make_metric(5, 10, 2**62)]
    result_df = forecast.follower_forecast(
        make_df(spark, rows, METRICS), day(10), horizon_days=1
    )
    expected = [
        (1, day(11), 5, 1111.0),
        (2, day(11), None, 0.0),
        (5, day(11), None, 2.0**62),
    ]
    assert_same_rows(result_df, expected)


def test_forecast_extrapolates_fast_growth_but_not_single_jump(spark):
    rows = [make_metric(1, day_num, 2**day_num - 1) for day_num in range(6, 11)]
    rows += [make_metric(2, 9, 100), make_metric(2, 10, 900)]
    rows += [
        make_metric(3, day_num, 500 if day_num == 10 else 100)
        for day_num in range(1, 11)
    ]
    rows += [
        make_metric(4, day_num, max(2 ** (day_num - 5), 4) - 1)
        for day_num in range(-9, 11)
    ]

    def predict(**kwargs):
        result_df = forecast.follower_forecast(
            make_df(spark, rows, METRICS), day(10), 1, **kwargs
        )
        return [row.predicted_followers for row in sorted(tuples(result_df))]

    assert predict() == [2047, 900, 500, 31]
    assert predict(history_days=4) == [2047, 900, 500, 63]


def test_held_out_owner_error_is_close_to_in_sample_fit(spark, data_set):
    latest_by_app = latest_complete(read_rows(data_set, "app_metrics"))
    result = tuples(models.owner_estimate_model(spark, data_set))
    expected = [
        (app_id, row.scrape_date, row.owner_estimation)
        for app_id, row in latest_by_app.items()
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 < row.predicted_owners < math.inf for row in result)

    labeled_rows = [row for row in result if (row.owner_estimation or 0) > 0]
    log_owners, log_predicted = np.log([row[2:] for row in labeled_rows]).T
    metric_rows = [latest_by_app[row.app_id] for row in labeled_rows]
    features = np.array(
        [[1, math.log1p(row[2]), math.log1p(row[3] + row[4])] for row in metric_rows]
    )
    fitted = features @ np.linalg.lstsq(features, log_owners)[0]
    assert (
        np.abs(log_predicted - log_owners).mean()
        <= 1.1 * np.abs(fitted - log_owners).mean()
    )


def test_owner_model_has_no_label_leakage(spark):
    def predict(first_label):
        rows = [
            make_metric(app_id, 1, 10 * app_id, 5, 0, 300 * app_id)
            for app_id in range(2, 11)
        ]
        rows += [
            make_metric(1, 1, 10, 5, 0, first_label),
            make_metric(0, 1, 2**62, 0, 0),
        ]
        result_df = owner_model.estimate_owners(make_df(spark, rows, METRICS))
        return [row.predicted_owners for row in sorted(tuples(result_df))]

    baseline = predict(300)
    with_outlier = predict(3 * 10**8)
    assert (
        baseline[1]
        == pytest.approx(with_outlier[1], rel=1e-9)
        == pytest.approx(300, rel=0.2)
    )
    assert baseline != pytest.approx(with_outlier, rel=1e-9)
    assert set(predict(0)) == {None}


def best_kmeans_cost(points, num_restarts=60):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 6, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_valid_segments(result, rows):
    latest_by_app, result = latest_complete(rows, min_reviews=1), tuples(result)
    features = [
        (
            app_id,
            math.log1p(row[2]),
            math.log(row[3] + row[4]),
            row[3] / (row[3] + row[4]),
        )
        for app_id, row in latest_by_app.items()
    ]
    assert_same_rows([row[:4] for row in result], features)
    points, segment_ids = np.array([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    points = points[:, np.ptp(points, axis=0) > 0]
    points /= points.std(axis=0)
    assert set(segment_ids) == {1, 2, 3, 4, 5, 6}
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(1, 7)]
    )
    assert (np.diff(centroids[:, 0]) >= 0).all()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segment_ids - 1]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 1.05 * best_kmeans_cost(points)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_on_sample_data(spark, data_root, size):
    data_dir = str(data_root / size)
    assert_valid_segments(
        models.app_segments(spark, data_dir), read_rows(data_dir, "app_metrics")
    )


def test_segments_with_two_tight_clusters_and_constant_features(spark):
    rows = [
        make_metric(app_id, 1, 10 ** (6 + 6 * (app_id % 2)) + app_id // 4, 3, 1)
        for app_id in range(40)
    ]
    assert_valid_segments(segments.segment_apps(make_df(spark, rows, METRICS)), rows)


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_one_segment_per_distinct_point_when_at_most_k(spark, kinds):
    rows = [make_metric(app_id, 1, app_id % kinds, 1, 1) for app_id in range(30)]
    result_df = segments.segment_apps(make_df(spark, rows, METRICS))
    assert_same_rows(
        result_df.select("app_id", "segment"), [(n, n % kinds + 1) for n in range(30)]
    )


def test_detects_injected_trend_breaks_without_splitting_steady_growth(spark):
    rng, rows = np.random.default_rng(2), []
    for app_id in range(100):
        growth_rate = np.where(
            (np.arange(120) > 40) & (np.arange(120) <= 80) & (app_id < 50), 0.012, 0.002
        )
        series = 50_000 * np.exp(np.cumsum(growth_rate + rng.normal(0, 0.001, 120)))
        series[rng.integers(120)] *= 1000
        rows += [
            make_metric(app_id, n, int(series[n]))
            for n in range(120)
            if rng.random() > 0.05
        ]
    rows += [make_metric(100, 1, 5), make_metric(101, 1, None)]
    rows += [make_metric(102, n, 7 + n // 30) for n in range(90)]
    result = tuples(trend_breaks.follower_trend_breaks(make_df(spark, rows, METRICS)))
    periods_by_app = group_rows(sorted(result), lambda row: row.app_id)

    def get_break_days(app_id):
        return [(row.start_date - day(0)).days for row in periods_by_app[app_id][1:]]

    assert (
        sum(
            get_break_days(app_id) == pytest.approx([40, 80], abs=2)
            for app_id in range(50)
        )
        >= 45
    )
    assert sum(get_break_days(app_id) == [] for app_id in range(50, 100)) >= 45
    assert (
        len(periods_by_app[100]),
        len(periods_by_app[101]),
        len(periods_by_app[102]),
    ) == (1, 0, 1)
    assert [row.pace for row in periods_by_app[0]] == pytest.approx(
        [0.2, 1.2, 0.2], abs=0.1
    )
    for periods in periods_by_app.values():
        assert [row.end_date for row in periods[:-1]] == [
            row.start_date for row in periods[1:]
        ]

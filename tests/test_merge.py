import random
from dataclasses import astuple

import pytest

from apptally.operators import batches, merge
from apptally.plans import load
from apptally.plans.upsert import MergeCounts, upsert
from apptally.queries import merges as queries
from apptally.schema import METRICS, STAGED_METRICS
from tests import table_model
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    make_metric,
    read_rows,
    read_side_output_runs,
)


def random_rows(rng, count, apps):
    return [
        make_metric(
            rng.choice([None, *range(apps)]),
            rng.choice([None, 1, 1, 1, 2, 2, 2]),
            rng.choice([None, 1, 2]),
            title=rng.choice([None, "a", "\uff5e", "😀"]),
            hour=rng.randrange(2),
        )
        for _ in range(count)
    ]


def random_batches(rng, count):
    """Generate staged rows.

    Every third batch duplicates all its rows; the others have duplicate keys only by chance.
    """
    return [
        (batch * 2**40 - 5, *row)
        for batch in range(count)
        for row in random_rows(rng, rng.randrange(1, 7), apps=7)
        * (1 if batch % 3 else 2)
    ]


def test_merge_assigns_action_to_each_row(spark, any_size):
    target_rows = [
        make_metric(1, 1, 1, hour=20),
        make_metric(1, 1, 2),
        make_metric(2, 1, 3),
        make_metric(3, 1, 4),
    ]
    target_rows += [
        make_metric(None, 1, 5),
        make_metric(None, 1, 5),
        make_metric(1, None, 6),
    ]
    updates = [make_metric(1, 1, None, title=None, hour=12), make_metric(2, 1, 3)]
    inserts = [make_metric(1, 2, 7), make_metric(None, 1, 8), make_metric(1, None, 9)]
    input_dfs = make_df(spark, target_rows, METRICS), make_df(
        spark, updates + inserts, METRICS
    )

    def with_action(rows, action):
        return [(*row, action) for row in rows]

    expected_default = with_action([updates[0], *updates], "updated") + with_action(
        target_rows[3:], "kept"
    )
    assert_same_rows(
        merge.merge_rows(*input_dfs),
        expected_default + with_action(inserts, "inserted"),
    )
    expected_if_newer = with_action(updates[:1], "updated") + with_action(
        [target_rows[0], *target_rows[2:]], "kept"
    )
    assert_same_rows(
        merge.merge_rows(*input_dfs, only_if_newer=True),
        expected_if_newer + with_action(inserts, "inserted"),
    )


def test_upsert_rewrites_only_affected_partitions(spark, store):
    table = store(
        [
            make_metric(1, 1, 1),
            make_metric(1, 2, 2),
            make_metric(2, 2, 3),
            make_metric(1, None, 4),
        ]
    )
    files_before = list_data_files(table)
    assert upsert(table, make_df(spark, [], METRICS)) == MergeCounts()
    assert list_data_files(table) == files_before

    counts = upsert(
        table, make_df(spark, [make_metric(1, 2, 9), make_metric(1, None, 8)], METRICS)
    )
    assert counts == MergeCounts(inserted=1, updated=1, affected=2)
    assert [
        day for day in files_before if list_data_files(table)[day] == files_before[day]
    ] == ["2024-01-01"]
    assert sorted(row.current_followers for row in table.read().collect()) == [
        1,
        3,
        4,
        8,
        9,
    ]


@pytest.mark.parametrize(("seed", "per_pass"), [(1, 62), (2, 62), (3, 62), (4, 5)])
def test_merge_batches_matches_sequential_merge(
    spark, store, monkeypatch, any_size, seed, per_pass
):
    monkeypatch.setattr(batches, "BATCHES_PER_PASS", per_pass)
    rng = random.Random(seed)
    target_rows = random_rows(rng, 6, apps=2)
    staged_rows = random_batches(rng, 15)
    expected_rows, outcomes = table_model.merge_sequentially(target_rows, staged_rows)
    assert {outcome[1] for outcome in outcomes} == {"merged", "refused"}

    staged_df = make_df(spark, staged_rows, STAGED_METRICS)
    table = store(target_rows)
    assert_same_rows(
        batches.merge_stats(staged_df, make_df(spark, target_rows, METRICS)), outcomes
    )
    assert list(map(astuple, load.merge_batches(staged_df, table))) == outcomes
    assert_same_rows(table.read(), expected_rows)


def test_merge_stats_when_batch_count_exceeds_bitmask_width(spark):
    staged_rows = random_batches(random.Random(5), 130)
    stats_df = batches.merge_stats(
        make_df(spark, staged_rows, STAGED_METRICS), make_df(spark, [], METRICS)
    )
    assert_same_rows(stats_df, table_model.merge_sequentially([], staged_rows)[1])


def test_rejected_batch_does_not_block_later_batches_and_rerun_is_idempotent(
    spark, store
):
    rows_by_batch = {
        1: [make_metric(1, 1, 1), make_metric(1, 1, 1), make_metric(2, 1, 1)],
        2: [make_metric(2, 1, 2), make_metric(2, 1, 3), make_metric(None, 1, 4)],
        3: [make_metric(2, 1, 5)],
        4: [make_metric(2, 1, 6), make_metric(2, 1, 7)],
    }
    staged_df = make_df(
        spark,
        [(n, *row) for n in rows_by_batch for row in rows_by_batch[n]],
        STAGED_METRICS,
    )
    table = store([make_metric(1, 1, 0)])
    first_run = load.merge_batches(staged_df, table)
    second_run = load.merge_batches(staged_df, table)
    assert [report.outcome for report in first_run] == [
        "refused",
        "merged",
        "merged",
        "refused",
    ]
    assert second_run == [first_run[0], first_run[3]]
    assert_same_rows(
        table.read(),
        [make_metric(1, 1, 0), make_metric(None, 1, 4), *rows_by_batch[3] * 2],
    )


def test_merge_if_newer_is_order_independent_and_idempotent(spark, store, tmp_path):
    rng = random.Random(6)
    target_rows = random_rows(rng, 20, 4)
    source_batches = [random_rows(rng, 20, 6) for _ in range(2)]
    table = store(target_rows)
    for batch in (source_batches[1], source_batches[0], source_batches[1]):
        staged_df = make_df(spark, [(1, *row) for row in batch], STAGED_METRICS)
        counts = load.merge_if_newer(staged_df, table, str(tmp_path))
    assert counts == MergeCounts()
    assert_same_rows(
        table.read(),
        table_model.upsert_latest(
            target_rows, source_batches[0] + source_batches[1], True
        ),
    )
    null_key_rows = [(1, *row) for row in source_batches[1] if not table_model.key(row)]
    assert_same_rows(read_side_output_runs(spark, tmp_path)[-1], null_key_rows)


def test_merge_queries_match_reference_on_sample_data(spark, data_set):
    expected_rows, outcomes = table_model.merge_sequentially(
        read_rows(data_set, "app_metrics"), read_rows(data_set, "staged_metrics")
    )
    assert_same_rows(queries.merge_stats(spark, data_set), outcomes)
    assert_same_rows(queries.merge_upsert(spark, data_set), expected_rows)

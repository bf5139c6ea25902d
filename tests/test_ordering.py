import random
import statistics

from pyspark.sql.types import DoubleType, LongType

from apptally.operators import ordering
from apptally.operators.components import find_connected_components
from apptally.schema import columns
from tests.support import assert_same_rows, make_df
from tests.table_model import group_rows

PAIRS_SCHEMA = columns(left=LongType(), right=LongType())


def test_ranks_with_ties_and_extreme_values(spark, many_partitions):
    rng = random.Random(1)
    extremes = [2**63 - 1, 2**63 - 2, -(2**63), 0, 1, -1]
    rows = [
        (n, n % 3, rng.choice([5000, rng.randrange(-50, 9000), rng.choice(extremes)]))
        for n in range(1500)
    ]
    schema = columns(id=LongType(), day=LongType(), score=LongType())
    ranked_df = ordering.with_descending_rank(
        make_df(spark, rows, schema), "day", "score", "rank"
    )
    expected = [
        (*row, 1 + sum(day == row[1] and score > row[2] for _, day, score in rows))
        for row in rows
    ]
    assert_same_rows(ranked_df, expected)


def test_medians_of_odd_even_tied_and_null_groups(spark, many_partitions):
    rng = random.Random(2)
    rows = [(None, 1e-300), (None, 1e300), (-1, None)]
    for group in range(60):
        values = [0.0, 2.5, None, rng.gauss(0, 9), 100 + rng.random() / 99, 100.001]
        rows += [(group, rng.choice(values[: 2 + group % 5])) for _ in range(group + 1)]
    rows += [(99, 1 + n * 1e-9) for n in range(500)]
    scores_df = make_df(spark, rows, columns(day=LongType(), score=DoubleType()))
    rows_by_group = group_rows(
        (row for row in rows if row[1] is not None), lambda row: row[0]
    )
    expected = [
        (group, statistics.median(row[1] for row in rows_by_group[group]))
        for group in rows_by_group
    ]
    assert_same_rows(
        ordering.compute_medians(scores_df, ["day"], "score", "median"), expected
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    rows = [(None if n % 3 else n % 7, n * 7919 % 2003) for n in range(2003)]
    numbered_df = ordering.with_row_number(
        make_df(spark, rows, PAIRS_SCHEMA), ["left", "right"], "number"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, *row))
    assert_same_rows(
        numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, start=1)]
    )


def test_connected_components_of_chain_star_and_random_graphs(
    spark, many_partitions, any_size
):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**62), 2**62 - 1), 600)
    edges = list(zip(chain, chain[1:])) + [(5000, leaf) for leaf in range(4000, 4500)]
    edges += [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] + [
        (7000, 7000)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, edges, PAIRS_SCHEMA).repartition(8)),
        expected,
    )

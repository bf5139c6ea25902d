from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, FloatType, LongType

from apptally.llm import norm_buckets
from apptally.llm.top_products import quantize, find_top_inner_products
from apptally.schema import columns
from tests.support import assert_same_rows, make_df, tuples

VECTORS_SCHEMA = columns(vec_id=LongType(), vector=ArrayType(LongType()))


def clamped_dot_product(query, vector):
    return max(1 - 2**63, min(2**63 - 1, sum(x * y for x, y in zip(query, vector))))


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scored = sorted(
            (-clamped_dot_product(query, vector), n)
            for n, vector in vectors
            if n != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def make_random_vectors(distribution, rng):
    directions = rng.normal(size=(3000, 3 if distribution == "few dimensions" else 12))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    scaled = {
        "few dimensions": 10_000 * directions,
        "varied lengths": rng.lognormal(5, 1, (3000, 1)) * directions,
        "ties": 3 * directions,
        "beyond doubles": 2**30 * directions[:1] + 3 * directions,
    }
    return scaled[distribution].astype(np.int64)


@pytest.mark.parametrize(
    "shape", ["few dimensions", "varied lengths", "ties", "beyond doubles"]
)
def test_pruning_is_exact_and_adapts_to_distribution(monkeypatch, shape):
    op_counts = Counter()
    bucket_cls = norm_buckets.NormBucket
    prune_by_length = bucket_cls.prune_by_length
    prune_by_coordinates = bucket_cls.prune_by_coordinates

    def spy_prune_by_length(self, queries, rows, count):
        op_counts["products"] += len(rows) * count
        prune_by_length(self, queries, rows, count)

    def spy_prune_by_coordinates(self, queries, rows, *bounds):
        op_counts["ranges"] += len(rows)
        prune_by_coordinates(self, queries, rows, *bounds)

    monkeypatch.setattr(bucket_cls, "prune_by_length", spy_prune_by_length)
    monkeypatch.setattr(bucket_cls, "prune_by_coordinates", spy_prune_by_coordinates)
    vectors = make_random_vectors(shape, np.random.default_rng(1))
    ids = np.arange(3000)
    queries = norm_buckets.TopKQueries(
        ids[::100], vectors[::100], norm_buckets.NO_SCORE, 4
    )
    norm_buckets.search(queries, ids, vectors)

    rows = list(enumerate(vectors.tolist()))
    expected = [row[2:] for row in brute_force_top_k(rows, rows[::100], 4)]
    assert list(zip(queries.ids.ravel(), queries.scores.ravel())) == expected
    if shape == "few dimensions":
        assert op_counts["ranges"] > 30
    if shape == "varied lengths":
        assert op_counts["products"] < 0.1 * 30 * 3000


def test_edge_case_rows_across_many_shards_and_blocks(spark, tiny_limits):
    rng = np.random.default_rng(2)
    scales = rng.lognormal(1, 1, (300, 1))
    rows = list(enumerate((scales * rng.normal(size=(300, 4))).astype(int).tolist()))
    rows += [(1000 + n, [9, 9, 0, 0]) for n in range(150)]
    rows += [
        (2000, []),
        (2005, [0, 0]),
        (2010, [-50]),
        (2015, [1, 2, 3, 4, 5]),
        rows[5],
        rows[5],
    ]
    rows += [(2020, [2**55 + 1, -(2**55)]), (2025, [-(2**63), 2**62])]
    invalid_rows = [(None, [99] * 4), (3000, None), (3005, [99, None])]
    clashing_columns = dict.fromkeys(["id", "norm", "place", "score", "shard"], lit(0))
    vectors_df = make_df(spark, rows + invalid_rows, VECTORS_SCHEMA).withColumns(
        clashing_columns
    )
    queries_df = vectors_df.withColumnRenamed("vec_id", "query_id").filter(
        "nvl(query_id, 0) % 5 = 0"
    )
    expected = brute_force_top_k(rows, [row for row in rows if row[0] % 5 == 0], 3)
    assert_same_rows(find_top_inner_products(vectors_df, queries_df, 3), list(expected))


@pytest.mark.parametrize("rows", [[], [(1, [2])], [(1, [2]), (2, [-3])]])
def test_fewer_than_k_candidates(spark, rows):
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = find_top_inner_products(
        vectors_df, vectors_df.toDF("query_id", "vector"), 5
    )
    assert_same_rows(result_df, list(brute_force_top_k(rows, rows, 5)))


def test_quantize_floors_components_and_maps_non_finite_values_to_null(spark):
    floats = [0.5, -0.001, None, float("nan"), float("-inf"), 1e30]
    df = make_df(spark, [(floats,)], columns(embedding=ArrayType(FloatType())))
    expected = [128, -1, None, None, None, 2**63 - 1]
    assert tuples(df.select(quantize(col("embedding"), 256))) == [(expected,)]

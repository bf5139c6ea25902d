"""Exact top-k maximum inner product search for a set of queries.

Vectors are sorted by norm and split into shards. An initial search over the largest-norm vectors
gives each query a lower bound on its top-k scores, and hence the minimum norm a candidate needs.
Queries are sorted by that norm and split into blocks, and each block is paired only with shards
whose maximum norm is large enough. Each block-shard pair is a task of bounded size that prunes
further by norm bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from apptally.llm.arrays import flatten_list_array, concat_ranges
from apptally.llm.norm_buckets import NO_SCORE, TopKQueries, min_required_norms, search
from apptally.llm.workspace import Workspace
from apptally.operators.ordering import with_row_number

# Maximum components per vector shard or query block, unless a single vector exceeds it.
BLOCK_COMPONENTS = 1 << 21
# Number of largest-norm vectors in the initial search, capped at the maximum shard size.
_PROBED_VECTORS = 1024


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to floor(`scale` * x), saturating at 64 bits, or null if not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, quantize_component)


def _select_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    """Select `id`, `vector` and `norm`, dropping rows with a null id, vector or component."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = rows.select(
        col(id_column).cast("long").alias("id"),
        col("vector").cast("array<long>"),
        sqrt(squared_norm).alias("norm"),
    )
    return typed_df.filter(isnotnull("id") & isnotnull("norm"))


def _to_padded_matrices(*columns: pa.Array) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padding all of them to the same width."""
    flattened = [flatten_list_array(column) for column in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    matrices = []
    for values, offsets in flattened:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix.ravel()[
            concat_ranges(np.arange(len(matrix)) * width, np.diff(offsets))
        ] = values
        matrices.append(matrix)
    return matrices


def _search_shard(
    block: pa.Table, min_scores: np.ndarray | int, shard: pa.Table, k: int
) -> TopKQueries:
    query_matrix, shard_matrix = _to_padded_matrices(
        block["vector"].combine_chunks(), shard["vector"].combine_chunks()
    )
    queries = TopKQueries(block["id"].to_numpy(), query_matrix, min_scores, k)
    search(queries, shard["id"].to_numpy(), shard_matrix)
    return queries


def _estimate_score_bounds(
    k: int, longest: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = _search_shard(pa.table(batch), NO_SCORE, longest, k)
        min_scores = queries.thresholds()
        min_norms = min_required_norms(min_scores, queries.norms)
        yield pa.record_batch(
            [*batch.columns, min_scores, min_norms], ["id", "vector", "floor", "needed"]
        )


def _search_cogroup(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    min_scores = block["floor"].to_numpy()
    queries = _search_shard(block, min_scores, shard, k)
    rows, cols = np.nonzero(
        (queries.scores > NO_SCORE) & (queries.scores >= min_scores[:, None])
    )
    return pa.table(
        {
            "query": block["query"].take(rows),
            "query_id": queries.own_ids[rows],
            "vec_id": queries.ids[rows, cols],
            "score": queries.scores[rows, cols],
        }
    )


def find_top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    `vectors` needs a `vec_id` column and `queries` a `query_id` column. Both need `vector`, an
    integer array such as the output of `quantize`. A vector with the same id as the query is
    excluded. Ranks start at 1, and ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Shorter arrays are zero-padded, and scores
    that overflow 64 bits saturate at +/-(2^63 - 1). Duplicate rows count as separate candidates or
    queries. Other columns are ignored, and empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    valid_vectors = _select_valid_vectors(vectors, "vec_id").withColumn(
        "shortness", -col("norm")
    )
    ranked_vectors = with_row_number(valid_vectors, ["shortness", "id"], "place")
    n_vectors, max_dim = ranked_vectors.agg(count("*"), F.max(size("vector"))).first()
    block_rows = max(BLOCK_COMPONENTS // (max_dim or 1), 1)
    shard_rows = min(block_rows, n_vectors // spark.sparkContext.defaultParallelism + 1)
    vector_shards = ranked_vectors.selectExpr(
        f"(place - 1) div {shard_rows} AS shard", "id", "vector", "norm"
    )

    probe_vectors = ranked_vectors.filter(
        col("place") <= min(_PROBED_VECTORS, block_rows)
    )
    estimate_bounds = partial(
        _estimate_score_bounds, k, probe_vectors.select("id", "vector").toArrow()
    )
    valid_queries = _select_valid_vectors(queries, "query_id").select("id", "vector")
    with Workspace(spark, "top_products") as workspace:
        query_bounds = valid_queries.mapInArrow(
            estimate_bounds, "id long, vector array<long>, floor long, needed double"
        )
        ranked_queries = with_row_number(
            workspace.keep(query_bounds), ["needed", "id"], "query"
        )
    query_blocks = ranked_queries.withColumn(
        "block", expr(f"(query - 1) div {block_rows}")
    )

    block_shard_pairs = (
        query_blocks.groupBy("block")
        .agg(F.min("needed").alias("needed"))
        .withColumn("shard", expr(f"explode(sequence(0L, {n_vectors // shard_rows}))"))
        .join(
            vector_shards.groupBy("shard").agg(F.max("norm").alias("longest")), "shard"
        )
        .filter("longest >= needed")
    )
    shards_by_block = block_shard_pairs.groupBy("block").agg(
        collect_list("shard").alias("partners")
    )
    blocks_by_shard = block_shard_pairs.groupBy("shard").agg(
        collect_list("block").alias("partners")
    )
    replicated_queries = query_blocks.join(shards_by_block, "block").select(
        "block", explode("partners").alias("shard"), "query", "id", "vector", "floor"
    )
    replicated_vectors = vector_shards.join(blocks_by_shard, "shard").select(
        explode("partners").alias("block"), "shard", "id", "vector"
    )
    candidates = (
        replicated_queries.groupBy("block", "shard")
        .cogroup(replicated_vectors.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_cogroup(k, block, shard),
            "query long, query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

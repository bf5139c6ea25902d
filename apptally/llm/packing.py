"""Pack documents into fixed-length training sequences with little padding.

Documents are split only if they exceed the sequence length. Pieces are sorted by length and
distributed round-robin into bounded-size pools, so each pool has the corpus's length distribution.
Each pool is bin-packed by an island-model genetic algorithm: after every epoch, each island's best
packing migrates to the next island in a ring. The least-filled bins of several pools are then
merged and repacked, recursively, until one pool remains. The search uses only piece lengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
)

from apptally.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
    build_binary_array,
    build_list_array,
    slice_by_text_bytes,
)
from apptally.llm.bin_evolution import Island
from apptally.llm.tokenizing import (
    ID_TYPE,
    MEMO_BLOCK_BYTES,
    TextEncoder,
    create_shared_encoder,
)
from apptally.llm.words import sanitize_text
from apptally.llm.workers import WorkerLocal
from apptally.llm.workspace import Workspace, materialize_result
from apptally.operators.ordering import with_row_number
from apptally.sources.parquet import spread

_ISLAND_SCHEMA = (
    "pool long, island int, lengths array<int>, packings array<array<int>>, n_bins long"
)
_ISLANDS_PER_TASK = 32
_PACKED_POOL_SCHEMA = (
    "pool long, places array<long>, lengths array<int>, packing array<int>"
)
# Number of pools whose least-filled bins are merged into one new pool.
_POOLS_PER_MERGE = 8


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Each island generates `children` new packings per epoch."""

    pool_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 24
    seed: int = 0

    def __post_init__(self):
        if min(self.pool_size, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "a search needs at least one piece, island, epoch and packing"
            )


def _encode_and_split(
    encoder: WorkerLocal[TextEncoder],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in slice_by_text_bytes(batch["text"], MEMO_BLOCK_BYTES):
            token_ids, offsets = encoder.get().encode(batch["text"][block], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[rows] + piece_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": build_binary_array(
                        token_ids, piece_offsets * ID_TYPE.itemsize
                    ),
                }
            )


def split_into_pieces(
    documents_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, `length`, and `ids`
    as little-endian uint32 values. A null or empty text yields one piece containing only `end_id`.
    Every row is processed, including those with null or duplicate IDs. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts_df = documents_df.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    encoder = create_shared_encoder(documents_df.sparkSession, tokenizer_path)
    return spread(texts_df).mapInArrow(
        partial(_encode_and_split, encoder, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _evolve_islands(
    capacity: int, search: SearchConfig, epoch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one epoch per island. Seeds are deterministic, so task retries give the same result."""
    for batch in batches:
        for row_idx, row in enumerate(batch.to_struct_array()):
            lengths = row["lengths"].values.to_numpy()
            seed = [search.seed, row["pool"].as_py(), row["island"].as_py(), epoch]
            island = Island(lengths, capacity, seed)
            parents = [packing.values.to_numpy() for packing in row["packings"].values]
            packings = island.evolve(
                parents or island.founders(search.population),
                search.population,
                search.children,
            )
            offsets = np.arange(len(packings) + 1) * len(lengths)
            population = build_list_array(np.concatenate(packings), offsets)
            yield (
                batch.select(["pool", "island", "lengths"])
                .slice(row_idx, 1)
                .append_column(
                    "packings",
                    build_list_array(population, np.array([0, len(packings)])),
                )
                .append_column("n_bins", pa.array([island.cost(packings[0])[0]]))
            )


def _migrate_best_packings(islands_df: DataFrame, island_count: int) -> DataFrame:
    """Copy each island's best packing to the next island in its pool's ring."""
    elites_df = islands_df.select(
        "pool",
        pmod(col("island") + 1, island_count).alias("island"),
        col("packings")[0].alias("elite"),
    )
    joined_df = islands_df.join(elites_df, ["pool", "island"])
    return joined_df.withColumn(
        "packings", array_append("packings", col("elite"))
    ).drop("elite")


def _find_best_packings(
    workspace: Workspace,
    pools_df: DataFrame,
    pool_count: int,
    capacity: int,
    search: SearchConfig,
) -> DataFrame:
    """Return, for each `pool`, the `packing` with the fewest bins across all its islands."""
    parallelism = pools_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(pool_count * search.islands // _ISLANDS_PER_TASK, parallelism)
    islands_df = pools_df.select(
        "pool",
        explode(sequence(lit(0), lit(search.islands - 1))).alias("island"),
        "lengths",
        array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(search.epochs):
        migrated_df = (
            _migrate_best_packings(islands_df, search.islands) if epoch else islands_df
        )
        partitioned_df = migrated_df.repartition(num_partitions, "pool", "island")
        evolved_df = partitioned_df.mapInArrow(
            partial(_evolve_islands, capacity, search, epoch), _ISLAND_SCHEMA
        )
        islands_df = workspace.keep(evolved_df)
    best_packing = min_by(col("packings")[0], struct("n_bins", "island"))
    return islands_df.groupBy("pool").agg(best_packing.alias("packing"))


def _build_packed_pool_row(
    pool_id: int, ranks: np.ndarray, lengths: np.ndarray, bins: np.ndarray
) -> pa.RecordBatch:
    """Build one `_PACKED_POOL_SCHEMA` row, renumbering its bins consecutively from 0."""
    packing = np.unique(bins, return_inverse=True)[1].astype(np.int32)
    list_columns = [
        build_list_array(values, np.array([0, len(values)]))
        for values in (ranks, lengths, packing)
    ]
    return pa.record_batch(
        [pa.array([pool_id]), *list_columns], ["pool", "places", "lengths", "packing"]
    )


def _split_off_underfilled_bins(
    capacity: int, quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each pool in two, flagging its least-filled bins (about `quota` pieces) `is_loose`."""
    for batch in batches:
        for pool in batch.to_struct_array():
            ranks, lengths, bins = (
                pool[name].values.to_numpy()
                for name in ("places", "lengths", "packing")
            )
            bin_loads = np.bincount(bins, lengths)
            underfilled = np.argsort(bin_loads, kind="stable")[
                : np.count_nonzero(bin_loads < capacity)
            ]
            repack_mask = np.isin(
                bins,
                underfilled[
                    counts_to_offsets(np.bincount(bins)[underfilled])[:-1] < quota
                ],
            )
            for needs_repack, mask in ((True, repack_mask), (False, ~repack_mask)):
                if mask.any():
                    yield _build_packed_pool_row(
                        pool["pool"].as_py(), ranks[mask], lengths[mask], bins[mask]
                    ).append_column("is_loose", pa.array([needs_repack]))


def _repack_pools(
    capacity: int, search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repack each row's `parts` as one pool.

    The existing packing is part of the initial population, so the bin count never increases.
    """
    for batch in batches:
        for row in batch.to_struct_array():
            pool_id, parts = row["pool"].as_py(), row["parts"].values
            ranks, lengths, packings = (
                [part[name].values.to_numpy() for part in parts]
                for name in ("places", "lengths", "packing")
            )
            bin_offsets = counts_to_offsets(
                np.array([packing.max() + 1 for packing in packings])
            )
            bins = [packing + offset for packing, offset in zip(packings, bin_offsets)]
            order = np.argsort(np.hstack(ranks))
            ranks, lengths, bins = (
                np.hstack(arrays)[order] for arrays in (ranks, lengths, bins)
            )
            island = Island(lengths, capacity, [search.seed, pool_id])
            parents = [bins, *island.founders(search.population)]
            best_packing = island.evolve(
                parents, search.population, search.children * search.epochs
            )[0]
            yield _build_packed_pool_row(pool_id, ranks, lengths, best_packing)


def _merge_pools(
    workspace: Workspace,
    packed_df: DataFrame,
    pool_count: int,
    capacity: int,
    search: SearchConfig,
) -> DataFrame:
    """Return all packed pieces after recursively repacking the least-filled bins across pools."""
    if pool_count == 1:
        return packed_df
    split_fn = partial(
        _split_off_underfilled_bins, capacity, -(-search.pool_size // _POOLS_PER_MERGE)
    )
    parts_df = workspace.keep(
        packed_df.mapInArrow(split_fn, f"{_PACKED_POOL_SCHEMA}, is_loose boolean")
    )
    merged_count = -(-pool_count // _POOLS_PER_MERGE)
    parallelism = packed_df.sparkSession.sparkContext.defaultParallelism
    merged_df = (
        parts_df.filter("is_loose")
        .withColumn("pool", expr(f"pool DIV {_POOLS_PER_MERGE}"))
        .repartition(max(merged_count // _ISLANDS_PER_TASK, parallelism), "pool")
        .groupBy("pool")
        .agg(
            sort_array(collect_list(struct("places", "lengths", "packing"))).alias(
                "parts"
            )
        )
        .mapInArrow(partial(_repack_pools, capacity, search), _PACKED_POOL_SCHEMA)
    )
    finalized_df = parts_df.filter("NOT is_loose").drop("is_loose")
    return finalized_df.unionByName(
        _merge_pools(workspace, merged_df, merged_count, capacity, search)
    )


def _bins_to_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert bins to sequences, using the `place` of the first (longest) piece as the ID."""
    for batch in batches:
        for pool in batch.to_struct_array():
            bins = pool["packing"].values.to_numpy()
            order = np.argsort(bins, kind="stable")
            ranks = pool["places"].values.to_numpy()[order]
            starts = counts_to_offsets(pool["lengths"].values.to_numpy()[order])[:-1]
            bin_bounds = find_run_boundaries(bins[order])
            first_idx = np.repeat(bin_bounds[:-1], np.diff(bin_bounds))
            yield pa.record_batch(
                {
                    "place": ranks,
                    "sequence_id": ranks[first_idx],
                    "offset": starts - starts[first_idx],
                }
            )


def _compute_sequence_layout(
    workspace: Workspace, lengths_df: DataFrame, capacity: int, search: SearchConfig
) -> DataFrame:
    """Return `key`, `sequence_id` and `offset` per valid piece. Full pieces skip the search."""
    length = col("length")
    valid_df = lengths_df.filter(length.between(1, capacity)).withColumn(
        "room", capacity - length
    )
    ranked_df = with_row_number(valid_df, ["room", "doc_id", "piece", "key"], "place")
    short_pieces_df = ranked_df.filter("room > 0")
    pool_count = max(-(-short_pieces_df.count() // search.pool_size), 1)
    sorted_pieces = sort_array(
        collect_list(struct("place", length.cast("int").alias("size")))
    )
    pools_df = workspace.keep(
        short_pieces_df.groupBy((col("place") % pool_count).alias("pool"))
        .agg(sorted_pieces.alias("members"))
        .selectExpr("pool", "members.place AS places", "members.size AS lengths")
    )
    packed_df = pools_df.join(
        _find_best_packings(workspace, pools_df, pool_count, capacity, search), "pool"
    )
    merged_df = _merge_pools(workspace, packed_df, pool_count, capacity, search)
    assignments_df = merged_df.mapInArrow(
        _bins_to_sequences, "place long, sequence_id long, offset long"
    )
    return ranked_df.join(assignments_df, "place", "left").selectExpr(
        "key", "nvl(sequence_id, place) AS sequence_id", "nvl(offset, 0) AS offset"
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset` columns that pack the pieces contiguously into sequences.

    `pieces_df` must have `doc_id`, `piece` and `length`. Other columns pass through, except that
    existing `sequence_id` and `offset` columns are replaced. Every row, including duplicates, is
    assigned once; ties in length are broken by `doc_id` and `piece`. Rows whose length is null or
    outside 1 to `capacity` get nulls. No pool uses more sequences than best-fit decreasing would.
    """
    # Pieces are expensive to compute and move, so materialize them once and shuffle them once.
    rows_df = pieces_df.drop("sequence_id", "offset").select(struct("*").alias("row"))
    keyed_df = materialize_result(
        rows_df.withColumn("key", monotonically_increasing_id()), "pieces"
    )
    lengths_df = keyed_df.select("key", "row.doc_id", "row.piece", "row.length")
    with Workspace(pieces_df.sparkSession, "packing") as workspace:
        layout_df = materialize_result(
            _compute_sequence_layout(workspace, lengths_df, capacity, search),
            "sequences",
        )
    return keyed_df.join(layout_df, "key", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into one row per sequence. Requires the `ids` column.

    Returns `sequence_id`, `n_tokens` before padding, the pieces' `doc_ids` and `offsets` for
    attention masks, and `ids` padded to `capacity` with `pad_id`.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            "n_tokens",
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
            rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )

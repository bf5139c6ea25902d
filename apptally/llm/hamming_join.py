"""Similarity self-join on Hamming distance, using multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Each
signature is split into chunks. If two signatures differ in fewer than `chunks * (errors + 1)`
symbols, then by the pigeonhole principle some chunk differs in at most `errors`. Masking each
combination of that many positions in a chunk yields a join key, so every such pair shares a key
and there are no false negatives.

Items with the same key form a bucket. A skewed bucket may hold a third of all items, so its pairs
are never fully enumerated. `leader_pairs` generates one pair per member, which is enough to group
most near-duplicates, and `pairs_across` then finds all pairs that span different groups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    lit,
    max_by,
    shiftleft,
    struct,
)

from apptally.llm.arrays import (
    mix64,
    concat_ranges,
    find_run_boundaries,
    slice_by_size,
    build_list_array,
)
from apptally.llm.shared_keys import BUCKET_KEYS, Batches, find_shared_keys, occurrences
from apptally.llm.workspace import Workspace
from apptally.operators.skew import detect_hot_keys, skew_aware_join

# A signature is an array of chunks. Each chunk is a long with 8-bit symbols in its low bytes.
CHUNK_SYMBOLS = 6
# Bucket members are compared in tiles of roughly TILE x TILE pairs.
TILE = 1024

_CHUNK_BITS = 8 * CHUNK_SYMBOLS
_PAIRS_AT_ONCE = 1 << 13

# Takes a batch of items and returns a predicate that maps two row index arrays to a mask of pairs.
PairFilter = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class MultiIndex:
    """Key scheme for signatures of `chunks` chunks, allowing `errors` mismatched symbols per key."""

    chunks: int
    errors: int

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        unmasked_positions = combinations(
            range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - self.errors
        )
        return [
            sum(0xFF << 8 * pos for pos in positions)
            for positions in unmasked_positions
        ]

    def signatures(self, items: pa.RecordBatch) -> np.ndarray:
        return items["signature"].flatten().to_numpy().reshape(-1, self.chunks)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one key per signature and slot: the masked chunk prefixed with the slot index."""
        masks = np.array(self.masks)
        slots = np.arange(self.chunks * len(masks))
        return (signatures[:, :, None] & masks).reshape(
            -1, len(slots)
        ) | slots << _CHUNK_BITS

    def key(self, signature: Column, slot: Column) -> Column:
        """Return the key for one slot as a column expression, matching `keys`."""
        chunk = signature[floor(slot / len(self.masks)).cast("int")]
        masked = chunk.bitwiseAND(
            lit(self.masks).cast("array<long>")[slot % len(self.masks)]
        )
        return masked.bitwiseOR(shiftleft(slot.cast("long"), _CHUNK_BITS))


def _iter_key_occurrences(
    index: MultiIndex, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    counts = np.full(len(batch), index.chunks * len(index.masks))
    for block in slice_by_size(counts, BUCKET_KEYS // 4):
        keys = mix64(index.keys(index.signatures(batch[block])).ravel())
        yield occurrences(keys, batch["doc_id"][block].to_numpy(), counts[block])


def _build_slot_lists(shared: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shared["doc_id"])
    doc_ids = shared["doc_id"][order]
    slots = shared["place"][order]
    bounds = find_run_boundaries(doc_ids)
    return pa.record_batch(
        {"doc_id": doc_ids[bounds[:-1]], "slots": build_list_array(slots, bounds)}
    )


def find_shared_slots(items_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Return `doc_id` and the `slots` of its shared keys for each item that shares a key.

    `items_df` must be materialized, with a unique `doc_id` and a `signature` column.
    """
    return find_shared_keys(
        items_df.select("doc_id", "signature"),
        partial(_iter_key_occurrences, index),
        items_df.count() * index.chunks * len(index.masks),
        _build_slot_lists,
        "doc_id long, slots array<int>",
    )


def _align_batches_to_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no tile spans batches, yielding each batch and its tile bounds."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = find_run_boundaries(rows["key"].to_numpy(), rows["tile"].to_numpy())[
            :-1
        ]
        pending = [rows[bounds[-1] :]]
        if bounds[-1]:
            yield rows[: bounds[-1]], bounds
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _iter_candidate_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index pairs of build-side (`is_host`) and probe-side rows within each tile.

    Pairs with both items outside the bucket's largest group are emitted in one order only.
    """
    is_build, in_largest_group, groups = (
        np.array(rows[c]) for c in ("is_host", "is_insider", "group")
    )
    probe_idx = np.flatnonzero(~is_build)
    tiles = np.searchsorted(bounds, probe_idx, "right") - 1
    counts = np.add.reduceat(is_build, bounds[:-1], dtype=np.int64)[tiles]
    for block in slice_by_size(counts, _PAIRS_AT_ONCE):
        build_idx = concat_ranges(bounds[tiles[block]], counts[block])
        pairs = np.stack([build_idx, np.repeat(probe_idx[block], counts[block])])
        yield pairs.compress(
            in_largest_group[build_idx] | (groups[build_idx] > groups[pairs[1]]), axis=1
        )


def _compare_candidates(
    index: MultiIndex, sieve: PairFilter, first_key_only: bool, batches: Batches
) -> Batches:
    for rows, bounds in _align_batches_to_tiles(batches):
        signatures = index.signatures(rows)
        pair_predicate = sieve(rows)
        keys = rows["key"].to_numpy()
        doc_ids = rows["doc_id"].to_numpy()
        for pairs in _iter_candidate_pairs(rows, bounds):
            build_idx, probe_idx = pairs.compress(pair_predicate(*pairs), axis=1)
            build_sigs = signatures[build_idx]
            probe_sigs = signatures[probe_idx]
            is_match = (
                np.count_nonzero((build_sigs ^ probe_sigs).view(np.uint8), axis=1)
                <= index.radius
            )
            if first_key_only:
                first_slots = (index.keys(build_sigs) == index.keys(probe_sigs)).argmax(
                    axis=1
                )
                is_match &= first_slots == keys[build_idx] >> _CHUNK_BITS
            if is_match.any():
                id_columns = [
                    doc_ids[build_idx[is_match]],
                    doc_ids[probe_idx[is_match]],
                ]
                yield pa.record_batch(id_columns, ["doc_id", "other_id"])


class HammingJoin:
    """Finds (`doc_id`, `other_id`) pairs of items within the index's Hamming radius.

    `items_df` must be materialized and include each item's shared `slots`. Only pairs that pass the
    `sieve` filter, which has access to all item columns, are returned.
    """

    def __init__(
        self,
        workspace: Workspace,
        items_df: DataFrame,
        index: MultiIndex,
        sieve: PairFilter,
    ):
        self._keep = workspace.keep
        self._items = items_df
        self._index = index
        self._sieve = sieve
        self._crowded_keys = detect_hot_keys(self._members(items_df), "key")

    def leader_pairs(self) -> DataFrame:
        """Pair each item with those leaders of its buckets that are within the radius.

        A bucket's leader is the member that shares the most keys with the most items. Among
        near-duplicates this is the original, which is the closest to all the others.
        """
        members_df = self._members(self._items)
        sized_df = self._per_key(
            members_df, members_df.groupBy("key").count().filter("count > 1")
        )
        weighted_df = sized_df.withColumn(
            "weight", F.sum("count").over(Window.partitionBy("doc_id"))
        )
        leader = max_by("doc_id", struct("weight", "doc_id")).alias("leader")
        followers_df = self._per_key(
            members_df, weighted_df.groupBy("key").agg(leader)
        ).filter("doc_id != leader")
        # Each item is the build side of its own tile, with its leaders as the probe side.
        tile_member = explode(array_append(collect_set("leader"), col("key"))).alias(
            "doc_id"
        )
        tiled_df = self._keep(
            followers_df.selectExpr("doc_id AS key", "leader")
            .groupBy("key")
            .agg(tile_member)
        )
        is_build = col("doc_id") == col("key")
        zero = lit(0)
        tile_columns = {
            "tile": zero,
            "group": zero,
            "is_host": is_build,
            "is_insider": is_build,
        }
        return self._close_pairs(
            tiled_df.withColumns(tile_columns),
            detect_hot_keys(tiled_df, "doc_id"),
            False,
        )

    def pairs_across(self, roots_df: DataFrame) -> DataFrame:
        """Return each matching pair whose items are in different groups, exactly once.

        `roots_df` has two columns, item id and group id; missing items use their own id as the group.
        Each bucket is split into a grid of tiles. Every member is replicated across one grid row as
        the build side. Only members outside the bucket's largest group also probe a grid column.
        """
        grouped_df = self._items.join(
            roots_df.toDF("doc_id", "group"), "doc_id", "left"
        )
        members_df = self._members(
            grouped_df.withColumn("group", coalesce("group", "doc_id")), "group"
        )
        buckets_df = (
            members_df.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                max_by("group", "count").alias("largest"),
                ceil(F.sum("count") / TILE).alias("rows"),
                ceil((F.sum("count") - F.max("count")) / TILE).alias("columns"),
            )
        )
        grid_row, grid_col = (
            f"pmod(xxhash64(doc_id), {dimension})" for dimension in ("rows", "columns")
        )
        build_tiles = f"sequence({grid_row} * columns, ({grid_row} + 1) * columns - 1)"
        probe_tiles = f"sequence({grid_col}, rows * columns - 1, columns)"
        tiled_df = (
            self._per_key(members_df, buckets_df.filter("columns > 0"))
            .withColumn("is_insider", col("group") == col("largest"))
            .withColumn(
                "is_host", explode(array_distinct(array(lit(True), "is_insider")))
            )
            .withColumn(
                "tile", expr(f"explode(if(is_host, {build_tiles}, {probe_tiles}))")
            )
            .drop("largest", "rows", "columns")
        )
        return self._close_pairs(self._keep(tiled_df), lit(False), True)

    def _members(self, items_df: DataFrame, *columns: str) -> DataFrame:
        exploded_df = items_df.withColumn("slot", explode("slots"))
        key = self._index.key(col("signature"), col("slot"))
        return exploded_df.select(key.alias("key"), "doc_id", *columns)

    def _per_key(self, members_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
        return skew_aware_join(
            members_df, self._keep(buckets_df), ["key"], "inner", self._crowded_keys
        )

    def _close_pairs(
        self, tiled_df: DataFrame, is_hot_key: Column, first_key_only: bool
    ) -> DataFrame:
        compare = partial(_compare_candidates, self._index, self._sieve, first_key_only)
        return self._keep(
            skew_aware_join(
                tiled_df, self._items.drop("slots"), ["doc_id"], "inner", is_hot_key
            )
            .repartition("key", "tile")
            .sortWithinPartitions("key", "tile", desc("is_host"))
            .mapInArrow(compare, "doc_id long, other_id long")
        )

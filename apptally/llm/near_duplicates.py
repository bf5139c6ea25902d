"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a MinHash signature of 240 8-bit symbols for each text (Li and König, "b-Bit Minwise
   Hashing", 2010) and deduplicate documents with identical shingle sets.
2. Find sets with similar signatures using a multi-index Hamming join.
3. Before generating any pairs, use exact overlap bounds to prune the many documents that only
   share a long passage, as well as pairs that fall just below the threshold.
4. Verify the remaining pairs on their full sets and group them into connected components.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct, xxhash64

from apptally.llm.arrays import (
    mix64,
    counts_to_offsets,
    find_run_boundaries,
    build_list_array,
    slice_by_text_bytes,
)
from apptally.llm.hamming_join import (
    CHUNK_SYMBOLS,
    HammingJoin,
    MultiIndex,
    find_shared_slots,
)
from apptally.llm.overlap_bounds import (
    OverlapBound,
    meets_jaccard_threshold,
    find_shared_members,
)
from apptally.llm.shared_keys import occurrences
from apptally.llm.words import WordBlock, sanitize_text
from apptally.llm.workspace import Workspace, materialize_result
from apptally.operators.components import find_connected_components
from apptally.operators.skew import detect_hot_keys, skew_aware_join
from apptally.sources.parquet import spread

SIGNATURE_CHUNKS = 40
SIGNATURE_SYMBOLS = SIGNATURE_CHUNKS * CHUNK_SYMBOLS
# Maximum allowed probability that a pair exactly at the threshold falls outside the Hamming radius.
FALSE_NEGATIVE_RATE = 1e-6

_SHINGLE_BATCH_SIZE = 512


def choose_index(threshold: float) -> MultiIndex:
    """Return the index with the fewest keys whose radius covers pairs that meet `threshold`."""
    p_mismatch = (1 - threshold) * 255 / 256
    for errors in range(CHUNK_SYMBOLS):
        index = MultiIndex(SIGNATURE_CHUNKS, errors)
        tail = range(index.radius + 1, SIGNATURE_SYMBOLS + 1)
        miss_rate = sum(
            comb(SIGNATURE_SYMBOLS, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (SIGNATURE_SYMBOLS - n)
            for n in tail
        )
        if 0 < threshold <= 1 and miss_rate <= FALSE_NEGATIVE_RATE:
            return index
    raise ValueError(
        f"signatures cannot single out pairs with a similarity of {threshold}"
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    hashes, counts = WordBlock(pc.ascii_lower(texts)).window_hashes(
        shingle_words, keep_short=True
    )
    for start, stop in pairwise(counts_to_offsets(counts).tolist()):
        sorted_hashes = np.sort(hashes[start:stop])
        yield sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]]


def signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature, as a row of chunks, for each array of shingle hashes."""
    # XOR followed by multiplication by an odd number permutes the 32-bit integers. Without the XOR
    # the permutations would be linearly related, and their minima not fully independent.
    xor_masks, multipliers = (
        mix64(np.arange(2 * SIGNATURE_SYMBOLS)).astype(np.uint32).reshape(2, -1) | 1
    )
    min_hashes = np.full(
        (len(shingle_sets), SIGNATURE_SYMBOLS), np.iinfo(np.uint32).max, np.uint32
    )
    for row, hashes in zip(min_hashes, shingle_sets):
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                ^ xor_masks
            )
            permuted *= multipliers
            np.minimum(row, permuted.min(axis=0), out=row)
    chunks = np.zeros((len(shingle_sets), SIGNATURE_CHUNKS, 8), np.uint8)
    chunks[:, :, :CHUNK_SYMBOLS] = (
        mix64(min_hashes).astype(np.uint8).reshape(-1, SIGNATURE_CHUNKS, CHUNK_SYMBOLS)
    )
    return chunks.view("<i8")[:, :, 0]


def _compute_signatures(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in slice_by_text_bytes(batch["text"]):
            shingle_sets = list(_hash_shingles(batch["text"][block], shingle_words))
            offsets = np.arange(len(shingle_sets) + 1) * SIGNATURE_CHUNKS
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block],
                    "text_hash": batch["text_hash"][block],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        hashlib.blake2b(hashes, digest_size=16).hexdigest()
                        for hashes in shingle_sets
                    ],
                    "signature": build_list_array(
                        signatures(shingle_sets).ravel(), offsets
                    ),
                }
            )


def _iter_shingle_occurrences(
    shingle_words: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    for block in slice_by_text_bytes(batch["text"]):
        shingle_sets = list(_hash_shingles(batch["text"][block], shingle_words))
        counts = np.array([len(hashes) for hashes in shingle_sets])
        yield occurrences(
            np.concatenate(shingle_sets), batch["doc_id"][block].to_numpy(), counts
        )


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the materialized pairs that meet `threshold` on their full, unhashed shingle sets."""

    def extract_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
        )

    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        set_pairs = zip(
            map(extract_shingles, left_texts), map(extract_shingles, right_texts)
        )
        matches = [
            meets_jaccard_threshold(threshold, len(a & b), len(a), len(b))
            for a, b in set_pairs
        ]
        return pa.array(matches, pa.bool_())

    joined_df = pairs_df
    for id_col in pairs_df.columns:
        text_lookup_df = texts_df.toDF(id_col, f"text_of_{id_col}")
        joined_df = skew_aware_join(
            joined_df,
            text_lookup_df,
            [id_col],
            "inner",
            detect_hot_keys(pairs_df, id_col),
        )
    return joined_df.filter(
        is_near_duplicate("text_of_doc_id", "text_of_other_id")
    ).select(*pairs_df.columns)


def _find_component_roots(
    workspace: Workspace,
    sets_df: DataFrame,
    texts_df: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return `node` and `root` for each distinct shingle set connected to one with a smaller ID."""
    index = choose_index(float(threshold))
    sets_df = sets_df.selectExpr(
        "doc_id", "text_hash", "signature", "n_shingles AS size"
    )
    candidates_df = workspace.keep(
        sets_df.join(find_shared_slots(sets_df, index), "doc_id")
    )
    join_keys = ["doc_id", "text_hash"]
    texts_df = workspace.keep(
        texts_df.join(candidates_df, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("doc_id", "text")
    )
    total_shingles = candidates_df.agg(F.sum("size")).first()[0] or 0
    overlaps_df = find_shared_members(
        texts_df, partial(_iter_shingle_occurrences, shingle_words), total_shingles
    )
    # Upper bound on similarity: a set's best possible match contains only its shared shingles.
    is_viable = meets_jaccard_threshold(
        threshold, col("n_shared"), col("size"), col("n_shared")
    )
    viable_df = workspace.keep(
        candidates_df.drop("text_hash").join(overlaps_df, "doc_id").filter(is_viable)
    )
    hamming_join = HammingJoin(
        workspace, viable_df, index, partial(OverlapBound, threshold)
    )

    def build_verified_edges(pairs_df: DataFrame) -> DataFrame:
        return workspace.keep(
            _verify_pairs(pairs_df, texts_df, shingle_words, threshold)
        )

    roots_df = find_connected_components(
        build_verified_edges(hamming_join.leader_pairs())
    )
    cross_edges_df = build_verified_edges(hamming_join.pairs_across(roots_df))
    return (
        roots_df
        if cross_edges_df.isEmpty()
        else find_connected_components(roots_df.union(cross_edges_df))
    )


def find_near_duplicate_groups(
    documents_df: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` for each document.

    A document's shingles are its distinct n-grams of `shingle_words` words after ASCII lowercasing;
    a shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    `threshold`. `component_id` is the smallest ID in the connected component, and `kept` flags that
    document. Every match is verified. A pair exactly at the threshold is missed with probability
    below `FALSE_NEGATIVE_RATE`, and pairs above it far more rarely.

    Null or wordless texts have no shingles and no matches. Rows with the same ID count as one
    document, represented by the text with the most shingles, then the greatest `text_hash`. Rows
    with a null ID have no matches, get a null component, and are kept. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    texts_df = documents_df.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))
    signatures_df = spread(texts_df).mapInArrow(
        partial(_compute_signatures, shingle_words),
        "doc_id long, text_hash long, n_shingles long, digest string, signature array<long>",
    )
    with Workspace(documents_df.sparkSession, "near_duplicates") as workspace:
        signatures_df = workspace.keep(signatures_df)
        representative = F.max(
            struct("n_shingles", "text_hash", "digest", "signature")
        ).alias("best")
        grouped_by_id = signatures_df.filter("doc_id IS NOT NULL").groupBy("doc_id")
        deduped_df = workspace.keep(
            grouped_by_id.agg(representative).select("doc_id", "best.*")
        )
        sets_df = workspace.keep(
            deduped_df.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(
                expr("min(doc_id) AS doc_id"),
                expr("min_by(text_hash, doc_id) AS text_hash"),
            )
        )
        roots_df = _find_component_roots(
            workspace, sets_df, texts_df, shingle_words, Fraction(str(threshold))
        )
        components_df = workspace.keep(
            sets_df.join(roots_df, col("doc_id") == col("node"), "left").select(
                "digest", coalesce("root", "doc_id").alias("root")
            )
        )
        assigned_df = skew_aware_join(
            deduped_df,
            components_df,
            ["digest"],
            "left",
            detect_hot_keys(deduped_df, "digest"),
        )
        null_id_df = signatures_df.filter("doc_id IS NULL")
        component_id = coalesce("root", "doc_id")
        groups_df = assigned_df.unionByName(
            null_id_df, allowMissingColumns=True
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "text_hash",
        )
        return materialize_result(groups_df, "near_duplicate_groups")


def drop_near_duplicates(
    documents_df: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one unmodified row per near-duplicate group, plus all rows with a null ID."""
    representatives_df = find_near_duplicate_groups(
        documents_df, shingle_words, threshold
    ).filter("kept")
    join_keys = ["doc_id", "text_hash"]
    keyed_df = documents_df.select(
        struct("*").alias("row"), "doc_id", xxhash64(sanitize_text()).alias("text_hash")
    )
    row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy(lit(0)))
    deduped_df = (
        keyed_df.join(representatives_df, join_keys, "left_semi")
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return deduped_df.select("row.*").union(documents_df.filter("doc_id IS NULL"))

"""Finding the keys, such as hashes of word windows, that occur in more than one document.

A corpus has about as many such keys as words. They are therefore shuffled not as rows but as
compressed payloads of about ten bytes per key, partitioned into buckets of bounded size. Duplicate
keys are resolved map-side before every shuffle, and only the earliest document's occurrences are
sent on to the key's bucket, so even a hot key present in a third of all documents causes no skew.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from apptally.llm.arrays import mix64, concat_ranges, find_run_boundaries

# Approximate number of keys that a task holds in memory at a time.
BUCKET_KEYS = 1 << 20
# Maximum number of payloads those keys are split into. More buckets require multiple shuffles.
FAN_OUT = 8192

# `source_place` is negative until the key is known to occur in another document.
_OCCURRENCE = np.dtype(
    {
        "names": ["key", "doc_id", "source_id", "place", "source_place"],
        "formats": ["<u8", "<i8", "<i8", "<i4", "<i4"],
    }
)
_PARCELS = "bucket int, size long, parcel binary"

Batches = Iterator[pa.RecordBatch]


def occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build occurrence records, assigning the next `counts[i]` of `keys` to `doc_ids[i]`.

    `keys` must be uniformly distributed 64-bit values. `place` is each key's position in its
    document; callers may overwrite it with any value from 0 to 2^31 - 1.
    """
    records = np.zeros(len(keys), _OCCURRENCE)
    records["key"], records["doc_id"] = keys, np.repeat(doc_ids, counts)
    records["place"], records["source_place"] = concat_ranges(0, counts), -1
    return records


def _resolve_key_sources(records: np.ndarray) -> np.ndarray:
    """Set the source of each shared key's occurrences to its first occurrence, in place.

    Occurrences in later documents are then fully resolved, and are re-keyed by `doc_id`.
    """
    doc_ids = records["doc_id"]
    pending = np.flatnonzero(
        (records["source_place"] < 0) | (records["source_id"] == doc_ids)
    )
    keys = records["key"][pending]
    order = np.argsort(keys)
    run_sizes = np.diff(find_run_boundaries(keys[order]))
    duplicates = pending[order[np.repeat(run_sizes > 1, run_sizes)]]
    run_sizes = run_sizes[run_sizes > 1]
    run_ids = np.repeat(np.arange(len(run_sizes)), run_sizes)
    duplicates = duplicates[
        np.lexsort((records["place"][duplicates], doc_ids[duplicates], run_ids))
    ]
    run_ends = np.cumsum(run_sizes)
    first = duplicates[run_ends - run_sizes][run_ids]
    last = duplicates[run_ends - 1][run_ids]
    is_shared = doc_ids[first] < doc_ids[last]
    records["source_id"][duplicates[is_shared]] = doc_ids[first[is_shared]]
    records["source_place"][duplicates[is_shared]] = records["place"][first[is_shared]]
    resolved = duplicates[doc_ids[duplicates] > doc_ids[first]]
    records["key"][resolved] = mix64(doc_ids[resolved])
    return records


@dataclass(frozen=True)
class _Route:
    """A radix partitioning plan: each of `hops` shuffles sets one base-`fan_out` bucket digit."""

    fan_out: int
    hops: int
    tasks: int

    @classmethod
    def for_keys(cls, spark: SparkSession, count: int) -> "_Route":
        """Plan the shuffles for `count` keys.

        A task processes one bucket at a time, so the bucket size limit is independent of the
        session's partition count.
        """
        n_buckets = max(
            ceil(count / BUCKET_KEYS), spark.sparkContext.defaultParallelism, 2
        )
        hops = ceil(log(n_buckets, FAN_OUT))
        tasks = min(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
        return cls(ceil(n_buckets ** (1 / hops)), hops, tasks)

    def pack(self, records: np.ndarray, origin: int, hop: int) -> pa.RecordBatch:
        """Build the payloads for shuffle number `hop`. Unset bucket digits come from `origin`."""
        stride = self.fan_out ** (self.hops - hop)
        prefixes = (
            records["key"] % np.uint64(self.fan_out**self.hops) // np.uint64(stride)
        )
        order = np.argsort(
            (prefixes % np.uint64(self.fan_out)).astype(np.uint16), kind="stable"
        )
        bounds = find_run_boundaries(prefixes[order])
        # Consecutive records share most bytes, so transposing the bytes improves compression.
        record_bytes = (
            records.take(order).view(np.uint8).reshape(-1, _OCCURRENCE.itemsize)
        )
        compress = partial(pa.Codec("zstd").compress, asbytes=True)
        payloads = [
            compress(record_bytes[start:stop].T.tobytes())
            for start, stop in pairwise(bounds)
        ]
        return pa.record_batch(
            {
                "bucket": prefixes[order[bounds[:-1]]].astype(np.int32) * stride
                + origin % stride,
                "size": np.diff(bounds),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Shuffle first-hop payloads to their final buckets, sorting each partition by bucket."""
        for hop in range(1, self.hops + 1):
            if hop > 1:
                payloads = payloads.mapInArrow(partial(self._relay, hop), _PARCELS)
            payloads = payloads.repartitionById(
                self.tasks, "bucket"
            ).sortWithinPartitions("bucket")
        return payloads

    def _relay(self, hop: int, batches: Batches) -> Batches:
        for bucket, records in _unpack_buckets(batches):
            yield self.pack(_resolve_key_sources(records), bucket, hop)


def _unpack_buckets(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and the decompressed records of each bucket."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    codec = pa.Codec("zstd")
    width = _OCCURRENCE.itemsize
    for bucket, group in groupby(rows, key=lambda row: row[0]):
        _, sizes, payloads = zip(*group)
        record_bytes = np.empty((sum(sizes), width), np.uint8)
        for chunk, payload in zip(
            np.split(record_bytes, np.cumsum(sizes)[:-1]), payloads
        ):
            chunk.T[:] = np.frombuffer(
                codec.decompress(payload, chunk.size), "u1"
            ).reshape(width, -1)
        yield bucket, record_bytes.view(_OCCURRENCE).ravel()


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate `arrays` into non-empty chunks of about `BUCKET_KEYS / 2` elements."""
    buffer = []
    for array in filter(len, arrays):
        buffer.append(array)
        if 2 * sum(map(len, buffer)) >= BUCKET_KEYS:
            chunk, buffer = np.concatenate(buffer), []
            yield chunk
    if buffer:
        yield np.concatenate(buffer)


def find_shared_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    expected_keys: int,
    summarize: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Find and summarize the keys that each document shares with another.

    `extract_keys` converts a batch of `rows`, whose `doc_id` must not be null, into `occurrences`.
    `summarize` receives all shared occurrences for a subset of documents, in any order, and returns
    rows matching `schema`. Each occurrence has its `doc_id` and `place`, and references an
    occurrence of the same key by `source_id` and `source_place`, in an earlier document if one
    exists. `expected_keys` is only used to size the buckets.
    """
    route = _Route.for_keys(rows.sparkSession, expected_keys)

    def bucket_by_key(batches: Batches) -> Batches:
        for records in _coalesce_arrays(
            chunk for batch in batches for chunk in extract_keys(batch)
        ):
            yield route.pack(
                _resolve_key_sources(records), int(mix64(records["doc_id"][:1])[0]), 1
            )

    def bucket_by_document(batches: Batches) -> Batches:
        for bucket, records in _unpack_buckets(batches):
            shared = records.compress(
                _resolve_key_sources(records)["source_place"] >= 0
            )
            shared["key"] = mix64(shared["doc_id"])
            yield route.pack(shared, bucket, 1)

    def summarize_buckets(batches: Batches) -> Batches:
        return (summarize(records) for _, records in _unpack_buckets(batches))

    # A key's bucket depends on neighbouring rows, so sort to keep task retries deterministic.
    sorted_rows = rows.sortWithinPartitions("doc_id", xxhash64(*rows.columns))
    by_key = route.deliver(sorted_rows.mapInArrow(bucket_by_key, _PARCELS))
    return route.deliver(by_key.mapInArrow(bucket_by_document, _PARCELS)).mapInArrow(
        summarize_buckets, schema
    )

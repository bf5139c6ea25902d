"""Store a corpus as a single stream of token ids, in binary files that support random access.

A store is a directory containing `shards/`, files of directly addressable codes that each hold
whole documents, and `index/`, a Parquet table with one row per shard. Each task attempt writes to
unique file names and the index is written last, so it lists only complete files, each exactly once.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from apptally.llm.addressable_codes import CodeReader, encode
from apptally.llm.arrays import (
    counts_to_offsets,
    find_run_boundaries,
    build_binary_array,
    build_list_array,
    slice_by_text_bytes,
)
from apptally.llm.tokenizing import (
    ID_TYPE,
    MEMO_BLOCK_BYTES,
    TextEncoder,
    create_shared_encoder,
)
from apptally.llm.words import sanitize_text
from apptally.llm.workers import WorkerLocal
from apptally.llm.workspace import Workspace
from apptally.sources.filesystem import qualify_path, children

# Flush a shard once it has at least this many tokens.
SHARD_TOKENS = 2 << 20

_INDEX_SCHEMA = (
    "file string, start long, n_tokens long, doc_ids array<long>, lengths array<long>"
)
# The range join from positions to shards uses stripes of 2**_STRIPE_BITS tokens as its join key.
_STRIPE_BITS = 20
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _shard_folder(store: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = store.partition(":")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}/shards"
    return fs.FileSystem.from_uri(uri)


def _write_shard(store: str, start: int, blocks: list[tuple]) -> pa.RecordBatch:
    """Write the token ids of `blocks` to one shard file and return its index row."""
    doc_ids, ids, lengths = zip(*blocks)
    ids = np.concatenate(ids)
    lengths = np.concatenate(lengths)
    filesystem, folder = _shard_folder(store)
    filename = f"{uuid.uuid4().hex}.dac"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/{filename}") as file:
        file.write(encode(ids))
    list_offsets = np.array([0, len(lengths)])
    return pa.record_batch(
        {
            "file": [filename],
            "start": [start],
            "n_tokens": [len(ids)],
            "doc_ids": build_list_array(pa.concat_arrays(doc_ids), list_offsets),
            "lengths": build_list_array(lengths, list_offsets),
        }
    )


def _write_shards(
    encoder: WorkerLocal[TextEncoder],
    end_id: int,
    store: str,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's shards and yield their index rows, with partition-relative `start`."""
    blocks, n_written, n_buffered = [], 0, 0
    for batch in batches:
        for block in slice_by_text_bytes(
            batch["text"], min(MEMO_BLOCK_BYTES, 2 * shard_tokens)
        ):
            ids, offsets = encoder.get().encode(batch["text"][block], end_id)
            blocks.append((batch["doc_id"][block], ids, np.diff(offsets)))
            n_buffered += len(ids)
            if n_buffered >= shard_tokens:
                yield _write_shard(store, n_written, blocks)
                blocks = []
                n_written = n_written + n_buffered
                n_buffered = 0
    if blocks:
        yield _write_shard(store, n_written, blocks)


def _apply_global_offsets(shards: DataFrame) -> DataFrame:
    """Offset each shard's `start` by the token count of all partitions before its `part`."""
    # Collects only one row per partition.
    totals = sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    partition_offsets = list(accumulate((total for _, total in totals), initial=0))[:-1]
    columns = {"part": [part for part, _ in totals], "before": partition_offsets}
    offsets_df = shards.sparkSession.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )
    joined_df = shards.join(broadcast(offsets_df), "part")
    return joined_df.withColumn("start", col("start") + col("before")).drop(
        "part", "before"
    )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append `end_id`, and write the ids in ascending `doc_id` order.

    `path` must be new or empty, on a filesystem that executors can access through Arrow. Null or
    empty text is stored as just `end_id`, and a document is never split across shards. Every row
    is stored: null ids sort first, and rows with duplicate ids are ordered by text hash. Other
    columns are ignored. Empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    store = qualify_path(spark, path)
    if children(spark, store):
        raise FileExistsError(
            f"refusing to write a token store into {path}, which is not empty"
        )
    sort_keys = col("doc_id"), xxhash64("text")
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    encoder = create_shared_encoder(spark, tokenizer_path)
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shards, encoder, end_id, store, shard_tokens), _INDEX_SCHEMA
        )
        .withColumn("part", spark_partition_id())
    )
    with Workspace(spark, "token_shards") as workspace:
        _apply_global_offsets(workspace.keep(shards)).write.parquet(f"{store}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, one row per shard: `file`, `start`, `n_tokens`, `doc_ids` and `lengths`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _read_shards(
    store: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _shard_folder(store)
    for batch in batches:
        for shard in batch.to_struct_array():
            with filesystem.open_input_file(f"{folder}/{shard['file']}") as file:
                ids = CodeReader(file.read_at).read_all()
            offsets = counts_to_offsets(shard["lengths"].values.to_numpy())
            if offsets[-1] != len(ids):
                raise ValueError(f"shard {shard['file']} does not match the index")
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_binary_array(ids, offsets * ID_TYPE.itemsize),
                }
            )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (stream offset), `n_tokens` and `ids`.

    `ids` is binary, with one little-endian unsigned 32-bit integer per token.
    """
    index = read_index(spark, path)
    num_partitions = max(index.count() // 16, spark.sparkContext.defaultParallelism)
    return index.repartition(num_partitions, "file").mapInArrow(
        partial(_read_shards, qualify_path(spark, path)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_positions(
    store: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _shard_folder(store)
    for batch in batches:
        positions, starts = batch["position"].to_numpy(), batch["start"].to_numpy()
        for first, stop in pairwise(find_run_boundaries(starts)):
            with filesystem.open_input_file(f"{folder}/{batch['file'][first]}") as file:
                reader = CodeReader(file.read_at)
                ids = [
                    reader[offset]
                    for offset in (positions[first:stop] - starts[first]).tolist()
                ]
            yield pa.record_batch({"position": positions[first:stop], "token_id": ids})


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the `token_id` at each distinct stream `position`, reading only a few bytes for each.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    last = col("start") + col("n_tokens") - 1
    stripes = sequence(
        shiftright("start", _STRIPE_BITS), shiftright(last, _STRIPE_BITS)
    )
    shards = read_index(spark, path).select(
        "file", "start", last.alias("last"), explode(stripes).alias("stripe")
    )
    return (
        positions.select(col("position").cast("long"))
        .distinct()
        .withColumn("stripe", shiftright("position", _STRIPE_BITS))
        .join(shards, "stripe")
        .filter(col("position").between(col("start"), col("last")))
        .select("file", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(
            partial(_read_positions, qualify_path(spark, path)),
            "position long, token_id long",
        )
    )

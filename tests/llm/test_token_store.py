import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from apptally.llm import addressable_codes, queries
from apptally.llm.token_store import (
    read_index,
    read_token_store,
    read_tokens_at,
    write_token_store,
)
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, read_rows, tuples


@pytest.fixture(scope="module")
def tokenizer_path(vocabulary):
    return vocabulary(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def id_bytes(tokenizer_path):
    encode = Tokenizer.from_file(tokenizer_path).encode
    return lambda text: np.array(encode(text or "").ids + [1], "<u4").tobytes()


def make_code_reader(data, read_sizes=None):
    def read(size, offset):
        if read_sizes is not None:
            read_sizes.append(size)
        return data[offset : offset + size]

    return addressable_codes.CodeReader(read)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 300_000])
def test_codes_round_trip_with_full_read_and_random_access(count):
    rng = np.random.default_rng(count)
    common = rng.zipf(1.3, count) % 50_000
    rare = rng.integers(2**32, size=count)
    ids = np.where(rng.random(count) < 0.7, common, rare).astype(np.uint32)
    reader = make_code_reader(addressable_codes.encode(ids))
    assert reader.read_all().tolist() == ids.tolist()
    positions = [*range(min(count, 1100)), *range(count - 1, 0, -97)]
    assert [reader[position] for position in positions] == ids[positions].tolist()
    with pytest.raises(IndexError):
        reader[count]


def test_frequent_ids_compress_and_lookup_reads_few_bytes():
    ids = (49_999 - np.random.default_rng(1).zipf(1.3, 200_000) % 50_000).astype(
        np.uint32
    )
    data = addressable_codes.encode(ids)
    read_sizes = []
    assert len(data) < 0.8 * 2 * len(ids)
    assert make_code_reader(data, read_sizes)[int(ids.argmin())] == ids.min()
    assert sum(read_sizes) < 400


def test_rejects_corrupt_file():
    data = addressable_codes.encode(np.arange(1000, dtype=np.uint32))
    with pytest.raises(ValueError, match="cut short"):
        make_code_reader(data[:4500]).read_all()
    with pytest.raises(ValueError, match="not a file"):
        make_code_reader(b"made" + data[4:])


def test_edge_case_rows_form_contiguous_stream_ordered_by_doc_id(
    spark, tmp_path, tokenizer_path, id_bytes, many_partitions
):
    rng, path = random.Random(1), str(tmp_path / "a store #1 100%")
    rows = edge_case_rows() + [(n * 37 % 101, random_text(rng, n)) for n in range(101)]
    write_token_store(
        documents(spark, rows), path, tokenizer_path, end_id=1, shard_tokens=700
    )
    assert read_index(spark, path).count() > 16

    stored = sorted(tuples(read_token_store(spark, path)), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored], [(n, id_bytes(t)) for n, t in rows]
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [None, None, *non_null_ids]
    sizes = [len(row.ids) // 4 for row in stored]
    assert [row[1:3] for row in stored] == list(zip(np.cumsum([0, *sizes]), sizes))

    stream = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    valid_positions = {
        len(stream) - 1,
        *range(0, len(stream), 41),
        *(row.start for row in stored),
    }
    lookup_rows = [
        (position,) for position in [*valid_positions, 0, -1, None, len(stream)]
    ]
    tokens_df = read_tokens_at(
        spark.createDataFrame(lookup_rows, "position long"), path
    )
    assert_same_rows(
        tokens_df, [(position, stream[position]) for position in valid_positions]
    )


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, tokenizer_path):
    write_token_store(documents(spark, []), str(tmp_path), tokenizer_path, end_id=1)
    assert tuples(read_token_store(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), tokenizer_path, end_id=1)


def test_stored_token_ids_match_reference_tokenizer(spark, data_root, id_bytes):
    data_dir = str(data_root / "sf0.001")
    expected = []
    start = 0
    for row in sorted(read_rows(data_dir, "documents")):
        ids = id_bytes(row.text)
        expected.append((row.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_same_rows(queries.stored_token_ids(spark, data_dir), expected)

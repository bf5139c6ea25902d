import numpy as np
import pyarrow as pa

from apptally.llm import shared_keys
from apptally.llm.arrays import flatten_list_array, mix64
from tests.support import tuples

FIELDS = "doc_id", "place", "source_id", "source_place"


def test_finds_all_shared_keys_across_multiple_shuffles(spark, tiny_limits):
    rng = np.random.default_rng(1)
    keys = {
        doc_id: [0, *rng.integers(1, 30_000, 80).tolist()] for doc_id in range(-50, 150)
    }

    def extract_keys(batch):
        values, offsets = flatten_list_array(batch["keys"])
        yield shared_keys.occurrences(
            mix64(values), batch["doc_id"].to_numpy(), np.diff(offsets)
        )

    result_df = shared_keys.find_shared_keys(
        spark.createDataFrame(
            [*keys.items()], "doc_id long, keys array<long>"
        ).repartition(3),
        extract_keys,
        100_000,
        lambda shared: pa.record_batch(
            {name: shared[name].astype(np.int64) for name in FIELDS}
        ),
        ", ".join(f"{name} long" for name in FIELDS),
    )
    doc_ids_by_key = {}
    for doc_id, doc_keys in keys.items():
        for key in doc_keys:
            doc_ids_by_key.setdefault(key, set()).add(doc_id)
    rows = tuples(result_df)
    assert sorted(row[:2] for row in rows) == [
        (doc_id, position)
        for doc_id, doc_keys in keys.items()
        for position, key in enumerate(doc_keys)
        if len(doc_ids_by_key[key]) > 1
    ]
    for doc_id, position, source_id, source_position in rows:
        key = keys[doc_id][position]
        assert keys[source_id][source_position] == key
        assert source_id < doc_id or source_id == doc_id == min(doc_ids_by_key[key])


def test_hot_key_is_distributed_evenly_across_buckets():
    count = 20_000
    records = shared_keys.occurrences(
        np.full(count, 7), np.arange(count), np.ones(count, int)
    )
    route = shared_keys._Route(fan_out=10, hops=1, tasks=1)
    shuffle_blocks = route.pack(
        shared_keys._resolve_key_sources(records), origin=0, hop=1
    )
    assert max(shuffle_blocks["size"].to_pylist()) < 1.2 * count / 10

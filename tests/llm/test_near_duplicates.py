import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from apptally.llm import near_duplicates
from apptally.llm.hamming_join import (
    CHUNK_SYMBOLS,
    HammingJoin,
    MultiIndex,
    find_shared_slots,
)
from apptally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from apptally.llm.workspace import Workspace
from tests.llm.support import (
    WORDS,
    brute_force_components,
    documents,
    edge_case_rows,
    random_text,
    shingles,
)
from tests.support import assert_same_rows, tuples


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def make_borderline_texts():
    """Generate near-duplicates with many pairs on either side of the 0.8 similarity threshold.

    Includes variants of one original, texts sharing a template and a chain of successive edits.
    """
    rng = random.Random(1)
    original = random_text(rng, 100)
    template = random_text(rng, 80)
    texts = [apply_random_edits(rng, original, rng.randint(3, 8)) for _ in range(60)]
    texts += [f"{template} {random_text(rng, rng.randint(3, 40))}" for _ in range(60)]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(rng, text, 5),
        initial=random_text(rng, 100),
    )
    texts += [texts[0].upper(), texts[1].replace(" ", " \n")] * 10
    texts += [
        "a b c d e",
        "a b c d e f",
        "k l m n",
        "k l m n o",
        "É",
        "é",
        "Solo",
        "solo",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_match_brute_force(spark, tiny_limits):
    texts = make_borderline_texts()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts.items()), shingle_words=2
    )
    roots = brute_force_components(texts, 2)
    expected = [
        (n, len(shingles(texts[n], 2)), root, root == n) for n, root in roots.items()
    ]
    assert_same_rows(groups_df.drop("text_hash"), expected)


def test_groups_edge_case_rows(spark):
    rows = edge_case_rows()
    texts = {doc_id: text for doc_id, text in rows[:-1] if doc_id is not None}
    copies = {
        3000: texts[2000] + " more",
        3001: texts[2001],
        3002: rows[-1][1],
        3003: "",
    }
    groups_df = find_near_duplicate_groups(documents(spark, [*rows, *copies.items()]))
    roots = {doc_id: doc_id for doc_id in texts | copies} | {3000: 2000, 3001: 2001}
    sizes = {
        doc_id: len(shingles(text, 5)) for doc_id, text in (texts | copies).items()
    }
    expected = [
        (doc_id, sizes[doc_id], root, root == doc_id) for doc_id, root in roots.items()
    ]
    null_id_rows = [(None, 56, None, True), (None, 0, None, True)]
    assert_same_rows(groups_df.drop("text_hash"), expected + null_id_rows)


@pytest.mark.parametrize(
    ("rows", "staying"),
    [
        ([], []),
        (
            [(2, "a b"), (1, "A b"), (1, "A b"), (None, "a b"), (3, None), (4, None)],
            [1, 3, 4, 5],
        ),
    ],
)
def test_keeps_one_full_row_per_group(spark, rows, staying):
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df, documents(spark, [rows[index] for index in staying])
    )


@pytest.mark.parametrize("errors", [0, 2])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, errors):
    index = MultiIndex(chunks=3, errors=errors)
    rng = np.random.default_rng(2)
    shape = 120, index.chunks, CHUNK_SYMBOLS
    mutation_mask = rng.random(shape) < 0.1 + 0.15 * errors
    symbols = np.where(mutation_mask, rng.choice([0, 1, 128, 255], shape), 127)
    signatures = (symbols << 8 * np.arange(CHUNK_SYMBOLS)).sum(axis=2).tolist()
    items_df = spark.createDataFrame(
        pa.table({"doc_id": range(120), "signature": signatures})
    )
    with Workspace(spark, "test") as workspace:
        indexed_df = workspace.keep(
            items_df.join(find_shared_slots(items_df, index), "doc_id")
        )
        join = HammingJoin(workspace, indexed_df, index, lambda _: np.not_equal)
        pairs = tuples(join.pairs_across(spark.range(1, 40).withColumn("root", lit(0))))
    assert sorted(tuple(sorted(pair)) for pair in pairs) == [
        (left, right)
        for left, right in itertools.combinations(range(120), 2)
        if right >= 40 and (symbols[left] != symbols[right]).sum() <= index.radius
    ]


def test_signature_distances_match_binomial_distribution():
    rng = np.random.default_rng(3)
    unions = rng.integers(2**64, size=(3000, 100), dtype=np.uint64)
    left, right = (
        near_duplicates.signatures(list(s)) for s in (unions[:, :90], unions[:, 10:])
    )
    distances = np.count_nonzero((left ^ right).view(np.uint8), axis=1)
    assert distances.mean() == pytest.approx(
        0.2 * near_duplicates.SIGNATURE_SYMBOLS, rel=0.02
    )
    assert distances.var() == pytest.approx(
        0.2 * 0.8 * near_duplicates.SIGNATURE_SYMBOLS, rel=0.1
    )
    assert distances.max() <= near_duplicates.choose_index(0.8).radius


def test_lower_thresholds_allow_more_errors_per_chunk():
    assert [near_duplicates.choose_index(t).errors for t in (1, 0.95, 0.8, 0.7)] == [
        0,
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="similarity"):
        near_duplicates.choose_index(0.01)

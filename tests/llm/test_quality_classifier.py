import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from apptally.llm import queries
from apptally.llm.quality_classifier import (
    TrainingConfig,
    extract_hashed_features,
    quality_score,
    train_classifier,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, edge_case_rows, random_text
from tests.support import read_rows, tuples

LABELS_SCHEMA = "doc_id long, label int"


def make_labelled_texts(count):
    """Return rows with plain text for odd IDs and uppercase, spam-like text for even IDs."""
    rng = random.Random(1)
    texts = (random_text(rng, 60) for _ in range(count))
    return [
        (n, t if n % 2 else t.upper().replace(" ", "!! ")) for n, t in enumerate(texts)
    ]


def test_updates_match_ftrl_proximal_reference():
    config = TrainingConfig(alpha=0.5, beta=1, l1=0.2, l2=0.3)
    rng = np.random.default_rng(1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def weight(i):
        if abs(z[i]) <= 0.2:
            return 0
        return -(z[i] - math.copysign(0.2, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.3)

    for step in range(50):
        indices, values, label = rng.permutation(6)[:3], rng.random(3), step % 2
        config.learn(state, indices, values, label)
        probability = 1 / (
            1 + math.exp(-sum(weight(i) * x for i, x in zip(indices, values)))
        )
        for i, x in zip(indices, values):
            gradient = (probability - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * weight(i)
            n[i] += gradient**2
    assert config.weights(*state) == pytest.approx([weight(i) for i in range(6)])


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    indices, values, offsets = extract_hashed_features(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected_indices, expected_values, _ = extract_hashed_features(pa.array([text]))
        assert indices[start:stop].tolist() == expected_indices.tolist()
        assert values[start:stop].tolist() == expected_values.tolist()


def test_handles_edge_case_rows_and_labels_regardless_of_row_order(spark):
    rows = make_labelled_texts(200) + edge_case_rows()
    labels = [(n, n % 2) for n in range(150)]
    labels += [
        (None, 1),
        (1000, 0),
        (1001, None),
        (1002, 7),
        (2001, 0),
        (2001, 1),
        (9999, 0),
    ]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    config = TrainingConfig(epochs=3)
    weights = train_classifier(documents(spark, rows), labels, config)
    shuffled_df = documents(spark, rows[::-1]).repartition(5)
    assert (train_classifier(shuffled_df, labels, config) == weights).all()

    scored = tuples(
        documents(spark, rows).select("doc_id", quality_score(spark, weights))
    )
    assert [doc_id for doc_id, _ in scored] == [doc_id for doc_id, _ in rows]
    assert all(0 <= score <= 1 for _, score in scored)
    assert all(round(score) == doc_id % 2 for doc_id, score in scored[150:200])


def test_max_examples_limits_training_sample(spark):
    labels_df = spark.createDataFrame([(n, 1) for n in range(50)], LABELS_SCHEMA)
    docs_df = documents(spark, [(n, f"word{n}") for n in range(0, 50, 2)])

    def count_nonzero_weights(max_examples):
        config = TrainingConfig(max_examples=max_examples, epochs=1, l1=0)
        return np.count_nonzero(train_classifier(docs_df, labels_df, config))

    assert count_nonzero_weights(25) - count_nonzero_weights(10) == 15


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_are_one_half_without_training_examples(spark, rows):
    weights = train_classifier(
        documents(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    scores_df = documents(spark, rows).select(quality_score(spark, weights))
    assert tuples(scores_df) == [(0.5,)] * len(rows)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = make_labelled_texts(60)
    held_out = [(n, n % 2) for n, _ in rows if zlib.crc32(str(n).encode()) % 5 == 0]
    labels_df = spark.createDataFrame(held_out, "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scored = sorted(tuples(queries.quality_scores(spark, str(tmp_path))))
    assert scored == [(n, n in dict(held_out), 0.5, 1) for n, _ in rows]


def test_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    predicted = dict(tuples(held_out_df.select("doc_id", "predicted")))
    labels = [row for row in read_rows(data_dir, "labels") if row.doc_id in predicted]
    for quality, min_recall in (1, 0.99), (0, 0.9):
        hits = [
            predicted[row.doc_id] == quality for row in labels if row.quality == quality
        ]
        assert np.mean(hits) > min_recall

"""Document quality classifier using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). In each epoch, every shard starts from the shared optimizer state and updates it
one example at a time, and the shard states are then averaged. Scoring takes the dot product of the
weights with a text's sparse features, so it needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, pmod, xxhash64

from apptally.llm.arrays import (
    flatten_list_array,
    concat_ranges,
    find_run_boundaries,
    build_list_array,
    slice_by_text_bytes,
)
from apptally.llm.words import WordBlock, sanitize_text
from apptally.llm.workers import configure_small_batches
from apptally.scratch import checkpoint

# The model has 2^18 weights (1 MB) regardless of corpus size.
FEATURE_BITS = 18
NGRAM_WORDS = (1, 2)

# The first feature indices are reserved for the intercept, then log2 buckets of n-gram frequency
# within a text, then log2 buckets of the text's total n-gram count.
_NUM_COUNT_BUCKETS = 8
_RESERVED_FEATURES = 1 + 2 * _NUM_COUNT_BUCKETS


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isspace():
        return 3 if character == b"\n" else 0
    return 1 if character.isalnum() or byte >= 0x80 else 2


# Runs of alphanumerics, punctuation and newlines are tokenized as separate words.
_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and the FTRL-Proximal update rule.

    `max_examples` caps the number of labelled documents sampled for training. `alpha` and `beta`
    control the per-coordinate learning rate, and `l1` and `l2` are the regularization strengths.
    """

    max_examples: int = 20_000
    shards: int = 4
    epochs: int = 5
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the regularized loss so far, with 0 where `|z| <= l1`."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ):
        """Update `state`, whose rows are the `z` and `n` accumulators, in place from one example."""
        z, n = state[0][indices], state[1][indices]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0][indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][indices] = new_n


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.clip(np.frexp(counts)[1] - 1, 0, _NUM_COUNT_BUCKETS - 1)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse features of `texts` in CSR form: indices, values and row offsets.

    Each value is the square root of the n-gram's relative frequency in its text, so all texts have
    equal weight. Each n-gram also contributes to a frequency bucket, which detects keyword stuffing
    even for words not seen in training.
    """
    words = WordBlock(texts, _BYTE_CLASSES)
    row_ids = np.arange(len(texts))
    keys = [
        concat_ranges(row_ids << FEATURE_BITS, np.full(len(texts), _RESERVED_FEATURES))
    ]
    totals = 0
    for ngram_size in NGRAM_WORDS:
        hashes, counts = words.window_hashes(ngram_size)
        indices = np.maximum(
            (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64), _RESERVED_FEATURES
        )
        keys.append(np.repeat(row_ids << FEATURE_BITS, counts) | indices)
        totals += counts
    keys = np.sort(np.concatenate(keys))
    boundaries = find_run_boundaries(keys)
    keys = keys[boundaries[:-1]]
    counts = np.diff(boundaries)
    rows = keys >> FEATURE_BITS
    indices = (keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
    reserved = np.flatnonzero(indices < _RESERVED_FEATURES).reshape(
        -1, _RESERVED_FEATURES
    )
    counts[reserved] = 0
    freqs = counts / np.maximum(totals, 1)[rows]
    bucket_freqs = np.bincount(
        rows * _NUM_COUNT_BUCKETS + _log2_bucket(counts),
        freqs,
        len(texts) * _NUM_COUNT_BUCKETS,
    )
    freqs[reserved[:, 1 : 1 + _NUM_COUNT_BUCKETS]] = bucket_freqs.reshape(
        -1, _NUM_COUNT_BUCKETS
    )
    freqs[reserved[:, 0]] = freqs[
        reserved[row_ids, 1 + _NUM_COUNT_BUCKETS + _log2_bucket(totals)]
    ] = 1
    return (
        indices,
        np.sqrt(freqs, dtype=np.float32),
        np.append(reserved[:, 0], len(keys)),
    )


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in slice_by_text_bytes(batch["text"]):
            indices, values, offsets = extract_hashed_features(batch["text"][block])
            features = build_list_array(indices, offsets), build_list_array(
                values, offsets
            )
            labels = batch["label"][block]
            yield pa.record_batch([*features, labels], ["indices", "values", "label"])


def _train_shard(
    training: TrainingConfig, common: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    state, num_examples = common.copy(), 0
    for batch in batches:
        indices, offsets = flatten_list_array(batch["indices"])
        values = batch["values"].flatten().to_numpy()
        for (start, stop), label in zip(pairwise(offsets), batch["label"].to_pylist()):
            training.learn(
                state, indices[start:stop].astype(np.intp), values[start:stop], label
            )
        num_examples += len(batch)
    if num_examples:
        yield pa.record_batch(
            {"seen": [num_examples], "state": [state.astype(np.float32).tobytes()]}
        )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample, featurize and checkpoint the examples, partitioned and sorted by `doc_id` hash."""
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(training.max_examples)
    )
    return checkpoint(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
        .repartitionById(training.shards, pmod(id_hash, training.shards).cast("int"))
        .sortWithinPartitions(id_hash, "doc_id")
        .mapInArrow(_featurize, "indices array<int>, values array<float>, label double")
    )


def train_classifier(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on the documents whose `label` in `labels` is 0 or 1, and return the model weights.

    The training sample is the `max_examples` labelled ids with the smallest hashes. Null ids and
    other label values are ignored. Duplicate ids use their mean label and lexicographically largest
    text. If there are no examples, all weights are 0 and every score is 0.5.
    """
    configure_small_batches(documents.sparkSession)
    examples = _sample_training_examples(
        documents, labels.select("doc_id", "label"), training
    )
    state = np.zeros((2, 1 << FEATURE_BITS))
    for _ in range(training.epochs):
        train_fn = partial(_train_shard, training, state)
        # Collects only one 2 MB row per shard to the driver.
        shards = examples.mapInArrow(train_fn, "seen long, state binary").collect()
        if not shards:
            break
        states = [
            np.frombuffer(shard.state, np.float32).reshape(state.shape)
            for shard in shards
        ]
        state = np.average(
            states, axis=0, weights=[float(shard.seen) for shard in shards]
        )
    return training.weights(*state).astype(np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray) -> Column:
    """Return a column with the predicted probability that a row's full `text` has label 1.

    The score depends only on the text, so rows are scored independently. Null text is treated as
    empty text, which has no n-grams.
    """
    configure_small_batches(spark)
    broadcast_weights = spark.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in slice_by_text_bytes(texts):
                indices, values, offsets = extract_hashed_features(texts[block])
                products = broadcast_weights.value[indices] * values
                yield pa.array(
                    _sigmoid(np.add.reduceat(products, offsets[:-1], dtype=np.float64))
                )

    return score_udf(sanitize_text())

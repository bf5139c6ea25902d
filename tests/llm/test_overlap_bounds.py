from fractions import Fraction

import numpy as np
from pyspark.sql.functions import size

from apptally.llm.arrays import flatten_list_array, mix64
from apptally.llm.overlap_bounds import OverlapBound, find_shared_members
from apptally.llm.shared_keys import occurrences


def test_bounds_keep_all_similar_pairs_with_few_false_positives(spark):
    # The set sizes straddle a threshold at which the bitmap size doubles.
    rng = np.random.default_rng(1)
    sets = [
        {
            *np.flatnonzero(rng.random(180) > n / 500).tolist(),
            *range(200 + 3 * n, 205 + 3 * n),
        }
        for n in range(100)
    ]

    def extract_members(batch):
        values, offsets = flatten_list_array(batch["members"])
        yield occurrences(mix64(values), batch["doc_id"].to_numpy(), np.diff(offsets))

    df = spark.createDataFrame(
        [*enumerate(map(list, sets))], "doc_id long, members array<long>"
    )
    sized_df = df.withColumn("size", size("members"))
    summaries = sized_df.join(
        find_shared_members(df, extract_members, 0), "doc_id"
    ).toArrow()
    (batch,) = summaries.sort_by("doc_id").combine_chunks().to_batches()
    pairs = np.array(np.triu_indices(len(sets), 1))
    candidates = set(zip(*pairs[:, OverlapBound(Fraction(4, 5), batch)(*pairs)]))

    similarity = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in zip(*pairs)
    }
    similar_pairs = {pair for pair, value in similarity.items() if value >= 0.8}
    false_positive_scores = [similarity[pair] for pair in candidates - similar_pairs]
    assert similar_pairs <= candidates
    assert min(false_positive_scores) > 0.74 > min(similarity.values())
    assert np.mean(false_positive_scores) > 0.78

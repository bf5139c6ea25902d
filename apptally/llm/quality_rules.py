"""Quality filters for documents that are too short, too repetitive, or outliers in their source.

Fixed thresholds on symbols or uppercase letters do not generalize across languages and sources.
Instead, multivariate outlier detection compares each document's statistics with a robust estimate
of the distribution for its language and source. Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from apptally.llm.robust_covariance import chi_square_quantile, add_robust_distance
from apptally.llm.words import WORD_PATTERN, sanitize_text, extract_words
from apptally.llm.workspace import materialize_result

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each entry is (numerator, denominator, smoothing, scale), where scale is a negligible difference
# in the ratio's square root. The square root stabilizes the variance across rare and frequent
# events. One accidental repeat can dominate the ratio in a short text, so the smoothing term is
# added to the denominator; its effect diminishes as texts get longer.
_RATIO_FEATURES = (
    ("n_words", "word_chars", 0, 0.02),
    ("n_symbols", "word_chars", 0, 0.02),
    ("n_capitals", "word_chars", 0, 0.04),
    ("n_marks", "word_chars", 0, 0.04),
    ("n_dup_lines", "n_lines", 8, 0.08),
    ("n_repeat_words", "n_words", 100, 0.08),
)


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by duplicate trigrams. `trigrams` must be sorted."""
    duplicates = F.filter(
        trigrams,
        lambda trigram, i: (trigram["words"] == get(trigrams, i - 1)["words"])
        | (trigram["words"] == get(trigrams, i + 1)["words"]),
    )
    word_positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(word_positions)))


def compute_text_statistics(
    documents: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and the following counts over each full text, without a shuffle.

    - `n_words`: words; `word_chars`: code points in those words
    - `n_symbols`: any of `#*$%&|<>`; `n_capitals`: uppercase letters
    - `n_marks`: all punctuation and symbols
    - `n_lines`: lines containing a word; `n_dup_lines`: those that duplicate an earlier line
    - `n_repeat_words`: words covered by a trigram that occurs more than once
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))),
        lambda word, i: struct(
            concat_ws(" ", word, words[i + 1], words[i + 2]).alias("words"),
            i.alias("start"),
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_marks": regexp_count(text, lit(r"[\p{P}\p{S}]")),
    }
    return (
        documents.select(struct(*keep_cols).alias("row"), sanitize_text().alias("text"))
        .withColumn("words", extract_words(text))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("windows", sort_array(trigrams))
        .select(
            "row.*", *(count.cast("long").alias(name) for name, count in counts.items())
        )
    )


def evaluate_quality(
    documents: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.6,
    false_positive_rate: float = 1e-6,
    min_documents: int = 30,
) -> DataFrame:
    """Return `doc_id`, `group_cols`, the `compute_text_statistics` counts and the filter results.

    `base_failed` flags texts with fewer than 50 words or with more than half of their words in
    repeated trigrams. The other rows get `distance`, the squared Mahalanobis distance of their
    statistics from the most concentrated `support_fraction` of their group; the default tolerates
    a third of a group being outliers. They are `kept` unless the tail probability of that distance
    under a normal distribution is below `false_positive_rate`.

    A group with fewer than `min_documents` passing texts falls back to the whole corpus. If the
    corpus also has too few, the distance is null and the rows are kept. Null or empty text has no
    words and fails. A null language or source forms its own group. Every row is evaluated, even
    with a null or duplicate id, but duplicates count only once when estimating the distribution.
    Other columns are ignored.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flagged = compute_text_statistics(documents, ["doc_id", *group_cols]).withColumn(
        "base_failed", base_failed
    )
    statistics = materialize_result(flagged, "text_statistics")
    base_passed = ~col("base_failed")
    features = [
        when(
            base_passed,
            sqrt(try_divide(numerator, col(denominator) + smoothing)) / scale,
        )
        for numerator, denominator, smoothing, scale in _RATIO_FEATURES
    ]
    with_distance = add_robust_distance(
        statistics, struct(*group_cols), features, support_fraction, min_documents
    )
    threshold = chi_square_quantile(1 - false_positive_rate, len(features))
    return with_distance.withColumn(
        "kept", base_passed & (zeroifnull("distance") <= threshold)
    )

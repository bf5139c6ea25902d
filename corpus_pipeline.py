"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the dataset directory. Every
stage except the last preserves its input columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from apptally.llm import queries
from apptally.llm.command_line import run_command
from apptally.llm.near_duplicates import drop_near_duplicates
from apptally.llm.packing import split_into_pieces, pack_pieces
from apptally.llm.pseudonyms import pseudonymize
from apptally.llm.repeated_spans import remove_repeated_spans
from apptally.llm.tokenizing import resolve_vocabulary_path
from apptally.llm.workspace import Workspace, materialize_result

# Shorter repeats are mostly common phrases and quotations, which should stay in the training data.
MIN_PASSAGE_WORDS = 50


def _rewrite_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the text and recompute `n_chars`, preserving all other columns."""
    nested = docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    output_cols = (
        updated_cols.get(name, col("rest")[name]).alias(name) for name in docs.columns
    )
    return transform(nested).select(*output_cols)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's `labels`.

    Null text is treated as empty. If none of the documents is labeled, all are kept.
    """
    return docs.filter(
        queries.train_quality_scorer(docs, sf_dir) >= queries.MIN_QUALITY_SCORE
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their 5-word shingles, keeping the lowest id.

    Rows with the same id are reduced to one. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages found in an earlier document, and drop documents this leaves empty.

    Rows with a null id or no words pass through unchanged.
    """

    def deduplicate_spans(df: DataFrame) -> DataFrame:
        deduplicated = remove_repeated_spans(df, MIN_PASSAGE_WORDS)
        return deduplicated.filter("n_removed = 0 OR n_removed < n_words")

    return _rewrite_texts(docs, deduplicate_spans)


def replace_private_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return _rewrite_texts(
        docs, lambda df: pseudonymize(df, queries.get_pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and position in a training sequence.

    Null or empty text yields a single chunk containing only the end-of-document token.
    """
    vocabulary_path = resolve_vocabulary_path(queries.WORD_TOKENIZER)
    max_tokens = queries.SEQUENCE_TOKENS
    return pack_pieces(
        split_into_pieces(docs, vocabulary_path, max_tokens, end_id=0), max_tokens
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("pii_pseudonyms", replace_private_values),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents`, writing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), final_stage_name)


if __name__ == "__main__":
    run_command([run])

"""Queries that run the operators with production settings on a folder of NAME.parquet tables."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    substring_index,
    when,
)

from apptally.llm.near_duplicates import find_near_duplicate_groups
from apptally.llm.packing import split_into_pieces, pack_pieces
from apptally.llm.pseudonyms import pseudonymize
from apptally.llm.quality_classifier import quality_score, train_classifier
from apptally.llm.quality_rules import evaluate_quality
from apptally.llm.repeated_spans import remove_repeated_spans
from apptally.llm.sentence_pieces import encode_pieces
from apptally.llm.token_counts import count_section_tokens, make_section
from apptally.llm.token_store import read_token_store, write_token_store
from apptally.llm.tokenizing import resolve_vocabulary_path
from apptally.llm.top_products import quantize, find_top_inner_products
from apptally.llm.words import sanitize_text, extract_words
from apptally.scratch import scratch_folder
from apptally.sources.parquet import spread

# Vocabulary file names, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

SEQUENCE_TOKENS = 2048
# Set below 0.5 because dropping a good document costs more than keeping a poor one.
MIN_QUALITY_SCORE = 0.3

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.apptally.pseudonyms.secret"
_TRIAL_KEY = "a public key for trial runs"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse the pseudonyms"
        )
    return (key or _TRIAL_KEY).encode()


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the classifier's holdout set, excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_scorer(documents: DataFrame, folder: str) -> Column:
    """Train a classifier on `documents` outside the holdout set and return its score column."""
    spark = documents.sparkSession
    labels = read(spark, folder, "labels").filter(~is_held_out())
    weights = train_classifier(
        documents, labels.selectExpr("doc_id", "quality AS label")
    )
    return quality_score(spark, weights)


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = spread(read(spark, folder, "documents").select("doc_id", "text"))
    encoded = encode_pieces(
        documents, resolve_vocabulary_path(PIECE_MODEL), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text()).alias("round_trip"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantized inner product."""
    vectors = read(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).toDF("query_id", "vector")
    return find_top_inner_products(vectors, queries, k=5)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigram Jaccard similarity >= 0.8."""
    groups = find_near_duplicate_groups(
        read(spark, folder, "documents"), shingle_words=2, threshold=0.8
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a hash of what remains."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    digest = sha2(concat_ws(" ", extract_words(col("text"))), 256)
    return remove_repeated_spans(documents, min_words=13).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of its pseudonyms."""
    pseudonymized = pseudonymize(
        read(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and filter results for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(read(spark, folder, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store, read it back and return a checksum per document."""
    path = scratch_folder(spark, "token_store").path
    documents = read(spark, folder, "documents")
    write_token_store(
        documents, path, resolve_vocabulary_path(WORD_TOKENIZER), end_id=1
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's lead (first sentence), body and footer (last line).

    Boilerplate tends to be in headings and footers, so this shows what trimming them would save.
    """
    text = sanitize_text()
    lead_stop = length(regexp_extract(text, r"^[^.!?\n]*+[.!?]*+\s*+", 0))
    footer_start = length(text) - length(substring_index(text, "\n", -1))
    body_stop = when(footer_start > 0, footer_start).otherwise(length(text))
    sections = array(
        make_section("lead", lit(0), lead_stop),
        make_section("body", lead_stop, body_stop),
        make_section("footer", body_stop, length(text)),
    )
    documents = read(spark, folder, "documents").withColumn("sections", sections)
    return count_section_tokens(
        documents,
        resolve_vocabulary_path(BYTE_RANKS),
        keep=("doc_id", "lang", "source"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return the position of each piece."""
    documents = read(spark, folder, "documents")
    pieces = split_into_pieces(
        documents, resolve_vocabulary_path(WORD_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scored = spread(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        train_quality_scorer(documents, folder).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


NAMED_QUERIES = (
    sentence_piece_ids,
    embedding_neighbours,
    near_duplicate_components,
    repeated_span_removal,
    pseudonymized_documents,
    quality_rule_verdicts,
    stored_token_ids,
    section_token_counts,
    packed_sequences,
    quality_scores,
)

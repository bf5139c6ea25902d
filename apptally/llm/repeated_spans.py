"""Span-level deduplication against earlier documents, using relative Lempel-Ziv parsing.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes" (2010). Every document
is split into reference blocks, and later documents are parsed greedily into the longest factors
found in those blocks. Factors of at least `min_words` words are the duplicate spans.

Parsing every document against every block would be quadratic, so the blocks are first indexed by
the hashes of all their `min_words`-word windows. A passage is then routed only to the block that
contains its windows; no other block could add a word to the spans. Factors are matched on the
actual words, so a hash collision alone never removes text.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from apptally.llm.arrays import find_run_boundaries, slice_by_text_bytes
from apptally.llm.shared_keys import find_shared_keys, occurrences
from apptally.llm.words import WordBlock, sanitize_text, extract_words
from apptally.llm.workspace import Workspace, materialize_result
from apptally.operators.skew import detect_hot_keys, skew_aware_join
from apptally.sources.parquet import spread

# A reference block covers the windows that start in this many consecutive words of one document.
BLOCK_WORDS = 1024
# Hot blocks are replicated to limit skew, so that each replica serves about this many passages.
PASSAGES_PER_COPY = 128

_TYPICAL_WORD_BYTES = 6
_FACTORS = ("doc_id", "text_hash", "start", "n_words", "source_id", "source_start")


class ReferenceBlock:
    """A word-level suffix array. Each distinct word is encoded as one character."""

    def __init__(self, words: list[bytes]):
        self._letters = {
            word: chr(code) for code, word in enumerate(dict.fromkeys(words), 1)
        }
        text = self._spell(words)
        self._suffixes = sorted(text[start:] for start in range(len(text) + 1))
        self._size = len(text)

    def factors(
        self, words: list[bytes], min_words: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, start in block) for each greedy factor of at least `min_words`.

        A plain greedy parse would miss a match that straddles the end of a factor. The parse
        therefore resumes at the first window that crosses that boundary.
        """
        text, start = self._spell(words), 0
        while start + min_words <= len(text):
            length, source_start = self._longest_match(text[start : start + self._size])
            if length >= min_words:
                yield start, length, source_start
            start += max(length - min_words + 1, 1)

    def _spell(self, words: list[bytes]) -> str:
        return "".join([self._letters.get(word, "\0") for word in words])

    def _longest_match(self, text: str) -> tuple[int, int]:
        """Return the length and start of the longest prefix of `text` found in the block.

        Only the two suffixes adjacent to `text` in sort order need to be checked.
        """
        index = bisect_left(self._suffixes, text)
        neighbours = self._suffixes[max(index - 1, 0) : index + 1]
        return max(
            (_common_prefix_length(text, suffix), self._size - len(suffix))
            for suffix in neighbours
        )


def _common_prefix_length(text: str, other: str) -> int:
    return bisect_left(
        range(len(text)), True, key=lambda n: not other.startswith(text[: n + 1])
    )


def _iter_window_occurrences(
    min_words: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    for chunk in slice_by_text_bytes(batch["text"]):
        hashes, counts = WordBlock(batch["text"][chunk]).window_hashes(min_words)
        yield occurrences(hashes, batch["doc_id"][chunk].to_numpy(), counts)


def _merge_windows_into_passages(min_words: int, windows: np.ndarray) -> pa.RecordBatch:
    """Merge a document's consecutive windows that match the same earlier block into passages."""
    windows = windows.compress(windows["source_id"] < windows["doc_id"])
    block = windows["source_place"] // BLOCK_WORDS
    table = np.stack([windows["doc_id"], windows["source_id"], block, windows["place"]])
    table = table[:, np.lexsort(table[::-1])]
    doc_id, source_id, block, start = table[:, find_run_boundaries(*table)[:-1]]
    bounds = find_run_boundaries(
        doc_id, source_id, block, start - np.arange(len(start))
    )
    columns = {"doc_id": doc_id, "source_id": source_id, "block": block, "start": start}
    first_windows = {name: column[bounds[:-1]] for name, column in columns.items()}
    return pa.record_batch(first_windows | {"n_words": np.diff(bounds) + min_words - 1})


def _plan_excerpts(
    workspace: Workspace, passages: DataFrame, min_words: int
) -> DataFrame:
    """List the passages and reference blocks to extract per document, with their replica ids."""
    blocks = workspace.keep(
        passages.groupBy("source_id", "block").agg(
            ceil(count("*") / PASSAGES_PER_COPY).alias("n_copies")
        )
    )
    with_replica_counts = skew_aware_join(
        passages,
        blocks,
        ["source_id", "block"],
        "inner",
        detect_hot_keys(passages, "source_id"),
    )
    to_parse = with_replica_counts.withColumns(
        {
            "is_passage": lit(True),
            "copies": array(pmod(xxhash64("doc_id", "start"), "n_copies")),
        }
    )
    to_index = blocks.withColumns(
        {
            "doc_id": col("source_id"),
            "start": col("block") * BLOCK_WORDS,
            "n_words": lit(BLOCK_WORDS + min_words - 1),
            "is_passage": lit(False),
            "copies": sequence(lit(0), col("n_copies") - 1),
        }
    )
    excerpt = struct("source_id", "block", "copies", "is_passage", "start", "n_words")
    return (
        to_parse.unionByName(to_index)
        .groupBy("doc_id")
        .agg(collect_list(excerpt).alias("wanted"))
    )


def _extract_excerpts(texts: DataFrame, excerpt_plan: DataFrame) -> DataFrame:
    def add_words(excerpt):
        words = F.slice("all_words", excerpt["start"] + 1, excerpt["n_words"])
        return excerpt.withField("words", concat_ws(" ", words).cast("binary"))

    return (
        texts.join(excerpt_plan, "doc_id")
        .withColumns(
            {"text_hash": xxhash64("text"), "all_words": extract_words(col("text"))}
        )
        .select("doc_id", "text_hash", inline(transform("wanted", add_words)))
        .withColumn("copy", explode("copies"))
        .drop("copies", "n_words")
    )


def _factorize_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each passage against its reference block and yield the factors.

    Rows must be sorted so that each block precedes its passages. A block has several reference
    texts only if its `doc_id` is duplicated.
    """
    current_key, references = None, {}
    for batch in batches:
        factors = []
        for chunk in slice_by_text_bytes(batch["words"]):
            for row in batch[chunk].to_pylist():
                source_id, block, words = row["source_id"], row["block"], row["words"]
                if (source_id, block) != current_key:
                    current_key, references = (source_id, block), {}
                if row["is_passage"]:
                    doc_key, block_start = (
                        row["doc_id"],
                        row["text_hash"],
                    ), block * BLOCK_WORDS
                    factors += [
                        (
                            *doc_key,
                            row["start"] + start,
                            length,
                            source_id,
                            block_start + offset,
                        )
                        for reference in references.values()
                        for start, length, offset in reference.factors(
                            words.split(), min_words
                        )
                    ]
                elif words not in references:
                    references[words] = ReferenceBlock(words.split())
        if factors:
            yield pa.record_batch(dict(zip(_FACTORS, zip(*factors))))


def find_repeated_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """Find spans of at least `min_words` words that also occur under a smaller `doc_id`.

    Returns `doc_id`, `text_hash` (which distinguishes rows with duplicate ids), the span's `start`
    and `n_words`, and the `source_id` and `source_start` of an earlier occurrence. Word offsets are
    zero-based. Spans may overlap. Together they cover every `min_words`-word window that occurs in
    an earlier document, unless that window's 64-bit hash collides with that of a different one.
    """
    if min_words < 1:
        raise ValueError("a span must have at least one word")
    valid_docs = documents.filter(col("doc_id").isNotNull())
    texts = valid_docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    total_bytes = valid_docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    passages = find_shared_keys(
        spread(texts),
        partial(_iter_window_occurrences, min_words),
        total_bytes // _TYPICAL_WORD_BYTES,
        partial(_merge_windows_into_passages, min_words),
        "doc_id long, source_id long, block long, start long, n_words long",
    )
    with Workspace(documents.sparkSession, "passages") as workspace:
        excerpt_plan = _plan_excerpts(workspace, workspace.keep(passages), min_words)
        factors = (
            _extract_excerpts(texts, excerpt_plan)
            .repartition("source_id", "block", "copy")
            .sortWithinPartitions("source_id", "block", "is_passage")
            .mapInArrow(
                partial(_factorize_passages, min_words),
                ", ".join(f"{name} long" for name in _FACTORS),
            )
        )
        return materialize_result(factors, "repeated_spans")


def _remove_spans_from_text(
    words: WordBlock, row: int, spans: list[dict]
) -> tuple[bytes, int]:
    """Return the text at `row` with `spans` removed, and the number of words removed."""
    first_word = words.offsets[row]
    n_words = words.counts[row]
    is_removed = np.zeros(n_words + 2, bool)
    for span in spans:
        is_removed[span["start"] + 1 :][: span["n_words"]] = True
    cursor, text_end = words.text_starts[row : row + 2]
    parts = []
    for start, stop in np.flatnonzero(np.diff(is_removed)).reshape(-1, 2) + first_word:
        if start > first_word:
            parts.append(words.data[cursor : words.stops[start - 1]])
        cursor = words.starts[stop] if stop < first_word + n_words else text_end
        if start > first_word and cursor < text_end:
            space_before = words.data[words.stops[start - 1] : words.starts[start]]
            space_after = words.data[words.stops[stop - 1] : cursor]
            parts.append(
                max(space_before, space_after, key=lambda space: space.count(b"\n"))
            )
    return b"".join([*parts, words.data[cursor:text_end]]), int(is_removed.sum())


def _remove_spans_from_block(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordBlock(texts)
    has_spans = spans.is_valid()
    n_removed = np.zeros(len(texts), np.int64)
    replacements = []
    for row, row_spans in zip(np.flatnonzero(has_spans), spans.drop_null().to_pylist()):
        text, n_removed[row] = _remove_spans_from_text(words, row, row_spans)
        replacements.append(text)
    deduplicated = pc.replace_with_mask(
        texts, has_spans, pa.array(replacements, texts.type)
    )
    return pa.StructArray.from_arrays(
        [deduplicated, words.counts, n_removed], ["text", "n_words", "n_removed"]
    )


def remove_repeated_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """Remove from `text` every run of `min_words` words that also occurs under a smaller `doc_id`.

    Adds `n_words`, counted before removal, and `n_removed`. Runs are matched against the original
    input, so the first occurrence is kept, as are repeats within one document. Whitespace in the
    remaining text is preserved; around a removed span, the side with more line breaks is kept.

    A null text has no words and stays null. A row with a null id is neither modified nor used as a
    source. Rows with duplicate ids are not deduplicated against each other, and each is matched on
    its own text. Other columns are preserved, and existing output columns are overwritten.
    """

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in slice_by_text_bytes(texts):
                yield _remove_spans_from_block(texts[chunk], spans[chunk])

    spans = (
        find_repeated_spans(documents, min_words)
        .groupBy("doc_id", "text_hash")
        .agg(collect_set(struct("start", "n_words")).alias("spans"))
    )
    text = sanitize_text("row.text")
    join_condition = (col("row.doc_id") == col("doc_id")) & (
        xxhash64(text) == col("text_hash")
    )
    joined = documents.select(struct("*").alias("row")).join(
        spans, join_condition, "left"
    )
    new_columns = {
        "text": when(col("row.text").isNotNull(), col("cut.text")).alias("text"),
        "n_words": col("cut.n_words"),
        "n_removed": col("cut.n_removed"),
    }
    input_columns = {
        name.lower(): col("row")[name].alias(name) for name in documents.columns
    }
    # Stop Catalyst from inlining the UDF into a later filter on the counts and running it twice.
    remove_spans_udf = remove_spans.asNondeterministic()
    return joined.withColumn("cut", remove_spans_udf(text, "spans")).select(
        *(input_columns | new_columns).values()
    )

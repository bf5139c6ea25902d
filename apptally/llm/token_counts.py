"""Token counts per field or section of a document, from a single tokenization of the full text.

Tokenizing sections separately would give different tokens than a model sees, because tokens can
cross section boundaries. Instead, each token's character span is matched to the sections it
overlaps, and a token that overlaps several is assigned to one by an allocation rule. A document's
section counts therefore sum to exactly its total token count. Spans are matched inside the UDF
that computes them, so tokens are never shuffled.
"""

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    inline_outer,
    lit,
    struct,
)

from apptally.llm.arrays import (
    flatten_binary_array,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
    build_list_array,
    slice_by_text_bytes,
)
from apptally.llm.words import sanitize_text
from apptally.llm.workers import WorkerLocal
from apptally.sources.parquet import spread

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Rules for assigning a token that overlaps several sections. Ties go to the first section.
ALLOCATION_RULES = ("largest_overlap", "first_character", "last_character")

_SECTION_COUNTS_SCHEMA = (
    "array<struct<section_index: int, section: string, section_chars: long, n_tokens: long,"
    " n_crossing: long, document_tokens: long>>"
)


class _SpanEncoder:
    """Tokenizes text and computes the character span of each token."""

    def __init__(self, rank_bytes: bytes, pattern: str):
        lines = (line.split() for line in rank_bytes.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._encoding = self._splitting_by(pattern)
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._sizes[list(self._ranks.values())] = list(map(len, self._ranks))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character index in the concatenated `texts`.

        A token that contains only some bytes of a multi-byte character covers that character.
        """
        ids = np.concatenate([self._encode(text) for text in texts.to_pylist()])
        byte_offsets = counts_to_offsets(self._sizes[ids])
        data = np.frombuffer(flatten_binary_array(texts)[0], np.uint8)
        byte_to_char = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32) - 1
        return byte_to_char[byte_offsets[:-1]], byte_to_char[byte_offsets[1:] - 1]

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces.
            encode_part = self._splitting_by(r"(?s).+").encode_ordinary
            parts = regex.findall(self._pattern, text)
            return np.array(
                [token for part in parts for token in encode_part(part)], np.uint32
            )


class _SectionIntervals:
    """Splits a block of texts into disjoint character intervals, each mapped to one output row."""

    def __init__(self):
        self.rows: list[tuple[int | None, str | None]] = []
        self.row_offsets = [0]
        self.sizes: list[int] = []
        self.owners: list[int] = []

    def add_text(self, length: int, sections: list[dict | None]) -> None:
        first_row = len(self.rows)
        gap_row = len(self.rows) + len(sections)
        section_bounds = []
        for index, section in enumerate(sections):
            self.rows.append((index, section and section["name"]))
            if section and None not in (section["start"], section["stop"]):
                section_bounds.append(
                    (section["start"], first_row + index, section["stop"])
                )
        intervals, cursor = [], 0
        for start, row, stop in sorted(section_bounds):
            start = max(start, cursor)
            stop = min(stop, length)
            if start < stop:
                intervals += [(start - cursor, gap_row), (stop - start, row)]
                cursor = stop
        intervals = [
            interval
            for interval in [*intervals, (length - cursor, gap_row)]
            if interval[0]
        ]
        self.sizes += [size for size, _ in intervals]
        self.owners += [row for _, row in intervals]
        if not sections or any(row == gap_row for _, row in intervals):
            self.rows.append((None, None))
        self.row_offsets.append(len(self.rows))

    def per_row(self, interval_values: Sequence[int]) -> np.ndarray:
        row_indices = np.array(self.owners, np.int64)
        return np.bincount(row_indices, interval_values, len(self.rows)).astype(
            np.int64
        )


def _allocate_tokens(
    first_chars: np.ndarray, last_chars: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count each interval's fully contained tokens and the crossing tokens assigned to it."""
    # Tokens and boundaries are both sorted, so binary search finds the tokens at each boundary.
    n_ended = np.searchsorted(last_chars, boundaries)
    n_started = np.searchsorted(first_chars, boundaries)
    n_contained = np.maximum(n_ended[1:] - n_started[:-1], 0)
    crossing = np.unique(concat_ranges(n_ended, n_started - n_ended))
    first_interval = np.searchsorted(boundaries, first_chars[crossing], "right") - 1
    counts = np.searchsorted(boundaries, last_chars[crossing], "right") - first_interval
    tokens = np.repeat(crossing, counts)
    intervals = concat_ranges(first_interval, counts)
    starts = np.maximum(first_chars[tokens], boundaries[intervals])
    stops = np.minimum(last_chars[tokens] + 1, boundaries[intervals + 1])
    sort_key = dict(zip(ALLOCATION_RULES, (starts - stops, intervals, -intervals)))[
        rule
    ]
    assigned = intervals[np.lexsort((sort_key, tokens))][
        find_run_boundaries(tokens)[:-1]
    ]
    return n_contained, np.bincount(assigned, minlength=len(n_contained))


def _count_block_tokens(
    encoder: _SpanEncoder, texts: pa.Array, sections: pa.Array, rule: str
) -> pa.Array:
    intervals = _SectionIntervals()
    for text, text_sections in zip(texts.to_pylist(), sections.to_pylist()):
        intervals.add_text(len(text), text_sections or [])
    n_contained, n_crossing = _allocate_tokens(
        *encoder.spans(texts), counts_to_offsets(intervals.sizes), rule
    )
    n_tokens = intervals.per_row(n_contained + n_crossing)
    offsets = np.array(intervals.row_offsets)
    indices, names = zip(*intervals.rows)
    batch = pa.record_batch(
        {
            "section_index": pa.array(indices, pa.int32()),
            "section": pa.array(names, pa.string()),
            "section_chars": intervals.per_row(intervals.sizes),
            "n_tokens": n_tokens,
            "n_crossing": intervals.per_row(n_crossing),
            "document_tokens": np.repeat(
                np.add.reduceat(n_tokens, offsets[:-1]), np.diff(offsets)
            ),
        }
    )
    return build_list_array(batch.to_struct_array(), offsets)


def make_section(name: str, start: Column, stop: Column) -> Column:
    """Build a struct for the named, zero-based character span [`start`, `stop`)."""
    return struct(lit(name).alias("name"), start.alias("start"), stop.alias("stop"))


def concat_fields_with_sections(
    df: DataFrame, fields: Mapping[str, Column], separator: str
) -> DataFrame:
    """Concatenate `fields` with `separator` into `text`, and record their spans in `sections`.

    Null fields are treated as empty strings. Separators are not part of any section.
    """
    values = [coalesce(value, lit("")) for value in fields.values()]
    spans, start = [], lit(0)
    for name, value in zip(fields, values):
        spans.append(make_section(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*spans)}
    )


def count_section_tokens(
    documents: DataFrame,
    ranks_path: str,
    rule: str = "largest_overlap",
    keep: Sequence[str] = ("doc_id",),
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens per document and entry of `sections`, an array of `make_section` structs.

    `ranks_path` is a tiktoken rank file. The output has the columns in `keep`, followed by
    `section_index`, `section`, `section_chars`, `n_tokens`, `n_crossing` (the section's tokens that
    cross its boundaries) and `document_tokens`. A document with no sections, or with characters
    outside all sections, gets an extra row with a null index and section.

    Sections are clipped to the text, and overlapping characters belong to the section that starts
    first. A section with a null bound is empty. Null text is treated as empty and has 0 tokens.
    Rows are processed independently, so there are no constraints on ids, duplicates or text
    length. Other columns are ignored.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    rank_bytes = Path(ranks_path).read_bytes()
    encoder = WorkerLocal(documents.sparkSession, _SpanEncoder, rank_bytes, pattern)

    @arrow_udf(_SECTION_COUNTS_SCHEMA)
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, sections in batches:
            for block in slice_by_text_bytes(texts):
                yield _count_block_tokens(
                    encoder.get(), texts[block], sections[block], rule
                )

    input_df = spread(documents.select(*dict.fromkeys([*keep, "text", "sections"])))
    return input_df.select(
        *keep, inline_outer(count_tokens(sanitize_text(), "sections"))
    )

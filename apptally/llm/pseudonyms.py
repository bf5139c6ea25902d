"""Format-preserving pseudonymization of PII.

A pseudonym depends only on the value and a secret key, so equal values map to the same pseudonym
across documents and runs without a lookup table or a shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from apptally.llm.arrays import slice_by_text_bytes
from apptally.llm.feistel import SubstitutionCipher
from apptally.llm.private_formats import PII_PREFILTER_PATTERN, PII_FORMATS
from apptally.llm.workers import configure_small_batches

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})
)
_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: int, stop: int>>"


def _find_replacements(
    line: str, cipher: SubstitutionCipher
) -> list[tuple[int, int, str, str]]:
    """Return (start, stop, kind, pseudonym) for each PII value in `line`, sorted by position."""
    replacements = []
    for kind, pattern, replace in PII_FORMATS:
        masked_parts, cursor = [], 0
        for match in pattern.finditer(line):
            pseudonym = replace(match, cipher)
            if pseudonym not in (None, match["value"]):
                replacements.append((*match.span("value"), kind, pseudonym))
                # Mask the match with newlines so that later formats cannot match it again.
                masked_parts += [line[cursor : match.start()], "\n" * len(match[0])]
                cursor = match.end()
        line = "".join([*masked_parts, line[cursor:]])
    return sorted(replacements)


def pseudonymize_text(
    text: str, cipher: SubstitutionCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the (kind, start, stop) span of each pseudonym in it."""
    may_contain_pii = re.compile(PII_PREFILTER_PATTERN).search
    parts, spans = [], []
    line_start = cursor = shift = 0
    for line in text.split("\n"):
        for start, stop, kind, pseudonym in (
            _find_replacements(line, cipher) if may_contain_pii(line) else ()
        ):
            start = line_start + start
            stop = line_start + stop
            parts += [text[cursor:start], pseudonym]
            spans.append((kind, start + shift, start + shift + len(pseudonym)))
            cursor = stop
            shift = shift + len(pseudonym) - (stop - start)
        line_start += len(line) + 1
    return "".join([*parts, text[cursor:]]), spans


def _pseudonymize_block(texts: pa.Array, cipher: SubstitutionCipher) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(
        False
    )
    results = [
        pseudonymize_text(text, cipher)
        for text in texts.filter(candidate_mask).to_pylist()
    ]
    new_texts = pa.array([text for text, _ in results], texts.type)
    candidate_spans = (spans for _, spans in results)
    spans = [
        next(candidate_spans) if is_candidate else []
        for is_candidate in candidate_mask.to_pylist()
    ]
    columns = pc.replace_with_mask(texts, candidate_mask, new_texts), pa.array(
        spans, _SPANS_TYPE
    )
    return pa.StructArray.from_arrays(columns, ["text", "spans"])


def pseudonymize(documents: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Pseudonymize the PII in `text` and record the replaced spans in a `pseudonyms` column.

    Email addresses, phone, card, bank account and Social Security numbers, IP addresses, dates
    from 1900 to 2099, access keys and password assignments are replaced with other valid values of
    the same kind. `pseudonyms` holds the `kind`, `start` and `stop` of each replacement, as
    zero-based code point offsets into the new text. With `reverse`, the same key restores the
    original values. Restored dates may use zero-padded numbers or a full month name, and
    slash-separated dates are parsed month-first.

    Null or empty text is returned unchanged with an empty list. Rows are processed independently,
    so ids, duplicates and text length do not matter. Other columns are preserved, except that an
    existing `pseudonyms` column is overwritten.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    configure_small_batches(documents.sparkSession)
    cipher = SubstitutionCipher(key, reverse)

    @arrow_udf(_RESULT_SCHEMA)
    def pseudonymize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in slice_by_text_bytes(texts):
                yield _pseudonymize_block(texts[block], cipher)

    result = pseudonymize_udf(make_valid_utf8("text"))
    return documents.withColumns(
        {"text": result["text"], "pseudonyms": result["spans"]}
    )

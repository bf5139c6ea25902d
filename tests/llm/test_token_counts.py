import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from apptally.llm import queries
from apptally.llm.token_counts import (
    ALLOCATION_RULES,
    count_section_tokens,
    concat_fields_with_sections,
)
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, read_rows, tuples

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: int, stop: int>>"


@pytest.fixture(scope="module")
def ranks_path(vocabulary):
    return vocabulary(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def token_spans(vocabulary):
    """Return a function giving reference character offsets from Hugging Face `tokenizers`.

    The reference tokenizer uses the same vocabulary as the code under test.
    """
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_token_counts(text, sections, spans, rule):
    """Yield per-section counts, assigning each character to a section and each token by `rule`."""
    valid_sections = sorted(
        (s[1], index, s[2]) for index, s in enumerate(sections) if s and None not in s
    )
    char_sections = [
        next(
            (
                index
                for start, index, stop in valid_sections
                if start <= position < stop
            ),
            None,
        )
        for position in range(len(text or ""))
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, stop in spans:
        runs = [
            (section_index, len(list(run)))
            for section_index, run in groupby(char_sections[start:stop])
        ]
        section_index, _ = dict(
            zip(
                ALLOCATION_RULES, (max(runs, key=lambda run: run[1]), runs[0], runs[-1])
            )
        )[rule]
        token_counts[section_index] += 1
        crossing_counts[section_index] += len(runs) > 1
    indexed_names = [
        (index, section and section[0]) for index, section in enumerate(sections)
    ]
    for index, name in indexed_names + [(None, None)] * (
        None in char_sections or not sections
    ):
        yield index, name, char_sections.count(index), token_counts[
            index
        ], crossing_counts[index], len(spans)


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_section_counts_match_brute_force(spark, ranks_path, token_spans, rule):
    rng = random.Random(1)

    def make_random_sections():
        starts = rng.choices(range(-2, 40), k=rng.randint(0, 8))
        spans = [
            ("s", start, start + rng.choice([-1, 0, 1, 2, 9, 10**6]))
            for start in starts
        ]
        return spans + rng.choice([[], [], [None, ("open", 3, None)]])

    texts = edge_case_rows(2000) * 2 + [
        (n, random_text(rng, n % 9)) for n in range(100)
    ]
    rows = [(*row, make_random_sections()) for row in texts] + [
        (1, "no sections", None)
    ]
    df = spark.createDataFrame(rows, SECTIONED_DOCS_SCHEMA).withColumn(
        "n_tokens", lit("clash")
    )
    expected = [
        (doc_id, *counts)
        for doc_id, text, sections in rows
        for counts in brute_force_token_counts(
            text, sections or [], token_spans(text), rule
        )
    ]
    assert_same_rows(count_section_tokens(df, ranks_path, rule), expected)


def test_fields_are_concatenated_and_encoded_as_one_text(spark, ranks_path):
    fields = {"lang": col("lang"), "source": col("source"), "body": col("text")}
    rows = [(1, "world", "Hello", "big"), (2, " " * 1_100_000 + "x", None, None)]
    concat_df = concat_fields_with_sections(documents(spark, rows), fields, " ")
    counts_df = count_section_tokens(concat_df, ranks_path)[
        "doc_id", "section", "n_tokens", "n_crossing"
    ]
    expected = [
        (1, "lang", 1, 0),
        (1, "source", 1, 1),
        (1, "body", 1, 1),
        (1, None, 0, 0),
    ]
    expected += [
        (2, "lang", 0, 0),
        (2, "source", 0, 0),
        (2, "body", 1_100_000, 0),
        (2, None, 2, 0),
    ]
    assert_same_rows(counts_df, expected)


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert count_section_tokens(
        spark.createDataFrame([], SECTIONED_DOCS_SCHEMA), ranks_path
    ).isEmpty()


def test_section_counts_sum_to_document_totals(spark, data_root, token_spans):
    data_dir = str(data_root / "sf0.001")
    per_document = queries.section_token_counts(spark, data_dir).groupBy(
        "doc_id", "document_tokens"
    )
    totals = tuples(per_document.sum("n_tokens", "section_chars"))
    texts = {row.doc_id: row.text for row in read_rows(data_dir, "documents")}
    assert_same_rows(
        totals, [(n, *[len(token_spans(t))] * 2, len(t)) for n, t in texts.items()]
    )

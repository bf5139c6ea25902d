import random

import pytest

from apptally.llm import repeated_spans
from apptally.llm.repeated_spans import (
    ReferenceBlock,
    find_repeated_spans,
    remove_repeated_spans,
)
from apptally.llm.shared_keys import occurrences
from tests.llm.support import (
    documents,
    expected_kept_words,
    edge_case_rows,
    random_text,
    split_into_words,
)
from tests.support import assert_same_rows, tuples


def assert_matches_brute_force(spark, rows, width):
    result = tuples(remove_repeated_spans(documents(spark, rows), width))
    actual = [
        (r.doc_id, tuple(split_into_words(r.text)), r.n_words, r.n_removed, r.spans)
        for r in result
    ]
    expected = [
        (
            doc_id,
            tuple(kept_words),
            len(split_into_words(text)),
            len(split_into_words(text)) - len(kept_words),
            "spans",
        )
        for (doc_id, text), kept_words in zip(rows, expected_kept_words(rows, width))
    ]
    assert_same_rows(actual, expected)


def test_finds_match_across_factor_boundary():
    reference = ReferenceBlock(b"a b c d e x d e f".split())
    assert list(reference.factors(b"q a b c d e f q".split(), 3)) == [
        (1, 5, 0),
        (4, 3, 6),
    ]


def test_dense_repeats_and_frequent_passage_across_many_blocks(spark, tiny_limits):
    rng = random.Random(1)
    passage = random_text(rng, 40)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(100)]
    texts += [
        f"{random_text(rng, n % 9)} {passage} {random_text(rng, 60)}" for n in range(60)
    ]
    texts += ["z " * 200, "z " * 500, "y " * 200]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, [(n * 9 // 10, text) for n, text in enumerate(texts)], 7
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = edge_case_rows()
    rows += [(5000 + n, f"{text} {text}") for n, (_, text) in enumerate(rows)]
    assert_matches_brute_force(spark, rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text_are_unchanged(spark, rows):
    assert_same_rows(
        remove_repeated_spans(documents(spark, rows), 3)["doc_id", "text"], rows
    )


def test_preserves_whitespace_in_remaining_text(spark):
    cases = {
        "a b c": "a b c",
        " x\ty a b\nc\n\nz  A b c ": " x\ty\n\nz  A b c ",
        "a  b c  x": "x",
        "x\na b c\n": "x",
        " a b c ": "",
    }
    result_df = remove_repeated_spans(documents(spark, list(enumerate(cases))), 3)
    assert_same_rows(result_df["doc_id", "text"], list(enumerate(cases.values())))


def test_filter_on_counts_does_not_reevaluate_udf(spark):
    filtered_df = remove_repeated_spans(documents(spark, [(1, "a")]), 3).filter(
        "n_removed = 0"
    )
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_spans_report_source_and_ignore_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        repeated_spans, "occurrences", lambda keys, *args: occurrences(keys * 0, *args)
    )
    rows = [(1, "p a b c d"), (2, "q r a b c d s"), (3, "t u v w")]
    spans_df = find_repeated_spans(documents(spark, rows).coalesce(1), 3).drop(
        "text_hash"
    )
    assert_same_rows(spans_df, [(2, 2, 4, 1, 1)])

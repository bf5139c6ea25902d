"""Synthetic documents and brute-force reference implementations of the operators."""

import itertools
import random
import re
import string

from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType

from apptally.schema import columns
from tests.support import make_df

DOCUMENTS = columns(
    doc_id=LongType(), text=StringType(), lang=StringType(), source=StringType()
)

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMN_NAMES = """row rest place start length ids piece part score kept group point label count key
spans words cut text_hash n_words digest root repeat sequence_id offset pseudonyms""".split()

# Covers all kinds of whitespace, special tokens, rare characters and long character runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  words\n",
    "no break　spaces\x1cand\x85more\x00nul",
    "İstanbul ΟΔΟΣ straße é ́ it's 'll",
    "日本語のテキスト😀\U00012000▁mark \U0010ffff",
    "a<|endoftext|>b <s> <unk> <0x41>",
    "=" * 700 + " " * 300 + "a" * 900,
]


def make_vocabulary(rng, size):
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(size)]


WORDS = make_vocabulary(random.Random(0), 5000)


def random_text(rng, num_words):
    """Return `num_words` random words, twelve per line. Calls are unlikely to share a passage."""
    words = rng.choices(WORDS, k=num_words)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def edge_case_rows(long_text_words=20_000):
    """Return rows with edge-case and long texts, extreme and null IDs, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (2000, random_text(rng, long_text_words)),
        (-(2**63), random_text(rng, 55)),
        (2**63 - 1, random_text(rng, 55)),
        (None, duplicate_text),
        (None, None),
        (2001, duplicate_text),
        (2001, duplicate_text),
        (2001, random_text(rng, 20)),
    ]


def documents(spark, rows, add_clashing=True):
    """Build a documents DataFrame from `rows`, filling missing columns with nulls.

    By default, also add columns whose names clash with the operators' internal columns.
    """
    df = make_df(spark, rows, DOCUMENTS).coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in [*CLASHING_COLUMN_NAMES, "a.b"] if add_clashing}
    )


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text, width):
    words = split_into_words((text or "").encode().lower().decode())
    return set(word_ngrams(words, min(width, len(words)))) if words else set()


def brute_force_components(texts_by_id, width):
    """Map each ID to the minimum ID in its connected component.

    Two documents are connected if their shingle sets have a Jaccard similarity of at least 0.8.
    """
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in texts_by_id.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts_by_id}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def expected_kept_words(rows, width):
    """Yield each row's words that are outside every n-gram shared with a lower-ID document."""
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(split_into_words(text), width):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, covered = split_into_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, width)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                covered.update(range(start, start + width))
        yield [word for position, word in enumerate(words) if position not in covered]

from pyspark.sql.types import StringType

from apptally.analytics import input_audit
from apptally.schema import CATALOG_DOCS, PAGES, WATCHLIST, columns
from tests.support import (
    Page,
    assert_same_rows,
    timestamp_at,
    catalog_body,
    make_df,
    tuples,
)


def test_audit_classifies_each_watchlist_entry(spark, any_size):
    watchlist_df = make_df(spark, enumerate([1, 1, None, None, 2, 3, 4]), WATCHLIST)
    catalog_df = make_df(
        spark,
        [(1, timestamp_at(1), 200, catalog_body((1, "a"), (3, "c")))],
        CATALOG_DOCS,
    )
    fetches = [(1, 200), (1, 503), (2, 503), (None, 200)]
    pages = [
        Page(n, app_id, timestamp_at(1), status, "text")
        for n, (app_id, status) in enumerate(fetches)
    ]
    expected = [
        (0, 1, True, 2, 1, "ok"),
        (1, 1, True, 2, 1, "repeated"),
        (2, None, False, 0, 0, "missing_id"),
        (3, None, False, 0, 0, "missing_id"),
        (4, 2, False, 1, 0, "always_failed"),
        (5, 3, True, 0, 0, "never_fetched"),
        (6, 4, False, 0, 0, "unknown_app"),
    ]
    audit_df = input_audit.audit_watchlist(
        watchlist_df, catalog_df, make_df(spark, pages, PAGES)
    )
    assert_same_rows(audit_df, expected)


def test_audit_classifies_count_strings_by_parse_outcome(spark):
    cases = {
        "sound": [
            "7",
            "12,345 followers",
            "~2.64M owners",
            "1.5 k",
            "3 million",
            "9, or so",
        ],
        "no_number": [None, "", "N/A."],
        "unreadable": ["approx. 500", "1.2.3", "１２", "99999999999B"],
        "word_as_suffix": ["5 members", "1,200 buyers"],
        "foreign_separators": ["1.234", "1 234", "1'234", "1,5K", "1.234,5"],
        "range": ["20,000 .. 50,000", "1K-2K"],
        "sign": ["-5"],
    }
    rows = [(text,) for texts in cases.values() for text in texts]
    audit_df = input_audit.audit_count_parsing(
        make_df(spark, rows, columns(shown=StringType())), ["shown"]
    )
    actual = {row.reading: row for row in tuples(audit_df)}
    assert {name: actual[name].texts for name in actual} == {
        name: len(cases[name]) for name in cases
    }
    assert actual["sign"] == ("shown", "sign", 1, "-5", 5)

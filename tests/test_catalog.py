import json
import os

import pytest
from pyspark.sql.functions import col, concat, lit, now, repeat

from apptally.analytics import listings
from apptally.operators import catalog
from apptally.plans.collect import build_worklists
from apptally.schema import CATALOG_DOCS, METRICS
from apptally.sources.raw_files import read_catalog_files
from tests.support import (
    assert_same_rows,
    timestamp_at,
    catalog_body,
    day,
    make_df,
    make_metric,
    tuples,
)

ENTRY_CASES = [
    ({"appid": 30, "name": "C", "extra": {"appid": 1}}, 30, "C", True),
    ({"name": ' "A"\n', "appid": 10}, 10, ' "A"\n', True),
    ({"appid": 11, "name": ""}, 11, "", False),
    ({"appid": 12, "name": " \t\u3000"}, 12, " \t\u3000", False),
    ({"appid": 13}, 13, None, False),
    ({"appid": 13, "name": 404}, 13, None, False),
    ({"appid": "14", "name": "S"}, None, "S", False),
    ({"appid": 15.0, "name": "F"}, None, "F", False),
    ({"appid": True, "name": "B"}, None, "B", False),
    ({"appid": 2**63, "name": None}, None, None, False),
    ({"AppID": 16, "Name": "X"}, None, None, False),
    (None, None, None, False),
    ([17], None, None, False),
    ('{"appid": 18, "name": "quoted"}', None, None, False),
    ({"appid": 10, "name": "A again"}, 10, "A again", True),
    ({"appid": 0, "name": "Z"}, 0, "Z", True),
]
BODY = json.dumps({"applist": {"apps": [entry for entry, *_ in ENTRY_CASES]}})


@pytest.fixture
def docs(spark):
    # Synthetic documents: all but the first are deliberately unusable.
    responses = [
        (399, BODY),
        (400, BODY),
        (None, BODY),
        (200, BODY[:-1]),
        (200, BODY + BODY),
        (200, None),
        (200, "null"),
        (200, '{"applist": {"apps": "[]"}}'),
        (200, catalog_body()),
    ]
    return make_df(
        spark,
        [(n, timestamp_at(1), *response) for n, response in enumerate(responses)],
        CATALOG_DOCS,
    )


def test_entries_are_exploded_and_validated_independently(docs):
    expected = [
        (0, timestamp_at(1), pos, *values)
        for pos, (_, *values) in enumerate(ENTRY_CASES)
    ]
    assert_same_rows(catalog.explode_catalog_entries(docs), expected)


def test_summarizes_document_outcomes(docs):
    failures = (
        ["http_error"] * 2 + ["bad_json"] * 3 + ["no_list"] * 2 + ["no_valid_ids"]
    )
    expected = [(n, outcome, 0, 0, 0) for n, outcome in enumerate(failures, start=1)]
    assert_same_rows(
        catalog.summarize_documents(docs),
        [(0, "ok", len(ENTRY_CASES), 4, 3), *expected],
    )


@pytest.mark.parametrize(("max_apps", "kept"), [(None, 4), (0, 4), (3, 3), (2**40, 4)])
def test_worklists_are_capped_and_bad_documents_reported(
    spark, docs, tmp_path, max_apps, kept
):
    worklists_df = build_worklists(
        docs, str(tmp_path / "bad"), max_apps, "x://{app_id}?q=%s"
    )
    entries = [(0, 30), (1, 10), (14, 10), (15, 0)][:kept]
    expected = [
        (0, pos, n, app_id, f"x://{app_id}?q=%s")
        for n, (pos, app_id) in enumerate(entries, start=1)
    ]
    assert_same_rows(worklists_df, expected)
    rejected_docs = tuples(spark.read.parquet(str(tmp_path / "bad")))
    assert sorted(row.doc_id for row in rejected_docs) == list(range(1, 8))


def test_entry_limit_applies_across_documents(spark):
    bodies = [
        (2, catalog_body((1, "a"), (2, "b"))),
        (1, catalog_body((9, "c"), (8, " "), (7, "d"))),
    ]
    docs = make_df(
        spark,
        [(doc_id, timestamp_at(1), 200, body) for doc_id, body in bodies],
        CATALOG_DOCS,
    )
    limited_df = catalog.limit_catalog_entries(catalog.get_valid_entries(docs), 3)
    assert [row.app_id for row in tuples(limited_df)] == [9, 7, 1]


def test_oversized_number_invalidates_only_its_own_entry(spark):
    # These synthetic bodies all fail the primary parser, and most fail the fallback parser too.
    oversized = f'{{"appid": {"7" * 1200}, "name": "H"}}'
    body = BODY.replace("]}}", f", {oversized}]}}}}")
    malformed = [
        body[:-1],
        body + "]",
        body + " 1",
        body.replace('"H"', "'H'"),
        f"[{oversized}, NaN]",
    ]
    malformed += [
        body.replace('"H"', '"\\x"'),
        body.replace('"H"', '"\t"'),
        f"[{oversized}, 01]",
    ]
    missing_list = [
        oversized,
        f"[{body}]",
        f'{{"applist": {{"apps": {oversized}}}}}',
        f'{{"applist": [{oversized}]}}',
    ]
    rows = [
        (n, timestamp_at(1), 200, text)
        for n, text in enumerate([body, *malformed, *missing_list])
    ]
    docs = make_df(spark, rows, CATALOG_DOCS)
    entries = [*ENTRY_CASES, (oversized, None, "H", False)]
    expected = [
        (0, timestamp_at(1), pos, *values) for pos, (_, *values) in enumerate(entries)
    ]
    assert_same_rows(catalog.explode_catalog_entries(docs), expected)
    outcomes = [
        row.outcome for row in sorted(tuples(catalog.summarize_documents(docs)))
    ]
    assert outcomes == ["ok"] + ["bad_json"] * len(malformed) + ["no_list"] * len(
        missing_list
    )


def test_parses_all_entries_of_document_over_128_mib(spark):
    count = 140_000
    entry = json.dumps({"appid": 5, "name": "n" * 1000})
    entries = repeat(lit(entry + ","), col("id").cast("int"))
    body = concat(lit('{"applist": {"apps": ['), entries, lit("null]}}"))
    docs = spark.range(count, count + 1).select("id", now(), lit(200), body)
    outcomes = catalog.summarize_documents(docs.toDF(*CATALOG_DOCS.fieldNames()))
    assert_same_rows(outcomes, [(count, "ok", count + 1, count, 1)])


def test_entry_limit_orders_raw_files_by_mtime_and_path(spark, tmp_path):
    for app_id, (name, mtime) in enumerate(
        [("z", 1000), ("a", 2000), ("b", 2000), ("c", 3000)]
    ):
        (tmp_path / f"{name}.json").write_text(catalog_body((app_id, name)))
        os.utime(tmp_path / f"{name}.json", (mtime, mtime))
    limited_df = catalog.limit_catalog_entries(
        catalog.get_valid_entries(read_catalog_files(spark, str(tmp_path))), 3
    )
    assert [row.app_id for row in tuples(limited_df)] == [0, 1, 2]


def test_current_worklist_uses_latest_date_with_valid_entry(spark):
    downloads = [
        (timestamp_at(2, hour=23), catalog_body((5, "e"), (3, "c"))),
        (timestamp_at(2, hour=0), catalog_body((3, "c"), (9, " "), (4, "d"))),
        (timestamp_at(1, hour=23), catalog_body((1, "a"))),
        (timestamp_at(3), catalog_body((6, ""))),
        (None, catalog_body((7, "g"))),
    ]
    rows = [
        (n, fetched_at, 200, body) for n, (fetched_at, body) in enumerate(downloads)
    ]
    docs = make_df(spark, rows, CATALOG_DOCS)
    expected = [
        (app_id, day(2), rank) for rank, app_id in enumerate([3, 4, 5, 3], start=1)
    ]
    assert_same_rows(catalog.build_current_worklist(docs), expected)
    assert_same_rows(
        catalog.build_current_worklist(docs.filter("doc_id < 3"), 2), expected[:2]
    )


def test_rejects_invalid_parameters(docs):
    with pytest.raises(ValueError, match="negative"):
        catalog.build_document_worklists(docs, -1)
    with pytest.raises(ValueError, match="negative"):
        catalog.limit_catalog_entries(docs, -1)
    with pytest.raises(ValueError, match="template"):
        catalog.build_document_worklists(docs, url_template="x://fixed")


def test_catalog_changes_skip_empty_dates_and_detect_readded_apps(spark):
    downloads = [
        (timestamp_at(1), catalog_body((1, "a"), (2, "old"), (2, "b"))),
        (timestamp_at(2), "made up to be unreadable"),
        (timestamp_at(3, hour=20), catalog_body((2, "B"), (3, "c"))),
        (timestamp_at(3, hour=1), catalog_body((2, "b"))),
        (timestamp_at(9), catalog_body((1, "z"), (2, "B"))),
        (None, catalog_body((4, "d"))),
    ]
    rows = [
        (n, fetched_at, 200, body) for n, (fetched_at, body) in enumerate(downloads)
    ]
    docs = make_df(spark, rows, CATALOG_DOCS)
    expected = [
        (day(3), 1, day(1), "removed", "a", None),
        (day(3), 2, day(1), "renamed", "b", "B"),
        (day(3), 3, day(1), "added", None, "c"),
        (day(9), 1, day(3), "added", None, "z"),
        (day(9), 3, day(3), "removed", "c", None),
    ]
    assert_same_rows(listings.catalog_changes(docs), expected)


def test_pending_worklist_orders_stalest_apps_first(spark):
    body = catalog_body(*((app_id, "a") for app_id in (5, 4, 3, 2, 1, 1)))
    rows = [
        make_metric(1, 10, 0),
        make_metric(2, 10),
        make_metric(2, 8, 1),
        make_metric(3, 2, 1),
        make_metric(4, 11, 1),
    ]
    pending_df = listings.build_pending_worklist(
        make_df(spark, [(1, timestamp_at(1), 200, body)], CATALOG_DOCS),
        make_df(spark, rows, METRICS),
        day(10),
    )
    assert_same_rows(
        pending_df, [(4, None, 1), (5, None, 2), (3, day(2), 3), (2, day(8), 4)]
    )

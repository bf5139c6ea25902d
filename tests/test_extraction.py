"""Tests for page extraction. All pages are synthetic, and many are deliberately malformed."""

import random
import time

import pytest

from apptally.operators import markup, pages
from apptally.operators.skew import IdSet
from apptally.queries import pages as queries
from apptally.schema import EXTRACTED_FIELDS, PAGES, WATCHLIST
from tests import page_model, table_model
from tests.support import (
    Page,
    assert_same_rows,
    timestamp_at,
    make_df,
    page_html,
    tuples,
)

BASE_HTML = page_html(
    "Alpha &amp; Omega", "12,345", "9,000 positive<br>1,000 negative", "~1.5M"
)
EXPECTED_FIELDS = dict(
    zip(EXTRACTED_FIELDS, ("Alpha & Omega", 12345, 9000, 1000, 1_500_000))
)
NO_REVIEWS = {"positive_reviews": None, "negative_reviews": None}
TOOLTIP = "9,000 positive<br>1,000 negative"
DECOY_HTML = '<h1 itemprop="name">No</h1><td>Owners</td><td>5</td>'

VARIANTS = [
    (' itemprop="name"', "", {"title_name": "N/A"}),
    ('itemprop="name"', 'itemprop="Name" data-itemprop="name"', {"title_name": "N/A"}),
    ('<h1 itemprop="name">', "<H1 title='a > b' ITEMPROP = name>", {}),
    ('itemprop="name">', 'itemprop="name"/>', {"title_name": ""}),
    ("Alpha &amp; Omega", "Half <b>Way</b>", {"title_name": "HalfWay"}),
    ("Alpha &amp; Omega", "&nbsp;1 < 2 <3\u3000", {"title_name": "1 < 2 <3"}),
    ("Alpha &amp; Omega", "A<!-- B --><script>C</script><img>D", {"title_name": "AD"}),
    ("Alpha &amp; Omega", "<a href=/x/>A</a>", {"title_name": "A"}),
    ("Alpha &amp; Omega", "", {"title_name": ""}),
    (
        "<body>",
        f"<body><!-- {DECOY_HTML} --><SCRIPT>'{DECOY_HTML}'</SCRIPT ><style>{DECOY_HTML}</style>",
        {},
    ),
    ("<body>", f"<body><a title='{DECOY_HTML}'></a>", {}),
    ("Store data", "<b>STORE DATA</b>", {}),
    ("Store data", "<i></i> Store <b>data</b>", {}),
    ("<body>", "<body><div><h3>Store data</h3></div>", {"current_followers": None}),
    ("<body>", "<body><div><h3><i></i>Store data</h3><ul><li>1</li></ul></div>", {}),
    ("<p>note</p>", "<p>note", {"current_followers": None}),
    ("<p>note</p>", "</font><ul></ul>", {"current_followers": None}),
    (" followers</li>", "", {"current_followers": 123457}),
    ("User reviews", "<i></i>User reviews", NO_REVIEWS),
    ("x tooltip", "tooltipped", NO_REVIEWS),
    (TOOLTIP, "9,000 positive", NO_REVIEWS),
    (TOOLTIP, "90&#124;10", {"positive_reviews": 90, "negative_reviews": 10}),
    (TOOLTIP, "9000|<br>10", {"negative_reviews": None}),
    (TOOLTIP, "<b>9000</b> positive <b>100</b> negative", {"negative_reviews": None}),
    ("Owners", "<b>Owners</b></font>", {}),
    ("Owners", "owners", {"owner_estimation": None}),
    ("Owners", " Owners", {"owner_estimation": None}),
    ("Owners</td>", "Owners", {"owner_estimation": None}),
    ("Owners</td>", "Owners</td><th><td>1</td></th>", {}),
    ("~1.5M", "N/A", {"owner_estimation": None}),
    (".5M ± 200K</td></tr></table></body></html>", "", {"owner_estimation": 1}),
]

HTML_FRAGMENTS = (
    '<h1 itemprop="name">|<H1>|</h1>|<h3>|</h3>|<h3>Store data</h3>|<h3><i></i>store DATA</h3>|<ul>'
    "|</ul>|<li>|</li>|<ul><li>4K|<strong>|</strong>|<strong>User reviews</strong>|<span>|</span>"
    "|<span class='a tooltip'>|<span class=tooltip>3<br>|<td>|</td>|<td>Owners</td>|<td>8 ± 1|<div>"
    "|</div>|</DIV >|<b>|</b>|<br>|<hr/>|<p/>|<!-- <li>9 -->|<script>a<b</li></script>|Owners"
    "|Store data|user reviews| 12 |3.5m|&#124;|&amp;|&nbsp;| |\n|1 < 2"
).split("|")


def extract(spark, htmls):
    rows = [
        Page(snapshot_id, 1, timestamp_at(1), 200, html)
        for snapshot_id, html in enumerate(htmls)
    ]
    extracted_df = pages.extract_fields(make_df(spark, rows, PAGES)).orderBy(
        "snapshot_id"
    )
    return tuples(extracted_df.select(*EXTRACTED_FIELDS))


def test_extracts_fields_from_page_variants(spark):
    assert all(old in BASE_HTML for old, _, _ in VARIANTS)
    htmls = [BASE_HTML.replace(old, new) for old, new, _ in VARIANTS]
    for html, actual, (_, _, overrides) in zip(htmls, extract(spark, htmls), VARIANTS):
        assert actual._asdict() == EXPECTED_FIELDS | overrides, html
        assert actual == page_model.fields(html), html


def test_fuzzed_html_matches_reference_parser(spark):
    choose = random.Random(2).choices
    htmls = ["".join(choose(HTML_FRAGMENTS, k=5 + i % 40)) for i in range(20_000)]
    actual = extract(spark, htmls)
    for html, fields in zip(htmls, actual):
        assert fields == page_model.fields(html), html
    assert all(
        sum(row[index] is not None for row in actual) > 300 for index in range(5)
    )


@pytest.mark.parametrize(
    "junk",
    [
        "<td>",
        "<h3>x",
        "<a ",
        '<a b="',
        "</i>",
        "<!--",
        "<script ",
        "<",
        "<b></i>",
        "<a/",
    ],
)
def test_pathological_html_is_parsed_within_time_limit(junk):
    rules = [
        markup.title_text,
        markup.followers_text,
        markup.reviews_text,
        markup.owners_text,
    ]
    start_time = time.process_time()
    actual = markup.apply_extraction_rules(
        f'<h1 itemprop="name">A</h1>{junk * 50_000}'.encode(), rules
    )
    assert actual == ["A", None, None, None]
    assert time.process_time() - start_time < 5


def test_oversized_or_malformed_pages_do_not_fail_the_job(spark):
    huge_entity = BASE_HTML.replace("12,345", f"&#{'1' * 5000};")
    long_page = "<p>filler</p>" * 100_000 + BASE_HTML
    actual = extract(spark, [huge_entity, long_page])
    assert [row._asdict() for row in actual] == [
        EXPECTED_FIELDS | {"current_followers": None},
        EXPECTED_FIELDS,
    ]
    assert markup.apply_extraction_rules(
        b'<h1 itemprop="name">\xff', [markup.title_text]
    ) == ["\ufffd"]


def test_first_matching_error_takes_precedence(spark):
    bot_check = "<p>CHECKING your browser</p>"
    rows = [
        Page(0, None, None, 503, ""),
        Page(1, 1, None, None, ""),
        Page(2, 1, None, 200, None),
        Page(3, 1, None, 200, BASE_HTML),
        Page(4, 1, timestamp_at(1), 200, bot_check),
        Page(5, 1, timestamp_at(1), 200, f"{BASE_HTML}<footer>CloudFlare</footer>"),
        Page(6, 1, timestamp_at(1), 200, " "),
        Page(7, 1, timestamp_at(1), 200, f'<h1 itemprop="name"></h1>{bot_check}'),
    ]
    pages_df = make_df(spark, rows, PAGES)

    def collect_errors(df):
        return [row.error for row in tuples(df.orderBy("snapshot_id"))]

    expected_errors = [*pages.PAGE_ERRORS, None, None, None]
    assert collect_errors(pages.classify_page_errors(pages_df)) == expected_errors
    assert (
        collect_errors(pages.extract_observations(pages_df, drop_blocked=True))
        == expected_errors
    )
    assert collect_errors(pages.extract_observations(pages_df)) == [
        *expected_errors[:4],
        None,
        None,
        None,
        None,
    ]
    assert_same_rows(
        pages.get_failed_pages(pages_df),
        [(*row, error) for row, error in zip(rows, expected_errors) if error],
    )


def test_extracts_observations_only_for_selected_apps(spark, any_size):
    rows = [
        Page(snapshot_id, app_id, timestamp_at(1), 200, BASE_HTML)
        for snapshot_id, app_id in enumerate([1, 1, 2, 3, None])
    ]
    app_ids = IdSet.of(make_df(spark, enumerate([1, 1, 3, None, 9]), WATCHLIST))
    observations_df = pages.extract_app_observations(
        make_df(spark, rows, PAGES), app_ids
    )
    assert (app_ids.size, app_ids.listed) == (3, 5)
    assert sorted(row.snapshot_id for row in tuples(observations_df)) == [0, 1, 3]


@pytest.mark.parametrize(
    ("query", "places"),
    [
        (queries.extract_title, slice(0, 1)),
        (queries.extract_followers, slice(1, 2)),
        (queries.extract_reviews, slice(2, 4)),
        (queries.extract_owners, slice(4, 5)),
    ],
)
def test_field_queries_match_reference(spark, data_set, query, places):
    expected = [
        (*obs.page[:3], *obs.fields[places])
        for obs in table_model.observations(data_set)
    ]
    assert_same_rows(query(spark, data_set), expected)


def test_observation_and_error_queries_match_reference(spark, data_set):
    observations = table_model.observations(data_set)
    assert_same_rows(
        queries.extract_observations(spark, data_set),
        [
            (*obs.page[:3], *([None] * 5 if obs.error else obs.fields), obs.error)
            for obs in observations
        ],
    )
    assert_same_rows(
        queries.accepted_records(spark, data_set),
        [(*obs.page[:3], *obs.fields) for obs in observations if not obs.error],
    )
    assert_same_rows(
        queries.extraction_errors(spark, data_set),
        [
            (*obs.page[:4], table_model.failure(obs))
            for obs in observations
            if table_model.failure(obs)
        ],
    )

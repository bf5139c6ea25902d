"""Tests for page layout clustering. All pages built here are synthetic."""

import random

import pytest

from apptally.analytics import layouts
from apptally.operators.markup import ElementIndex
from apptally.queries import pages as queries
from apptally.schema import PAGES
from tests.support import Page, timestamp_at, make_df, page_html, read_rows, tuples
from tests.table_model import group_rows

PAGE_HEADER_HTML = "<body><header><nav><ol><li><a>Home</a></li></ol></nav><form><input></form></header>"
EXTRA_FRAGMENTS = [
    "",
    "<hr>",
    "<aside></aside>",
    "<script>'<table><dl><dt>'</script>",
    "<!-- <em> -->",
]


def make_page_variant(rng, index):
    page = page_html(f"Game {index}", str(index)).replace("<body>", PAGE_HEADER_HTML)
    return page.replace("</table>", f"</table>{rng.choice(EXTRA_FRAGMENTS)}")


def test_each_synthetic_layout_forms_one_cluster(spark, any_size):
    rng = random.Random(1)
    templates = {
        "understood": (200, lambda n: make_page_variant(rng, n)),
        "missing_counts": (
            200,
            lambda n: make_page_variant(rng, n).replace("Owners", "Players"),
        ),
        "known_block": (
            200,
            lambda n: f"<div id=gate><p>Checking your browser {n}</p></div>",
        ),
        "unknown_page": (
            200,
            lambda n: f"<form class=puzzle><img><button>Go {n}</button></form>",
        ),
        "error_page": (502, lambda n: f"bad gateway {n}"),
    }
    verdicts = rng.choices(list(templates), weights=[10, 3, 1, 1, 1], k=400)
    pages = [
        Page(n, n, timestamp_at(1), templates[verdict][0], templates[verdict][1](n))
        for n, verdict in enumerate(verdicts)
    ]
    pages += [Page(400, None, None, None, None), Page(401, 1, timestamp_at(1), 200, "")]

    clustered_df = layouts.cluster_page_layouts(make_df(spark, pages, PAGES))
    summary = {
        row.layout_id: row for row in tuples(layouts.summarize_layouts(clustered_df))
    }
    assert sorted(row.verdict for row in summary.values()) == sorted(templates)
    actual = {
        row.snapshot_id: summary[row.layout_id].verdict for row in tuples(clustered_df)
    }
    assert actual == dict(enumerate(verdicts))


def test_most_common_variant_represents_layout_and_truncated_pages_cluster_separately(
    spark,
):
    common = page_html().replace(
        "<body>", PAGE_HEADER_HTML + "".join(f"<h2>{c}</h2>" for c in "abcdefghij")
    )
    rare = [
        common.replace("</table>", f"</table><h2>{extra}</h2>") for extra in "stuvwxyz"
    ]
    truncated = [common[:length] for length in range(10, 150, 20)]
    html_docs = [*rare, common, common, common, *truncated]
    pages_df = make_df(
        spark,
        [Page(n, n, timestamp_at(1), 200, html) for n, html in enumerate(html_docs)],
        PAGES,
    )
    clustered_df = layouts.cluster_page_layouts(pages_df)
    typical_df = clustered_df.filter("is_typical AND NOT is_cut_off")
    assert sorted(row.snapshot_id for row in tuples(typical_df)) == [8, 9, 10]
    truncated_layout, full_layout = sorted(
        tuples(layouts.summarize_layouts(clustered_df)), key=lambda row: row.verdict
    )
    assert (truncated_layout.verdict, truncated_layout.pages) == (
        "cut_off",
        len(truncated),
    )
    assert (
        full_layout.verdict,
        full_layout.pages,
        full_layout.example_snapshot_id,
    ) == ("understood", 11, 8)
    assert full_layout.labels == layouts.labels(ElementIndex(common))


@pytest.mark.parametrize("tile", [2, 256])
def test_similar_variants_cluster_when_bucket_is_dominated_by_dissimilar_page(
    spark, any_size, monkeypatch, tile
):
    monkeypatch.setattr(layouts, "_TILE", tile)
    # The shared labels put all pages into the same buckets, regardless of their elements.
    headings = "".join(
        f"<h2>{a}{b}</h2>" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"
    )

    def make_html(*tags):
        return headings + "".join(f"<{tag}></{tag}>" for tag in tags)

    clusters = [
        [make_html("nav", "form", "main")] * 5,
        [
            make_html(*(f"x{n}" for n in range(start, start + 6)))
            for start in [0, 0, 0, 1, 1, 2]
        ],
        [
            make_html("ol", "ul", "dl", "pre", "div", extra)
            for extra in ("aside", "footer", "header")
        ],
    ]
    labeled_docs = [
        (cluster_id, html)
        for cluster_id, variants in enumerate(clusters)
        for html in variants
    ]
    pages = [
        Page(n, cluster_id, timestamp_at(1), 200, html)
        for n, (cluster_id, html) in enumerate(labeled_docs)
    ]
    clustered_rows = tuples(layouts.cluster_page_layouts(make_df(spark, pages, PAGES)))
    actual = group_rows(clustered_rows, lambda row: row.layout_id).values()
    assert sorted([row.app_id for row in rows] for rows in actual) == [
        [0] * 5,
        [1] * 6,
        [2] * 3,
    ]


def test_distinguishes_labels_from_containers_by_content():
    styled = "<h3><b>Store</b> <i>data</i>" + "<u></u>" * 50 + "</h3>"
    unclosed = "<div><h2>News<p>of the day</p></div>"
    assert layouts.labels(ElementIndex(styled + unclosed)) == "store data"


def test_fill_rate_drift_maps_to_layout_with_missing_field(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    summary = tuples(queries.page_layout_groups(spark, data_dir))
    non_empty_pages = [
        page for page in read_rows(data_dir, "page_snapshots") if page.html
    ]
    assert sum(row.pages for row in summary) == len(non_empty_pages)

    drift = tuples(queries.field_fill_drift(spark, data_dir).filter("is_drift"))
    for field, rows in group_rows(drift, lambda row: row.field).items():
        date_range = min(row.fetch_date for row in rows), max(
            row.fetch_date for row in rows
        )
        missing_count = sum(row.pages * row.baseline_rate - row.filled for row in rows)
        assert any(
            layout.missing_counts == field
            and (layout.usual_from, layout.usual_until) == date_range
            and layout.pages > 0.7 * missing_count
            for layout in summary
        )

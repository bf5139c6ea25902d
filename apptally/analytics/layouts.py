"""Cluster pages by markup similarity to detect new layouts and unknown block pages.

Each page is reduced to a fingerprint (the `skeleton` column) of its parent-child tag pairs and its
labels, the text preceding its values. Fingerprints are deduplicated, then bucketed with MinHash
LSH. Each one is compared with the leader (most frequent fingerprint) of each of its buckets and
linked to the best match. If no leader is similar enough, it is compared with all more frequent
members of its buckets. A fingerprint links to at most one other, always a more frequent one, so a
rare page halfway between two layouts cannot merge their clusters.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_max,
    array_min,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from apptally.functions.evaluation import evaluate_once
from apptally.functions.times import utc_date
from apptally.operators.components import find_connected_components
from apptally.operators.markup import ElementIndex
from apptally.operators.pages import extract_fields, has_html, is_challenge, is_http_ok
from apptally.operators.skew import detect_hot_keys, skew_aware_join
from apptally.schema import COUNT_COLUMNS
from apptally.scratch import checkpoint

# Fingerprints with a Jaccard similarity of 0.7 share a bucket with 99% probability.
_BANDS = 12
_HASHES_PER_BAND = 3
# Approximate number of fingerprints per side of a comparison tile within a bucket.
_TILE = 256
# Fraction of pages trimmed from each end when computing a layout's typical date range.
_STRAGGLERS = 0.02
# Inline formatting tags, line breaks and comments ("!"): the only nodes allowed inside a label.
_INLINE = frozenset(
    "! a abbr b bdi br cite code em font i img mark path s small span strong sub sup svg time u "
    "use wbr".split()
)


def cluster_page_layouts(pages: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Assign a `layout_id` to every page that has content.

    Pages in a layout have similar markup and lack the same counts, listed in `missing_counts`.
    `is_typical` marks pages with the layout's most frequent fingerprint. Truncated pages
    (`is_cut_off`) can end anywhere, so they are grouped by `missing_counts` alone.
    """
    fingerprinted_pages = checkpoint(_add_layout_fingerprint(pages.filter(has_html())))
    fingerprints = checkpoint(
        fingerprinted_pages.groupBy(
            "skeleton", "structure", "labels", "missing_counts", "is_cut_off"
        ).count()
    )
    edges = _link_similar_layouts(
        fingerprints.filter(~col("is_cut_off")), min_similarity
    )
    clusters = fingerprints.join(
        find_connected_components(edges).toDF("skeleton", "root"), "skeleton", "left"
    )
    clusters = clusters.select(
        "skeleton", "count", coalesce("root", "skeleton").alias("layout_id")
    )
    most_frequent = F.max(struct("count", "skeleton"))["skeleton"].alias("skeleton")
    representatives = clusters.groupBy("layout_id").agg(
        most_frequent, lit(True).alias("is_typical")
    )
    layouts = clusters.join(representatives, ["layout_id", "skeleton"], "left")
    is_hot_key = detect_hot_keys(fingerprinted_pages, "skeleton")
    return skew_aware_join(
        fingerprinted_pages, layouts, ["skeleton"], "inner", is_hot_key
    ).select(
        *pages.drop("html").columns,
        "layout_id",
        isnotnull("is_typical").alias("is_typical"),
        "is_challenge",
        "is_cut_off",
        "missing_counts",
        "labels",
    )


def summarize_layouts(layouts: DataFrame) -> DataFrame:
    """Summarize each layout from `cluster_page_layouts`: size, typical dates, example and `verdict`.

    A layout with no counts is `error_page` if most of its pages are HTTP failures, `known_block`
    if most mention a bot challenge, and `unknown_page` otherwise. A layout with only some counts is
    `missing_counts`, and one with all of them is `understood`. Truncated downloads are `cut_off`.
    """
    all_counts_missing = col("missing_counts") == ",".join(COUNT_COLUMNS)
    verdict = (
        when(col("is_cut_off"), "cut_off")
        .when(
            all_counts_missing & (col("http_failures") * 2 > col("pages")), "error_page"
        )
        .when(
            all_counts_missing & (col("challenges") * 2 > col("pages")), "known_block"
        )
        .when(all_counts_missing, "unknown_page")
        .when(col("missing_counts") != "", "missing_counts")
        .otherwise("understood")
    )
    fetch_date = utc_date(col("fetched_at"))
    example_id = when(col("is_typical"), col("snapshot_id"))
    return (
        layouts.groupBy("layout_id", "missing_counts", "is_cut_off")
        .agg(
            F.count("*").alias("pages"),
            count_if(~is_http_ok()).alias("http_failures"),
            count_if("is_challenge").alias("challenges"),
            percentile_approx(fetch_date, _STRAGGLERS).alias("usual_from"),
            percentile_approx(fetch_date, 1 - _STRAGGLERS).alias("usual_until"),
            F.min(example_id).alias("example_snapshot_id"),
            min_by("labels", example_id).alias("labels"),
        )
        .withColumn("verdict", verdict)
        .drop("is_cut_off")
    )


def structure(page: ElementIndex) -> str:
    """Return the page's distinct parent-child tag pairs, such as `body>div|div>h3`."""
    pairs = {
        (page.names[parent], name) for parent, name in zip(page.parents, page.names)
    }
    return "|".join(
        sorted(
            f"{parent_tag}>{child_tag}"
            for parent_tag, child_tag in pairs
            if child_tag[0].isalpha()
        )
    )


def _is_text_only_element(page: ElementIndex, element: int) -> bool:
    """Return False for containers and for unclosed elements that enclose subsequent markup."""
    allowed_tags = _INLINE - {page.names[element]}
    descendants = range(element + 1, page.ends[element])
    return all(
        page.names[tag] in allowed_tags or page.names[tag][0] == "/"
        for tag in descendants
    )


def labels(page: ElementIndex) -> str:
    """Return the distinct digit-free texts of headings, bold elements and first cells of rows."""
    elements = [
        label
        for name in ("h2", "h3", "strong", "th", "dt")
        for label in page.find(name)
    ]
    elements += [cell for cell in page.find("td") if page.parents[cell] == cell - 1]
    texts = {
        page.text(label, " ").lower()
        for label in elements
        if _is_text_only_element(page, label)
    }
    return "|".join(sorted(text for text in texts if re.fullmatch(r"\D+", text)))


def _is_truncated() -> Column:
    """Check whether the page has an opening `<html>` tag but no `</body>` or `</html>`."""
    return col("html").rlike(r"(?i)<html\b") & ~col("html").rlike(
        r"(?i)</(?:body|html)\b"
    )


def _add_layout_fingerprint(pages: DataFrame) -> DataFrame:
    """Replace `html` with `structure`, `labels`, `missing_counts` and their hash, `skeleton`."""
    flagged_pages = pages.withColumns(
        {"is_challenge": is_challenge(), "is_cut_off": _is_truncated()}
    )
    markup_columns = {
        name: coalesce(when(~col("is_cut_off"), col(name)), lit(""))
        for name in ("structure", "labels")
    }
    missing_counts = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in COUNT_COLUMNS)
    )
    return (
        extract_fields(flagged_pages, COUNT_COLUMNS, extra_rules=[structure, labels])
        .withColumn("missing_counts", missing_counts)
        .withColumns(markup_columns)
        .withColumn(
            "skeleton", xxhash64(*markup_columns, "missing_counts", "is_cut_off")
        )
        .drop(*COUNT_COLUMNS)
    )


def _jaccard_similarity(left: Column, right: Column) -> Column:
    return array_size(array_intersect(left, right)) / array_size(
        array_union(left, right)
    )


def _score_candidate(other: Column) -> Column:
    """Score `other` against the fingerprint in `own`, returning a (similarity, skeleton) struct."""
    jaccard = {
        name: _jaccard_similarity(col("own")[name], other[name])
        for name in ("structure", "labels")
    }
    # Label changes break extraction rules more often than tag changes, so labels get double weight.
    similarity = jaccard["structure"] * F.pow(jaccard["labels"], 2)
    return struct(similarity.alias("similarity"), other["skeleton"].alias("skeleton"))


def _select_best_matches(
    rows: DataFrame, match: Column, min_similarity: float
) -> DataFrame:
    """Return each `own.skeleton` with its best `match` as `leader`, if it meets `min_similarity`."""
    return (
        rows.select("own.skeleton", evaluate_once(match).alias("match"))
        .filter(col("match.similarity") >= min_similarity)
        .groupBy("skeleton")
        .agg(F.max("match")["skeleton"].alias("leader"))
    )


def _build_comparison_tiles(members: DataFrame, is_hot_key: Column) -> DataFrame:
    """Split each bucket into tiles of unmatched fingerprints (`strays`) and candidates (`others`).

    Each unmatched fingerprint is paired with every member of its bucket exactly once.
    """
    counts = {"strays": count_if("is_stray"), "others": F.count("*")}
    block_counts = (
        members.groupBy("bucket")
        .agg(
            *(
                ceil(count / _TILE).alias(f"{side}_blocks")
                for side, count in counts.items()
            )
        )
        .filter("strays_blocks > 0")
    )
    with_block_counts = skew_aware_join(
        members, block_counts, ["bucket"], "inner", is_hot_key
    )

    def build_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = pmod("skeleton", f"{side}_blocks").alias(f"{side}_block")
        other_block_id = explode(sequence(lit(0), col(f"{other_side}_blocks") - 1))
        return (
            rows.groupBy("bucket", block_id, f"{other_side}_blocks")
            .agg(collect_list("own").alias(side))
            .withColumn(f"{other_side}_block", other_block_id)
        )

    tile_keys = ["bucket", "strays_block", "others_block"]
    unmatched_blocks = build_blocks(
        with_block_counts.filter("is_stray"), "strays", "others"
    )
    # Tiles are small but expensive to compare, so stop AQE from coalescing their partitions by size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return unmatched_blocks.join(
        build_blocks(with_block_counts, "others", "strays"), tile_keys
    ).repartition(num_partitions, F.hash(*tile_keys))


def _link_similar_layouts(fingerprints: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges that link each fingerprint to a similar, more frequent one, if any is found."""

    def index_sequence(count: int) -> Column:
        return sequence(lit(1), lit(count))

    def hash_band(band: Column) -> Column:
        def min_hash(seed: Column) -> Column:
            features = concat("structure", "labels")
            return array_min(
                transform(features, lambda feature: F.hash(band, seed, feature))
            )

        return xxhash64(
            "missing_counts", transform(index_sequence(_HASHES_PER_BAND), min_hash)
        )

    label_bucket = xxhash64("missing_counts", "labels")
    feature_arrays = {name: split(name, r"\|") for name in ("structure", "labels")}
    bucketed = checkpoint(
        fingerprints.withColumns(feature_arrays).select(
            struct("count", "skeleton", "structure", "labels").alias("own"),
            array_append(
                transform(index_sequence(_BANDS), hash_band), label_bucket
            ).alias("buckets"),
        )
    ).select("own", explode("buckets").alias("bucket"))
    leaders = bucketed.groupBy("bucket").agg(F.max("own").alias("leader"))
    is_hot_key = detect_hot_keys(bucketed, "bucket")
    with_leader = skew_aware_join(bucketed, leaders, ["bucket"], "inner", is_hot_key)
    non_leaders = with_leader.filter(col("own.skeleton") != col("leader.skeleton"))
    leader_matches = checkpoint(
        _select_best_matches(
            non_leaders, _score_candidate(col("leader")), min_similarity
        )
    )

    members = (
        bucketed.withColumn("skeleton", col("own.skeleton"))
        .join(leader_matches, "skeleton", "left")
        .withColumn("is_stray", isnull("leader"))
    )
    unmatched = _build_comparison_tiles(members, is_hot_key).select(
        explode("strays").alias("own"), "others"
    )
    more_frequent = F.filter("others", lambda other: other > col("own"))
    best_match = array_max(transform(more_frequent, _score_candidate))
    return leader_matches.unionByName(
        _select_best_matches(unmatched, best_match, min_similarity)
    )

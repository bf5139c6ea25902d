"""Group apps into families by shared current or historical titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from apptally.functions.text import strip
from apptally.operators.components import find_connected_components
from apptally.operators.skew import detect_hot_keys, skew_aware_join
from apptally.schema import MISSING_TITLE
from apptally.scratch import checkpoint


def title_families(metrics: DataFrame) -> DataFrame:
    """Assign each app to a family, its connected component in the graph of shared titles.

    Titles are trimmed and compared case-insensitively. `family_id` is the smallest app id in the
    family. Each app is linked only to the smallest app id per title, avoiding pairwise edges.
    """
    titles = (
        metrics.filter(col("app_id").isNotNull())
        .select("app_id", "title_name")
        .distinct()
    )
    normalized_title = lower(strip(col("title_name"))).alias("name")
    app_titles = checkpoint(titles.select("app_id", normalized_title))

    known_titles = app_titles.filter(~col("name").isin("", MISSING_TITLE.lower()))
    shared_titles = (
        known_titles.groupBy("name")
        .agg(F.min("app_id").alias("first_app"), F.max("app_id").alias("last_app"))
        .filter(col("first_app") < col("last_app"))
    )
    edges = skew_aware_join(
        known_titles,
        shared_titles,
        ["name"],
        "inner",
        detect_hot_keys(known_titles, "name"),
    )
    components = find_connected_components(edges.select("app_id", "first_app")).toDF(
        "app_id", "family_id"
    )

    sizes = components.groupBy("family_id").agg((count("*") + 1).alias("family_size"))
    members = skew_aware_join(
        components,
        sizes,
        ["family_id"],
        "inner",
        detect_hot_keys(components, "family_id"),
    )
    linked_apps = members.unionByName(sizes.withColumn("app_id", col("family_id")))
    return (
        app_titles.select("app_id")
        .distinct()
        .join(linked_apps, "app_id", "left")
        .select(
            "app_id",
            coalesce("family_id", "app_id").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )

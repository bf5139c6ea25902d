"""Queries that rank and compare apps."""

from pyspark.sql import DataFrame, SparkSession

from apptally.analytics import families, rankings, sketches
from apptally.queries.common_sql import DAILY_ROWS, WHITESPACE_CHARS
from apptally.queries.dataset import table


def daily_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily top 100 apps by followers, by satisfaction and by owners per follower."""
    return rankings.daily_leaderboards(table(spark, folder, "app_metrics"))


DAILY_LEADERBOARDS_SQL = f"""
WITH scored AS (
    SELECT scrape_date, app_id, title_name, current_followers::DOUBLE AS followers,
        positive_reviews + negative_reviews AS reviews,
        CASE WHEN reviews > 1000
            THEN round(positive_reviews / reviews * 100 * 100) / 100 END AS satisfaction,
        CASE WHEN current_followers > 0
            THEN round(owner_estimation / current_followers * 100) / 100 END AS owner_ratio
    FROM {DAILY_ROWS}
)
SELECT scrape_date, board,
    (row_number() OVER (PARTITION BY scrape_date, board ORDER BY score DESC, app_id))::INT AS place,
    app_id, title_name, score
FROM scored UNPIVOT (score FOR board IN (followers, satisfaction, owner_ratio)) QUALIFY place <= 100
"""


def weekly_top_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 apps by follower gain for each week."""
    return rankings.weekly_top_gainers(table(spark, folder, "app_metrics"))


WEEKLY_TOP_GAINERS_SQL = f"""
WITH gains AS (
    SELECT date_trunc('week', scrape_date)::DATE AS week_start, app_id,
        arg_min(current_followers, scrape_date) AS first_followers,
        arg_max(current_followers, scrape_date) AS last_followers,
        last_followers - first_followers AS gain
    FROM {DAILY_ROWS} GROUP BY week_start, app_id
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, app_id))::INT AS place,
    app_id, first_followers, last_followers, gain
FROM gains WHERE gain > 0 QUALIFY place <= 100
"""


def follower_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's daily follower rank and its day-over-day change."""
    return rankings.follower_rank_moves(table(spark, folder, "app_metrics"))


FOLLOWER_RANK_MOVES_SQL = f"""
WITH ranked AS (
    SELECT app_id, scrape_date, current_followers,
        rank() OVER (PARTITION BY scrape_date ORDER BY current_followers DESC) AS follower_rank
    FROM {DAILY_ROWS} WHERE current_followers IS NOT NULL
)
SELECT own.*, earlier.follower_rank AS previous_rank,
    earlier.follower_rank - own.follower_rank AS places_gained
FROM ranked own
LEFT JOIN ranked earlier
    ON own.app_id = earlier.app_id AND own.scrape_date - 1 = earlier.scrape_date
"""


def owner_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the satisfaction rate and median owners per follower by day and owner tier."""
    return rankings.owner_tier_summary(table(spark, folder, "app_metrics"))


OWNER_TIER_SUMMARY_SQL = f"""
WITH tiers AS (
    SELECT scrape_date,
        CASE WHEN owner_estimation < 1 THEN 0
            ELSE ('1' || repeat('0', length(owner_estimation::VARCHAR) - 1))::BIGINT END AS tier,
        count(*) AS apps,
        median(CASE WHEN current_followers > 0 THEN owner_estimation / current_followers END)
            AS median_ratio,
        sum(positive_reviews) FILTER (negative_reviews IS NOT NULL) AS positive,
        sum(positive_reviews + negative_reviews) AS reviews
    FROM {DAILY_ROWS} GROUP BY scrape_date, tier
)
SELECT scrape_date, tier, apps, median_ratio,
    CASE WHEN reviews > 0 THEN positive / reviews * 100 END AS satisfaction_rate
FROM tiers
"""


def title_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group apps into connected components linked by shared titles."""
    return families.title_families(table(spark, folder, "app_metrics"))


TITLE_FAMILIES_SQL = f"""
WITH RECURSIVE carried AS (
    SELECT DISTINCT app_id,
        lower(regexp_replace(title_name, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')) AS name
    FROM app_metrics WHERE app_id IS NOT NULL
), reached (app_id, other) AS (
    SELECT DISTINCT app_id, app_id FROM carried
    UNION
    SELECT reached.app_id, far.app_id FROM reached
    JOIN carried near ON near.app_id = other AND near.name NOT IN ('', 'n/a')
    JOIN carried far ON far.name = near.name
)
SELECT app_id, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY app_id
"""


def approx_apps_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct app counts per day and over trailing 7-day and 30-day windows."""
    return sketches.estimate_app_coverage(table(spark, folder, "app_metrics"))


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of each count column."""
    return sketches.estimate_count_quantiles(table(spark, folder, "app_metrics"))

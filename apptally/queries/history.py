"""Per-app history and time series queries."""

from pyspark.sql import DataFrame, SparkSession

from apptally.analytics import history, reviews
from apptally.queries.common_sql import DAILY_ROWS
from apptally.queries.dataset import table
from apptally.schema import COUNT_COLUMNS

_BY_DATE = "PARTITION BY app_id ORDER BY scrape_date"
_DAILY_REVIEWS = f"""(
    SELECT app_id, scrape_date, positive_reviews AS up, negative_reviews AS down
    FROM {DAILY_ROWS} WHERE up IS NOT NULL AND down IS NOT NULL
)"""


def current_app_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per app with the last known value of every field."""
    return history.current_app_state(table(spark, folder, "app_metrics"))


def _last_known_sql(field: str, test: str = "IS NOT NULL") -> str:
    return (
        f"last({field} ORDER BY scraped_at, {field}) FILTER ({field} {test}) AS {field}"
    )


CURRENT_APP_STATE_SQL = f"""
SELECT app_id, {_last_known_sql("title_name", "NOT IN ('', 'N/A')")},
    {", ".join(map(_last_known_sql, COUNT_COLUMNS))},
    min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM app_metrics WHERE app_id IS NOT NULL AND scraped_at IS NOT NULL GROUP BY app_id
"""


def title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's title versions with their validity periods (SCD Type 2)."""
    return history.title_history(table(spark, folder, "app_metrics"))


TITLE_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, title_name IS DISTINCT FROM lag(title_name) OVER ({_BY_DATE}) AS is_new
    FROM {DAILY_ROWS} WHERE title_name NOT IN ('', 'N/A')
), runs AS (
    SELECT app_id, version_no, title_name, min(scrape_date) AS valid_from, count(*) AS days_seen
    FROM (SELECT *, (sum(is_new::INT) OVER ({_BY_DATE}))::INT AS version_no FROM marked)
    GROUP BY ALL
)
SELECT app_id, version_no, title_name, valid_from,
    lead(valid_from) OVER (PARTITION BY app_id ORDER BY version_no) AS valid_to, days_seen
FROM runs
"""


def daily_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-free daily series per app, with missing counts forward-filled."""
    return history.daily_series_filled(table(spark, folder, "app_metrics"))


DAILY_SERIES_FILLED_SQL = f"""
WITH daily AS (SELECT *, true AS found FROM {DAILY_ROWS}), calendar AS (
    SELECT app_id, unnest(generate_series(min(scrape_date), max(scrape_date), INTERVAL 1 DAY))::DATE
        AS scrape_date
    FROM daily GROUP BY app_id
)
SELECT app_id, scrape_date, found IS NOT NULL AS is_observed,
    {", ".join(f"last_value({name} IGNORE NULLS) OVER ({_BY_DATE}) AS {name}" for name in COUNT_COLUMNS)}
FROM calendar LEFT JOIN daily USING (app_id, scrape_date)
"""


def recent_review_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the positive review rate of the trailing month with the lifetime rate."""
    return reviews.recent_review_rate(table(spark, folder, "app_metrics"))


RECENT_REVIEW_RATE_SQL = f"""
WITH kept AS {_DAILY_REVIEWS}
SELECT own.app_id, own.scrape_date, base.scrape_date AS base_date,
    own.up - base.up AS new_positive, own.down - base.down AS new_negative,
    CASE WHEN own.up + own.down > 0 THEN own.up / (own.up + own.down) * 100 END AS lifetime_rate,
    CASE WHEN new_positive >= 0 AND new_negative >= 0 AND new_positive + new_negative > 0
        THEN new_positive / (new_positive + new_negative) * 100 END AS recent_rate
FROM kept own
ASOF LEFT JOIN kept base ON own.app_id = base.app_id AND own.scrape_date - 30 >= base.scrape_date
"""


def review_bombs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which a positively rated app gets a spike of mostly negative reviews."""
    return reviews.review_bombs(table(spark, folder, "app_metrics"))


REVIEW_BOMBS_SQL = f"""
WITH steps AS (
    SELECT *, lead(scrape_date) OVER series AS next_date,
        lead(up) OVER series - up AS more_up, lead(down) OVER series - down AS more_down,
        coalesce(more_down >= 50 AND more_down > more_up, false) AS hostile
    FROM {_DAILY_REVIEWS} WINDOW series AS ({_BY_DATE})
)
SELECT app_id, min(scrape_date) AS start_date, max(next_date) AS end_date,
    sum(more_up)::BIGINT AS new_positive, sum(more_down)::BIGINT AS new_negative
FROM (SELECT *, sum((NOT hostile)::INT) OVER ({_BY_DATE}) AS episode FROM steps) WHERE hostile
GROUP BY app_id, episode HAVING arg_min(up > down, scrape_date)
"""

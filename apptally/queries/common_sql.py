"""SQL fragments shared by the reference queries."""

from apptally.queries.dataset import EXPORT_DAY

TODAY = f"DATE '{EXPORT_DAY}'"
COUNT_COLUMNS_SQL = (
    "current_followers, positive_reviews, negative_reviews, owner_estimation"
)
METRIC_COLUMNS_SQL = f"app_id, title_name, {COUNT_COLUMNS_SQL}, scraped_at, scrape_date"
HAS_KEY = "app_id IS NOT NULL AND scrape_date IS NOT NULL"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

NEWEST_FIRST = """scraped_at DESC NULLS LAST, title_name DESC NULLS LAST,
    current_followers DESC NULLS LAST, positive_reviews DESC NULLS LAST,
    negative_reviews DESC NULLS LAST, owner_estimation DESC NULLS LAST"""


def latest_per_key_sql(relation: str, condition: str = HAS_KEY) -> str:
    return f"""(
        SELECT {METRIC_COLUMNS_SQL} FROM {relation} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY app_id, scrape_date ORDER BY {NEWEST_FIRST}) = 1
    )"""


def utc_date_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


DAILY_ROWS = latest_per_key_sql("app_metrics")

CATALOG_ENTRIES = f"""(
    WITH lists AS (
        SELECT doc_id, fetched_at,
            CASE WHEN json_valid(body) THEN json_extract(body, '$.applist.apps[*]') END AS apps
        FROM catalog_docs WHERE status < 400
    ), elements AS (
        SELECT doc_id, fetched_at, unnest(range(len(apps)))::INT AS pos, unnest(apps) AS app
        FROM lists
    ), typed AS (
        SELECT doc_id, fetched_at, pos,
            CASE WHEN json_type(app, '$.appid') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(app ->> '$.appid' AS BIGINT) END AS app_id,
            CASE WHEN json_type(app, '$.name') = 'VARCHAR' THEN app ->> '$.name' END AS name
        FROM elements
    )
    SELECT *, app_id IS NOT NULL AND coalesce(regexp_matches(name, '[^{WHITESPACE_CHARS}]'), false) AS is_valid
    FROM typed
)"""
VALID_ENTRIES = f"(SELECT * FROM {CATALOG_ENTRIES} WHERE is_valid)"

IS_CHALLENGE = """coalesce(
    contains(lower(html), 'cloudflare') OR contains(lower(html), 'checking your browser'), false)"""

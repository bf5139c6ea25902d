"""Explicit schemas for all inputs and the daily table. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


METRICS = columns(
    app_id=LongType(),
    title_name=StringType(),
    current_followers=LongType(),
    positive_reviews=LongType(),
    negative_reviews=LongType(),
    owner_estimation=LongType(),
    scraped_at=TimestampType(),
    scrape_date=DateType(),
)
METRIC_COLUMNS = tuple(METRICS.fieldNames())

KEY_COLUMNS = ("app_id", "scrape_date")
COUNT_COLUMNS = (
    "current_followers",
    "positive_reviews",
    "negative_reviews",
    "owner_estimation",
)
EXTRACTED_FIELDS = ("title_name", *COUNT_COLUMNS)

# The latest row for a key sorts highest on these columns, with nulls lowest. The extracted fields
# only break timestamp ties, so that results are deterministic regardless of read order.
RECENCY_ORDER = ("scraped_at", *EXTRACTED_FIELDS)

# Placeholder recorded when a page has no title.
MISSING_TITLE = "N/A"

CATALOG_DOCS = columns(
    doc_id=LongType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
)
WATCHLIST = columns(entry_id=LongType(), app_id=LongType())
PAGES = columns(
    snapshot_id=LongType(),
    app_id=LongType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    html=StringType(),
)
FIELD_TEXTS = columns(
    capture_id=LongType(),
    app_id=LongType(),
    followers_text=StringType(),
    positive_text=StringType(),
    negative_text=StringType(),
    owners_text=StringType(),
)
COUNT_COLUMN_BY_TEXT_COLUMN = {
    "followers_text": "current_followers",
    "positive_text": "positive_reviews",
    "negative_text": "negative_reviews",
    "owners_text": "owner_estimation",
}
SCRAPED_RECORDS = columns(record_id=LongType(), run_id=LongType(), payload=StringType())
STAGING_FILES = columns(
    file_id=LongType(), staged_at=TimestampType(), content=StringType()
)
STAGED_METRICS = StructType([StructField("batch_id", LongType()), *METRICS.fields])

# JSON keys for each column and for the error message in a collected record.
RECORD_KEYS = {
    "app_id": "AppID",
    "scraped_at": "取得日時",
    "title_name": "タイトル名",
    "current_followers": "現在のfollower数",
    "positive_reviews": "ポジティブレビュー数",
    "negative_reviews": "ネガティブレビュー数",
    "owner_estimation": "オーナー推定数",
}
RECORD_ERROR_KEY = "エラー"

"""Helpers for building test data and comparing results."""

import json
from collections import Counter, namedtuple
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from apptally.queries.dataset import TABLES
from apptally.schema import METRIC_COLUMNS, PAGES, RECORD_ERROR_KEY, RECORD_KEYS

Metric = namedtuple("Metric", METRIC_COLUMNS)
Page = namedtuple("Page", PAGES.fieldNames())


def day(day_number):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return (
        None if day_number is None else date(2023, 12, 31) + timedelta(days=day_number)
    )


def timestamp_at(day_number, hour=9, **offset):
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(
        days=day_number, hours=hour, **offset
    )


def make_metric(
    app_id,
    day_number,
    followers=None,
    positive=None,
    negative=None,
    owners=None,
    title="T",
    hour=9,
):
    return Metric(
        app_id,
        title,
        followers,
        positive,
        negative,
        owners,
        timestamp_at(day_number or 1, hour),
        day(day_number),
    )


def page_html(title="Alpha", followers="10", reviews="9<br>1", owners="1K"):
    return (
        f'<html><body><h1 itemprop="name">{title}</h1>'
        "<div><h3>Store data</h3><p>note</p>"
        f"<ul><li>{followers} followers</li><li>7</li></ul></div>"
        f'<div><strong>User reviews</strong><span class="x tooltip">{reviews}</span></div>'
        f"<table><tr><td>Owners</td><td>{owners} ± 200K</td></tr></table></body></html>"
    )


def catalog_body(*apps):
    """Build a catalog JSON document from the given (id, name) pairs."""
    return json.dumps(
        {
            "applist": {
                "apps": [{"appid": app_id, "name": name} for app_id, name in apps]
            }
        }
    )


def record(app_id, scraped_at, **values):
    """Build a scraped JSON record from values keyed by column name and an optional `error`."""
    keys = RECORD_KEYS | {"error": RECORD_ERROR_KEY}
    values = {"app_id": app_id, "scraped_at": scraped_at, **values}
    return json.dumps({keys[name]: value for name, value in values.items()})


def make_arrow_table(rows, schema):
    names = schema.fieldNames()
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def tuples(result):
    """Collect a DataFrame or Arrow table as named tuples, with timezone-aware UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    row_type = namedtuple("Row", table.column_names, rename=True)

    def column_to_list(column):
        is_timestamp = pa.types.is_timestamp(column.type)
        return (
            column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column
        ).to_pylist()

    return [row_type(*row) for row in zip(*map(column_to_list, table.columns))]


def read_rows(folder, table_name):
    return tuples(pq.read_table(f"{folder}/{table_name}.parquet"))


def write_data_set(folder, **rows):
    """Write every input table to `folder`; tables with no rows given are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql, folder):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles to 12 significant digits."""

    def to_multiset(rows):
        return Counter(
            tuple(
                float(f"{value:.12g}") if isinstance(value, float) else value
                for value in row
            )
            for row in (rows if isinstance(rows, list) else tuples(rows))
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (extra or missing), f"extra: {extra[:5]}, missing: {missing[:5]}"


def read_side_output_runs(spark, folder):
    """Read a side output as one DataFrame per run, oldest first."""
    run_dirs = sorted(
        Path(folder).glob("run=*"), key=lambda run_dir: run_dir.stat().st_mtime_ns
    )
    return [spark.read.parquet(str(run_dir)) for run_dir in run_dirs]


def table_folder(table):
    metadata = table.spark.sql(f"DESCRIBE TABLE EXTENDED {table.name}").collect()
    return Path(urlparse({row[0]: row[1] for row in metadata}["Location"]).path)


def list_data_files(table):
    """Return a table's data file names, keyed by partition value."""
    partition_dirs = table_folder(table).glob("*=*")
    return {
        partition_dir.name.partition("=")[2]: sorted(
            file.name for file in partition_dir.glob("*.parquet")
        )
        for partition_dir in partition_dirs
    }

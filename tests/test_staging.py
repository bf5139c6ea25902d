"""Tests for writing, validating and loading staging CSVs. The malformed files are synthetic."""

import csv
import random

import pytest

from apptally.operators import staging
from apptally.plans import load
from apptally.plans.upsert import MergeCounts
from apptally.queries import records as queries
from apptally.schema import METRIC_COLUMNS, METRICS, STAGING_FILES
from apptally.sources.staging_csv import read_staging_csv, write_staging_csv
from tests import table_model
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    make_metric,
    read_rows,
    read_side_output_runs,
    tuples,
)

HEADER = ",".join(METRIC_COLUMNS)
VALID_LINE = "1,T,5,,,,2024-01-01T09:00:00Z,2024-01-01"


def make_staging_files(spark, contents):
    return make_df(
        spark,
        [(n, timestamp_at(1), text) for n, text in enumerate(contents)],
        STAGING_FILES,
    )


def test_arbitrary_titles_round_trip_through_csv(spark, tmp_path):
    choose = random.Random(3).choices
    alphabet = [*"\",\\\r\n \t#'a日😀﻿\0", "\r\n"]
    titles = ["N/A", "null", '""', "x" * 100_000]
    titles += ["".join(choose(alphabet, k=1 + n % 6)) for n in range(3000)]
    rows = [
        make_metric(n, 1, -n, title=title, hour=n / 7) for n, title in enumerate(titles)
    ]
    null_row = (None,) * len(METRIC_COLUMNS)
    write_staging_csv(make_df(spark, [make_metric(0, 2)], METRICS), str(tmp_path))
    input_rows = [*rows, null_row, make_metric(1, 3, title="")]
    write_staging_csv(make_df(spark, input_rows, METRICS), str(tmp_path))

    expected = [*rows, null_row, make_metric(1, 3, title=None)]
    assert_same_rows(read_staging_csv(spark, str(tmp_path)), expected)
    contents = [file.read_bytes().decode("utf-8") for file in tmp_path.glob("*.csv")]
    assert all(content.startswith(f"{HEADER}\n") for content in contents)
    assert_same_rows(
        [row for text in contents for row in table_model.load_csv(text)], expected
    )


def test_writes_standard_csv_quoting_and_iso_timestamps(spark, tmp_path):
    row = make_metric(1, 30, 130, title='A, "B"')._replace(
        scraped_at=timestamp_at(30, hour=23, milliseconds=120)
    )
    write_staging_csv(make_df(spark, [row], METRICS).coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    lines = file.read_text().splitlines()
    assert lines[1] == '1,"A, ""B""",130,,,,2024-01-30T23:00:00.120000+00:00,2024-01-30'
    assert next(csv.DictReader(lines))["title_name"] == row.title_name


def test_read_staging_csv_fails_on_malformed_row(spark, tmp_path):
    (tmp_path / "part.csv").write_text(f"{HEADER}\n{VALID_LINE.replace('5', 'abc')}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_staging_csv(spark, str(tmp_path)).collect()


def test_rejected_file_reports_first_malformed_record(spark):
    reason_by_line = {
        VALID_LINE.replace(",T,", ',"T,'): "bad_quote",
        VALID_LINE.replace(",T,", ',T"",'): "bad_quote",
        VALID_LINE.replace(",T,", ',"T" ,'): "bad_quote",
        f"{VALID_LINE},": "field_count",
        " ": "field_count",
        f"{2**63}{VALID_LINE[1:]}": "bad_app_id",
        VALID_LINE.replace("5", " 5"): "bad_current_followers",
        VALID_LINE.replace("T09", " 09"): "bad_scraped_at",
        f"{VALID_LINE[:-2]}32": "bad_scrape_date",
    }
    files = make_staging_files(
        spark, [f"{HEADER}\r\n\r\n{VALID_LINE}\n{line}\nx" for line in reason_by_line]
    )
    rejected = tuples(
        staging.get_rejected_files(staging.validate_files(files)).orderBy("file_id")
    )
    assert [row.reason for row in rejected] == list(reason_by_line.values())
    assert {row.bad_row_no for row in rejected} == {2}


def test_corrupt_file_validation_matches_reference_model(spark):
    rng = random.Random(4)
    valid_csv = f'{HEADER}\r\n{VALID_LINE}\n\n"2","a,\r\n""b\\",+3,"",,,,\r\n,,,,,,,'
    contents = [
        None,
        "",
        HEADER,
        f"\n\nx\n{VALID_LINE}",
        f'a"b\n{VALID_LINE}',
        f"{HEADER}\n{VALID_LINE}\r",
        valid_csv,
    ]
    contents.append(
        HEADER + f"\n{VALID_LINE}" * 20_000 + '\n1,"' + 'a""\n' * 50_000 + '",,,,,,'
    )
    for _ in range(3000):
        offset = rng.randrange(len(HEADER) - 5, len(valid_csv) + 1)
        token = rng.choice(['"', '""', ",", "\n", "\r", "\r\n", "7", ""])
        contents.append(
            valid_csv[:offset] + token + valid_csv[offset + rng.randrange(2) :]
        )
    validated_df = staging.validate_files(make_staging_files(spark, contents))

    loaded = [table_model.load_csv(content) for content in contents]
    expected = [
        (file_id, row_no, *row)
        for file_id, rows in enumerate(loaded)
        for row_no, row in enumerate(rows or [], start=1)
    ]
    assert_same_rows(
        staging.explode_valid_rows(validated_df).drop("staged_at"), expected
    )
    rejected_ids = [(n,) for n, rows in enumerate(loaded) if rows is None]
    assert_same_rows(
        staging.get_rejected_files(validated_df).select("file_id"), rejected_ids
    )


def test_load_is_last_write_wins_and_skips_merged_files(
    spark, tmp_path, store, any_size
):
    null_key_line = VALID_LINE[1:]
    older_line = VALID_LINE.replace("5", "7").replace("T09", "T01")
    files = [
        (1, timestamp_at(2), f"{HEADER}\n{VALID_LINE}\n{older_line}\n{null_key_line}"),
        (2, timestamp_at(1), f"{HEADER}\n{VALID_LINE}\n{null_key_line}"),
        (3, timestamp_at(3), f"{HEADER}\n{VALID_LINE}\nbroken"),
    ]
    table = store([make_metric(1, 1, 1)])
    quarantine = str(tmp_path)
    first = load.load_staging_files(
        make_df(spark, files, STAGING_FILES), table, quarantine
    )
    second = load.load_staging_files(
        make_df(spark, files, STAGING_FILES), table, quarantine
    )
    assert (first, second) == (MergeCounts(2, 1, 3), MergeCounts())
    assert_same_rows(
        table.read(), [make_metric(1, 1, 7, hour=1), *[make_metric(None, 1, 5)] * 2]
    )
    assert (
        list(map(tuples, read_side_output_runs(spark, quarantine)))
        == [[(*files[2], "field_count", 2)]] * 2
    )


def test_staging_queries_match_reference_model(spark, data_set):
    files = sorted(
        read_rows(data_set, "staging_files"), key=lambda file: (file[1], file[0])
    )
    loaded = [
        (file.file_id, row_no, row)
        for file in files
        for row_no, row in enumerate(table_model.load_csv(file.content) or [], start=1)
    ]
    flattened = [(file_id, row_no, *row) for file_id, row_no, row in loaded]
    assert_same_rows(queries.staging_csv_load(spark, data_set), flattened)

    last_by_key = {
        table_model.key(row) or index: row for index, (_, _, row) in enumerate(loaded)
    }
    expected, _, _ = table_model.merge(
        read_rows(data_set, "app_metrics"), list(last_by_key.values())
    )
    assert_same_rows(queries.load_staging_files(spark, data_set), expected)

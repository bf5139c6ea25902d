import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, TimestampType

from apptally.functions import json_values, numbers, text, times
from apptally.schema import columns
from tests import page_model
from tests.support import make_df, tuples


def evaluate(spark, function, values, data_type=None):
    df = make_df(
        spark, [(value,) for value in values], columns(value=data_type or StringType())
    )
    return dict(
        zip(values, (row[0] for row in tuples(df.select(function(col("value"))))))
    )


def test_parses_displayed_counts(spark):
    cases = {
        "1,234": 1234,
        "12,345 followers": 12345,
        "~1.5M": 1_500_000,
        "2.5 k": 2500,
        "1\u00a0K": 1000,
        "3B": 3_000_000_000,
        ".5K": 500,
        "7.": 7,
        "12.9": 12,
        "8.2M": 8_199_999,
        "1.005K": 1004,
        "-5": 5,
        "1e3": 1,
        "5 members": 5_000_000,
        "20,000 .. 50,000": 20000,
        "1.234,5": 1,
        "first\nline 2\nK": 2000,
        "9223372036854774784": 9223372036854774784,
        "9223372036854775807": None,
        "99999999999B": None,
        "9" * 400: None,
        "1.2.3": None,
        "approx. 500": None,
        ", 5": None,
        "１２": None,
        "N/A": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, numbers.displayed_count, list(cases)) == cases


def test_displayed_count_matches_reference_on_random_strings(spark):
    choices = random.Random(1).choices
    texts = [
        "".join(choices("0123456789..,, \u3000~kKmMbBe-x", k=n % 12))
        for n in range(5000)
    ]
    expected = {value: page_model.count(value) for value in texts}
    assert evaluate(spark, numbers.displayed_count, texts) == expected


def test_parses_plain_integers(spark):
    cases = {"+7": 7, "-007": -7, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    cases |= dict.fromkeys([str(2**63), " 7", "7\n", "7.0", "1e3", "-", "", None])
    assert evaluate(spark, numbers.plain_integer, list(cases)) == cases


def test_two_decimal_rounding_uses_binary_value(spark):
    cases = {
        23 / 40: 0.57,
        0.125: 0.13,
        -0.125: -0.13,
        2000 / 130: 15.38,
        1e18: 1e18,
        None: None,
    }
    assert evaluate(spark, numbers.two_places, list(cases), DoubleType()) == cases


def test_handles_unicode_whitespace(spark):
    blank_values = [" \t\u3000", "\u00a0\u2028\u0085", "", None]
    assert not any(evaluate(spark, text.has_text, blank_values).values())
    assert all(evaluate(spark, text.has_text, ["\u200b", "\n.\n"]).values())
    cases = {"\u3000a \t b\u00a0\n": "a \t b", " \n": "", None: None}
    assert evaluate(spark, text.strip, list(cases)) == cases


def test_iso_timestamp_parsing_is_strict(spark):
    valid = [
        "2024-01-30T23:59:59.123456Z",
        "2024-01-30T23:59:59.5+09:00",
        "2024-01-01T23:30:00-05:30",
        "2024-02-29T00:00:00+23:59",
        "1969-12-31T23:59:59.999999Z",
    ]
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-30T24:00:00Z",
        "2024-01-30T23:59:60Z",
        "2024-01-30 23:59:59",
        "2024-01-30T23:59",
        "2024-01-30T23:59:59.1234567Z",
        "2024-01-30T23:59:59.Z",
        "2024-01-30T23:59:59+0900",
        "2024-01-30T23:59:59Z\n",
        "0000-01-01T00:00:00Z",
        "2024-01-30",
        "",
        None,
    ]
    cases = {value: datetime.fromisoformat(value) for value in valid} | dict.fromkeys(
        invalid
    )
    cases["2024-03-10T02:30:00"] = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    assert evaluate(spark, times.iso_instant, list(cases)) == cases


def test_iso_date_parsing_is_strict(spark):
    cases = dict.fromkeys(
        ["2023-02-29", "2024-1-5", "2024-01-05 ", "2024-01-05T00:00:00", "2024"]
    )
    cases["2024-02-29"] = date(2024, 2, 29)
    assert evaluate(spark, times.iso_date, list(cases)) == cases


def test_timestamp_to_string_and_date_use_utc(spark):
    timestamps = [
        datetime(2024, 1, 30, 23, 59, 59, 120000, UTC),
        datetime(2024, 1, 31, tzinfo=UTC),
        datetime(2024, 3, 10, 2, 30, 0, 1, UTC),
        datetime(2023, 11, 5, 9, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2999, 1, 1, tzinfo=UTC),
    ]
    as_text = evaluate(spark, times.iso_text, timestamps, TimestampType())
    assert as_text == {ts: ts.isoformat() for ts in timestamps}
    as_date = evaluate(spark, times.utc_date, timestamps, TimestampType())
    assert as_date == {ts: ts.date() for ts in timestamps}


def test_parses_only_well_formed_json_documents(spark):
    # Cases that map to None are deliberately malformed or have the wrong type.
    cases = {'{"a": 1}': 1, ' {"a": 1, "a": -2}\n': -2, '{"\\u0061": 3}': 3}
    cases |= dict.fromkeys(
        ['{"a": 1} x', '{"a": 1}]', '{"a": 1}, 2', '{"a": 1,}', "{'a': 1}"]
    )
    cases |= dict.fromkeys(
        ['{"a": 1.0}', '{"a": 1e0}', '{"a": "1"}', '{"a": true}', '{"A": 1}']
    )
    cases |= dict.fromkeys([f'{{"a": {2**63}}}', '{"a": 1', "[1]", "", None])
    cases |= {
        '{"a": 1},"apptally: end of document"] junk': None,
        '{"a": 1, "b": NaN}': None,
    }
    cases |= {f'{{"a": 4, "b": {"9" * 1200}}}': 4, f'{{"a": {"9" * 1200}}}': None}
    raw_df = make_df(spark, [(value,) for value in cases], columns(text=StringType()))
    parsed_df = json_values.add_parsed_json(raw_df, "value", col("text"))
    integer_col = json_values.json_integer(json_values.json_member(col("value"), "a"))
    assert dict(tuples(parsed_df.select("text", integer_col))) == cases

"""Tests for column expressions."""

from datetime import date, datetime

from pyspark.sql import functions as F

from cohortline.functions import dates, numbers, records, text


def assert_maps(spark, expression, cases, column="value"):
    df = spark.range(1).select(F.explode(F.lit(list(cases))).alias(column))
    assert dict(df.select(column, expression).collect()) == cases


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {"-7": -7, " 12.5 ": 12.5, "+3": 3, "007": 7}
    invalid = [
        "",
        "NAN",
        "Infinity",
        "1e3",
        ".5",
        "5.",
        "2,5",
        "7\n",
        "\t7",
        "٣",
        "1d",
        None,
    ]
    assert_maps(spark, numbers.parse_number("value"), valid | dict.fromkeys(invalid))


def test_missing_value_markers_are_not_invalid_numbers(spark):
    valid = dict.fromkeys(
        [None, "4", "N/A", "NAN", "Not Reported", "Not reported"], False
    )
    invalid = dict.fromkeys(["", "n/a", "N/A ", "4 ml"], True)
    assert_maps(spark, numbers.is_invalid_number("value"), valid | invalid)


def test_day_functions_return_null_on_overflow(spark):
    assert_maps(spark, numbers.truncate_day("value"), {-7.9: -7, 7.9: 7, 1e30: None})
    assert_maps(spark, numbers.floor_day("value"), {-7.1: -8, 7.9: 7, 1e30: None})
    assert_maps(
        spark, numbers.days_between(F.lit(-5), "value"), {1: 6, 2**31 - 1: None}
    )


def test_sanitize_text_removes_only_apostrophes_and_sentinels(spark):
    unchanged = {value: value for value in (" a ", "it’s", "NULL", "1.0", "-100000")}
    nullified = dict.fromkeys([None, "", "''", "-10000", "-10'000.0"])
    assert_maps(
        spark, text.sanitize_text("value"), {"it's": "its"} | unchanged | nullified
    )


def test_status_precedence_is_positive_negative_likely(spark):
    labels = {
        "Negative | Positive": "+",
        "Likely Negative": "-",
        "Likely infected": "?",
        "POSITIVE": None,
        None: None,
    }
    assert_maps(
        spark, records.classify_test("+", "-", "?"), labels, column="test_status"
    )


def test_weeks_start_on_sunday(spark):
    week_starts = {
        date(2021, 1, 3): date(2021, 1, 3),
        date(2021, 1, 9): date(2021, 1, 3),
        date(1969, 12, 31): date(1969, 12, 28),
    }
    assert_maps(spark, dates.week_start(dates.week_number("value")), week_starts)


def test_load_times_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = dates.timestamp_ntz_literal(datetime(2022, 3, 13, 2, 30, 0, 1))
    assert (
        spark.range(1).select(dates.epoch_micros(dst_gap_time)).first()[0]
        == 1647138600_000001
    )

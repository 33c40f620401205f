from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tallyflow.functions import text, times
from tests.comparing import assert_rows_equal, create_df


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def assert_expression_results(spark, sql_type, expression, cases):
    df = create_df(spark, f"value {sql_type}", [(value,) for value in cases])
    assert_rows_equal(df.select("value", expression(F.col("value"))), cases.items())


def test_date_labels_use_utc_during_session_time_zone_dst_gap(spark):
    df = create_df(
        spark, "at timestamp", [(utc(2024, 3, 10, 2, 30, 5, 999999),), (None,)]
    )
    ts = F.col("at")
    labels = [times.format_date_label(ts, flag) for flag in (1, 2, 3, 9)]
    assert_rows_equal(
        df.select(*labels, times.year_text(ts), times.month_text(ts)),
        [
            ("20240310023005", "2024-03-10 02:30:05", "20240310", "", "2024", "3"),
            (None, None, None, "", None, None),
        ],
    )


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T00:00:00",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00.0",
        "",
        None,
    ]
    cases = {"2024-02-29 23:59:59": utc(2024, 2, 29, 23, 59, 59)} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, "string", times.parse_stamp, cases)


def test_iso_timestamp_requires_z_suffix_and_truncates_to_microseconds(spark):
    cases = {
        "2024-07-25T05:11:17Z": utc(2024, 7, 25, 5, 11, 17),
        "1969-12-31T23:59:59.999999999Z": utc(1969, 12, 31, 23, 59, 59, 999999),
        "2024-07-25T05:11:17+08:00": None,
        "2024-07-25T05:11:17": None,
    }
    assert_expression_results(spark, "string", times.parse_iso_instant, cases)


def test_tumbling_windows_are_start_inclusive_and_support_pre_epoch_times(spark):
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 500000)
    cases = {
        utc(2025, 1, 1, 0, 0, 19, 999999): utc(2025, 1, 1, 0, 0, 20),
        utc(2025, 1, 1, 0, 0, 20): utc(2025, 1, 1, 0, 0, 40),
        before_epoch: utc(1970, 1, 1),
    }
    assert_expression_results(
        spark, "timestamp", lambda ts: times.tumbling_window_end(ts, 20), cases
    )
    assert_expression_results(
        spark, "timestamp", times.utc_date, {before_epoch: date(1969, 12, 31)}
    )


def test_add_calendar_days_handles_dst_transitions(spark):
    cases = {
        utc(2024, 1, 1, 12): utc(2024, 1, 31, 12),
        utc(2024, 10, 1, 12): utc(2024, 10, 31, 13),
        utc(2024, 9, 27, 0, 30): utc(2024, 10, 27, 0, 30),
        utc(2024, 3, 1, 1, 30): utc(2024, 3, 31, 1, 30),
    }
    assert_expression_results(
        spark,
        "timestamp",
        lambda ts: times.add_calendar_days(ts, 30, "Europe/Berlin"),
        cases,
    )


def test_split_words_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a,,b,,": '["a","","b"]',
        ",a": '["","a"]',
        ",,": "[]",
        "": '[""]',
        None: None,
    }
    assert_expression_results(
        spark, "string", lambda line: F.to_json(text.split_words(line)), cases
    )


def test_parse_integer_accepts_only_digits_with_optional_minus(spark):
    cases = {"-007": -7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "+1", " 1", "1\n", "1.0", "-", "", "٥"])
    assert_expression_results(spark, "string", text.parse_integer, cases)

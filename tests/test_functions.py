"""Unit tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import array_size, col, concat, lit, size, split

from reelmart.functions import documents, engagement, paths, times, urls
from tests.made_up import parse_utc


@pytest.fixture
def check(large_spark):
    """Return a helper that asserts an expression over the `text` column maps each input to its expected value."""

    def assert_expression_values(expression, expected: dict):
        input_df = large_spark.createDataFrame(
            [(text,) for text in expected], "text string"
        )
        actual = input_df.select("text", expression.alias("value")).toArrow()
        assert (
            dict(zip(actual["text"].to_pylist(), actual["value"].to_pylist()))
            == expected
        )

    return assert_expression_values


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid_dates = [
        "2026-02-29",
        "2026-3-1",
        "2026",
        " 2026-03-01",
        "2026-03-01\n",
        "2026-03-01T",
        "0000-01-01",
        "",
        None,
    ]
    check(
        times.parse_date("text"),
        {"2028-02-29": date(2028, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_parse_timestamp_defaults_to_utc_without_offset(check):
    valid_timestamps = {
        "2026-03-10T23:30:00": parse_utc("2026-03-10T23:30"),
        "2026-03-10T23:30:00.25Z": parse_utc("2026-03-10T23:30:00.250"),
        "2026-03-10T23:30:00-05:00": parse_utc("2026-03-11T04:30"),
    }
    invalid_timestamps = [
        "2026-03-10",
        "2026-03-10 23:30:00",
        "2026-03-10T24:30:00Z",
        "2026-03-10T23:30:00EST",
        "now",
        None,
    ]
    check(
        times.parse_timestamp("text"),
        valid_timestamps | dict.fromkeys(invalid_timestamps),
    )


def test_local_date_ignores_offset_and_utc_date_applies_it(check):
    late_evening = "2026-03-10T23:30:00-05:00"
    check(
        times.parse_local_date("text"),
        {late_evening: date(2026, 3, 10), "2026-03-10 junk": date(2026, 3, 10)},
    )
    check(
        times.to_utc_date(times.parse_timestamp("text")),
        {late_evening: date(2026, 3, 11), "1969-12-31T23:59:59Z": date(1969, 12, 31)},
    )


def test_hour_of_week_starts_on_monday_utc(check):
    check(
        times.utc_hour_of_week(times.parse_timestamp("text")),
        {"2026-03-09T00:59:00Z": 0, "2026-03-09T00:59:00+01:00": 167},
    )


def test_extract_channel_returns_highest_priority_match(check):
    unknown_cases = dict.fromkeys(["Face book", "", None], "Unknown")
    check(
        engagement.extract_channel("text"),
        {"youtube, FACEBOOK": "Facebook", "myYouTube": "YouTube"} | unknown_cases,
    )


def test_extract_creative_removes_channel_from_title(check):
    check(
        engagement.extract_creative("text"),
        {" Gap  Facebook Ad": "gap ad", "GapYOUTUBEad": "gap ad"},
    )


def test_play_rate_rounds_half_away_from_zero_and_is_null_for_zero_loads(check):
    rate = engagement.play_rate(lit(1), col("text").cast("int"))
    check(rate, {"32": 0.0313, "-32": -0.0313, "0": None, None: None})


def test_extracts_url_components(check):
    url = "HTTPS://Shop.example:443/A?x_id=no&id=One&id=two#top?id=three"
    check(
        urls.extract_host("text"),
        {url: "shop.example", "ftp://shop.example": "(none)", None: "(none)"},
    )
    check(
        urls.strip_query_and_fragment("text"),
        {url: "HTTPS://Shop.example:443/A", "a#b?c": "a", None: None},
    )
    check(
        urls.extract_query_parameter("text", "id"),
        {url: "one", "a#?id=1": "(none)", "a?id=&id=2": "(none)"},
    )


def test_media_id_round_trips_through_partition_path(large_spark):
    video_ids = [
        "0123",
        "a/b",
        "a%2Fb",
        "../up",
        "media_id=x",
        "x/date=2020-01-01",
        "é 😀",
    ]
    input_df = large_spark.createDataFrame(
        [(video_id, date(2026, 4, 1)) for video_id in video_ids],
        "media_id string, date date",
    )
    paths_df = input_df.select(
        concat(paths.day_folder(lit("events")), lit("/events.json")).alias("file_path")
    )
    parsed_df = paths_df.select(
        paths.decode_folder_media_id(),
        paths.extract_folder_date(),
        size(split("file_path", "/")),
    )
    assert parsed_df.collect() == [
        (video_id, date(2026, 4, 1), 4) for video_id in video_ids
    ]


def test_parse_records_accepts_only_object_or_array_of_objects(check):
    # The corrupt payloads are synthetic test data.
    corrupt_payloads = [
        "",
        " ",
        "[{}",
        "<html>",
        "1",
        '"a"',
        "null",
        "[1]",
        "[null]",
        "[[{}]]",
        "{} {}",
        "[] x",
        "{'a': 1}",
    ]
    corrupt_payloads += [
        '[{"event_key":"1"}],"next_page":2',
        '[],"total":0',
        '[],"records":[]',
        "{},{}",
        '{}],"x":[',
        "[]}} x",
        "[{},]",
    ]
    valid_payloads = {"{}": 1, "\n []": 0, '[{"a": [1]},\n{}]\n': 2}
    check(
        array_size(documents.parse_records("text")),
        valid_payloads | dict.fromkeys([*corrupt_payloads, '{"a": NaN}', None]),
    )

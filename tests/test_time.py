"""Tests for timestamp parsing, rounding and filtering."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodgrid.defaults import DAY, FOUR_HOURS, GRACE, MINUTE, QUARTER_HOUR
from moodgrid.functions.time import (
    EPOCH,
    is_late,
    parse_time,
    since,
    time_ceil,
    time_floor,
)
from tests.rows import at, make_post, values

TIMESTAMP_FORMAT_CASES = {
    "2023-10-17T00:15:00.000Z": at("00:15"),
    "2023-10-17 00:15:00": at("00:15"),
    "2023-10-17T02:15:00+02:00": at("00:15"),
    "2023-10-16T18:45:00.5-05:30": at("00:15:00.5"),
    "2023-10-16T23:45:00-00:30": at("00:15"),
    "2023-03-26T02:30:00": at("03-26 02:30"),
    "2024-02-29T00:00:00.000001": datetime(2024, 2, 29, microsecond=1),
    "2023-02-29T00:00:00": None,
    "2023-10-17T24:00:00": None,
    "2023-10-17T00:15": None,
    "2023-10-17T00:15:00.": None,
    "2023-10-17T00:15:00+0200": None,
    "2023-10-17T00:15:00z": None,
    "2023-10-17 00:15:00 ": None,
    "2023-10-17": None,
    "now": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_time_accepts_only_supported_formats(make, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    input_df = make.table(
        "text string", *((text,) for text in TIMESTAMP_FORMAT_CASES)
    ).repartition(2)
    assert (
        dict(input_df.select("text", parse_time("text")).collect())
        == TIMESTAMP_FORMAT_CASES
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), min_size=1),
    st.sampled_from([MINUTE, QUARTER_HOUR, FOUR_HOURS, DAY, timedelta(minutes=7)]),
)
def test_time_floor_and_ceil_align_to_epoch(make, timestamps, period):
    input_df = make.table(
        "t timestamp_ntz", *((timestamp,) for timestamp in timestamps)
    )
    for timestamp, floor, ceiling in input_df.select(
        "t", time_floor("t", period), time_ceil("t", period)
    ).collect():
        assert floor == timestamp - (timestamp - EPOCH) % period
        assert ceiling == (timestamp if floor == timestamp else floor + period)


def test_time_floor_requires_positive_period(spark):
    with pytest.raises(ValueError, match="positive"):
        time_floor("t", timedelta(0))


def test_since_converts_timezone_aware_cutoff_to_utc(make):
    cutoff = datetime(2023, 10, 17, 3, tzinfo=timezone(timedelta(hours=2)))
    assert values(
        make.posts(make_post("00:59"), make_post("01:00")).filter(since(cutoff)),
        "__time",
    ) == [at("01:00")]


def test_post_is_late_only_after_grace_period(make):
    posts = make.posts(
        make_post("00:14", ingested_at=at("00:20")),
        make_post("00:14", ingested_at=at("00:20:00.000001")),
    )
    assert values(posts.filter(is_late(QUARTER_HOUR, GRACE)), "ingested_at") == [
        at("00:20:00.000001")
    ]

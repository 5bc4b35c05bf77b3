"""Tests for building and profiling features from a rollup, with hand-computed expected values."""

from dataclasses import replace

import pytest

from moodgrid import presets
from moodgrid.analytics import profile, rollup_quality
from moodgrid.defaults import FOUR_HOURS, MINUTE
from moodgrid.operators.cells import FeatureCells
from moodgrid.operators.channels import align_on_time, explode_channels
from moodgrid.operators.cleaning import filter_valid_times
from moodgrid.operators.features import (
    LEGACY_OPTIONS,
    DEFAULT_OPTIONS,
    FeatureOptions,
    build_features,
)
from moodgrid.schemas import ROLLUP_KEY, rollup_schema
from tests.compare import assert_same_rows
from tests.rows import NAN, at, get_expected_feature_columns, values


@pytest.fixture(scope="module")
def rollup(make):
    """Synthetic rollup for the watchlist domains. The last row matches no channel, so it does not extend the grid."""
    df = make.saved(
        ("2023-10-17T00:00:00.000Z", 10, "twitter.com", "social", 0.5, 2.0),
        ("2023-10-17T00:00:00.000Z", 2, "reuters.com", "news", 0.25, 0.5),
        ("2023-10-17T00:00:00.000Z", 3, "bbc.com", "news", -0.5, 1.0),
        ("2023-10-17T00:00:00.000Z", 7, "example.org", "forum", 1.0, 4.0),
        ("2023-10-17T00:15:00.000Z", 1, "decrypt.co", "blog", 0.75, 0.25),
        ("2023-10-17T00:45:00.000Z", 4, "reddit.com", "social", -0.25, 1.0),
        ("2023-10-17T00:45:00.000Z", 1, "cointelegraph.com", "news", 1.0, 0.5),
        ("2023-10-17T01:30:00.000Z", 9, "example.org", "forum", 0.0, 0.0),
    )
    return df.select(*ROLLUP_KEY, "volume", "sentiment", "sum_emotion_joy")


def build_watchlist_features(rollup, options=DEFAULT_OPTIONS, **overrides):
    rules = presets.watchlist_channel_rules(
        rollup.sparkSession, legacy=options is LEGACY_OPTIONS
    )
    return build_features(
        rollup,
        rules,
        replace(options, channels=presets.WATCHLIST_CHANNELS, **overrides),
    )


def collect_nonzero_channels(features) -> list[tuple]:
    """Return each window's time, (volume, sentiment, joy) per channel and total volume, omitting all-zero channels."""
    windows = []
    for row in sorted(features.collect()):
        metrics = ("volume", "sentiment", "sum_emotion_joy")
        by_channel = {
            name: tuple(row[f"{name}_{metric}"] for metric in metrics)
            for name in presets.WATCHLIST_CHANNELS
        }
        windows.append(
            (
                row["__time"],
                {
                    name: stats
                    for name, stats in by_channel.items()
                    if stats != (0, 0, 0)
                },
                row.total_volume,
            )
        )
    return windows


EXPECTED_LAST_WINDOW = (
    at("00:45"),
    {"reddit": (4, -0.25, 1.0), "news": (1, 1.0, 0.5), "crypto": (1, 1.0, 0.5)},
    6,
)


def test_each_row_counts_once_per_channel(rollup):
    assert collect_nonzero_channels(build_watchlist_features(rollup)) == [
        (
            at("00:00"),
            {
                "twitter": (10, 0.5, 2.0),
                "news": (5, -0.2, 1.5),
                "financial": (2, 0.25, 0.5),
            },
            17,
        ),
        (at("00:15"), {"crypto": (1, 0.75, 0.25)}, 1),
        (at("00:30"), {}, 0),
        EXPECTED_LAST_WINDOW,
    ]


def test_legacy_features_reproduce_join_fanout(rollup):
    assert collect_nonzero_channels(
        build_watchlist_features(rollup, LEGACY_OPTIONS)
    ) == [
        (
            at("00:00"),
            {
                "twitter": (20, 1.0, 4.0),
                "news": (5, -0.25, 1.5),
                "financial": (4, 0.5, 1.0),
            },
            29,
        ),
        (at("00:15"), {}, 0),
        (at("00:30"), {}, 0),
        EXPECTED_LAST_WINDOW,
    ]


def test_many_null_timestamps_do_not_overflow_legacy_features(make):
    domains = (
        "twitter.com",
        "reddit.com",
        "youtube.com",
        "4channel.org",
        "ft.com",
        "nulltx.com",
    )
    null_time_df = make.saved(
        *((None, 1, domain, "news") for domain in domains for _ in range(2000))
    )
    saved_df = null_time_df.union(make.saved(("2023-10-17 00:00:00", 3, "twitter.com")))
    assert values(
        build_watchlist_features(saved_df, LEGACY_OPTIONS), "total_volume"
    ) == [3]


def test_channel_outer_join_fans_out_rows(spark, rollup):
    df = explode_channels(
        filter_valid_times(rollup), presets.watchlist_channel_rules(spark)
    )
    joined_df = align_on_time(
        {name: df.filter(df.channel == name) for name in ("twitter", "4chan", "news")}
    )
    assert values(
        joined_df, "__time", "twitter_volume", "4chan_volume", "news_volume"
    ) == [
        (at("00:00"), 10, None, 2),
        (at("00:00"), 10, None, 3),
        (at("00:45"), None, None, 1),
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (DEFAULT_OPTIONS, (10, 6, 0.0, 0.875, 24)),
        (LEGACY_OPTIONS, (20, 6, 0.75, 1.0, 35)),
    ],
)
def test_resamples_to_four_hour_windows(rollup, options, expected):
    columns = (
        "twitter_volume",
        "news_volume",
        "news_sentiment",
        "crypto_sentiment",
        "total_volume",
    )
    assert values(
        build_watchlist_features(rollup, options, period=FOUR_HOURS), *columns
    ) == [expected]


def test_interpolation_fills_means_but_not_totals(rollup):
    rows = sorted(build_watchlist_features(rollup, interpolate_means=True).collect())
    assert [row.news_sentiment for row in rows] == pytest.approx([-0.2, 0.2, 0.6, 1.0])
    assert [row.twitter_sentiment for row in rows] == [0.5] * 4
    assert [row.crypto_sentiment for row in rows] == [0.0, 0.75, 0.875, 1.0]
    assert [row.news_volume for row in rows] == [5, 0, 0, 1]


@pytest.mark.parametrize(("emotion_means", "width"), [(False, 184), (True, 352)])
def test_empty_input_produces_full_feature_schema(make, emotion_means, width):
    features = build_watchlist_features(make.table(rollup_schema(emotion_means)))
    assert len(features.columns) == 1 + width
    stats = ("avg", "sum") if emotion_means else ("sum",)
    assert features.columns[1:] == get_expected_feature_columns(
        presets.WATCHLIST_CHANNELS, stats
    )
    assert all(
        dtype == ("bigint" if name.endswith("volume") else "double")
        for name, dtype in features.dtypes[2:]
    )


@pytest.mark.parametrize("channels", [(), ("news", "news"), ("total",)])
def test_rejects_empty_duplicate_or_reserved_channels(channels):
    with pytest.raises(ValueError, match="channel"):
        FeatureOptions(channels=channels)


def test_zero_columns_reports_channels_without_data(rollup):
    expected_columns = [
        f"{channel}_{metric}"
        for channel in ("4chan", "youtube")
        for metric in ("sentiment", "sum_emotion_joy", "volume")
    ]
    assert values(
        profile.zero_columns(FeatureCells.of_table(build_watchlist_features(rollup)))
    ) == [("a", name, 4, 4, True) for name in expected_columns]


def test_rollup_profile_matches_feature_table_profile(spark, rollup):
    options = replace(DEFAULT_OPTIONS, channels=presets.WATCHLIST_CHANNELS)
    rollup_cells = FeatureCells.of_rollup(
        rollup, presets.watchlist_channel_rules(spark), options
    )
    table_cells = FeatureCells.of_table(build_watchlist_features(rollup))
    for report in (profile.describe_features, profile.family_coverage):
        assert_same_rows(report(rollup_cells), report(table_cells))


def make_feature_cells(make, *columns: list):
    schema = ", ".join(
        [
            "asset string",
            "__time timestamp_ntz",
            *(f"m{n} double" for n in range(len(columns))),
        ]
    )
    rows = [
        ("a", at("00:00") + n * MINUTE, *row) for n, row in enumerate(zip(*columns))
    ]
    return FeatureCells.of_table(make.table(schema, *rows))


def test_zero_threshold_is_exclusive_and_optionally_counts_nulls(make):
    cells = make_feature_cells(make, [0.0] * 9 + [1.0], [0.0] * 8 + [None, NAN])
    assert values(profile.zero_columns(cells, 0.9)) == []
    assert values(
        profile.zero_columns(cells, 0.9, count_nulls=True), "column_name"
    ) == ["m1"]


def test_quartiles_are_interpolated(make):
    cells = make_feature_cells(
        make,
        [1.0, 2.0, 3.0, 10.0],
        [None, 7.0, NAN, None],
        [None] * 4,
        [0.1, 0.1, 0.1, None],
    )
    assert [row[2:] for row in values(profile.describe_features(cells))] == [
        (4, 4.0, pytest.approx(4.082483), 1.0, 1.75, 2.5, 4.75, 10.0),
        (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        (0, *[None] * 7),
        (3, pytest.approx(0.1), 0.0, *[0.1] * 5),
    ]


def test_invalid_rows_list_all_validation_errors(make):
    saved_df = make.saved(
        ("2023-10-17 00:00:00", 1, None, "news", 0.5),
        ("2023-10-17T02:00:00+02:00", 2, None, "news", 0.5),
        ("2023-10-17 00:00:00", 3, "", "news", 0.5),
        ("2023-10-17 00:01:00", 0, "a", "news", NAN),
        ("soon", 4, "a", "news", 0.5),
        (None, 5, "a", "news", 0.5),
    )
    assert values(rollup_quality.invalid_rows(saved_df), "volume", "faults") == [
        (0, ["off_step", "bad_volume", "no_sentiment"]),
        (1, ["repeated"]),
        (2, ["repeated"]),
        (4, ["bad_time"]),
        (5, ["bad_time"]),
    ]

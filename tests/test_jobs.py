"""Tests for batch job output files, failure recovery and reruns."""

import csv
from pathlib import Path

import pytest

from moodgrid.operators.channels import explode_channels
from moodgrid.operators.matching import match_posts, disable_keywords
from moodgrid.plans import corrections, features, ingestion, upserts
from moodgrid.plans.extraction import extract_rollups, read_rollups, run_extraction
from moodgrid.plans.prices import export_price_bars
from moodgrid.schemas import ROLLUP_COLUMNS
from moodgrid.sources.asset_folders import AssetFolder
from moodgrid.sources.tables import InputTables
from moodgrid.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.rows import NAN, at, get_expected_feature_columns, make_post, values


class Stopped(Exception):
    """Raised to simulate a killed job."""


def list_csv_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*.csv"))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def two_assets(make):
    return make.rules(a=(["1"], None), b=(["1"], None), silent=(["2"], None))


def test_extraction_skips_completed_assets_unless_overwriting(
    spark, make, two_assets, tmp_path
):
    output = AssetFolder(spark, str(tmp_path))
    run_extraction(make.posts(make_post()), make.rules(), output)
    (first_file,) = list_csv_files(tmp_path)
    assert first_file.read_text().splitlines()[0] == ",".join(ROLLUP_COLUMNS[1:])

    posts = make.posts(make_post(), make_post())
    assert run_extraction(posts, two_assets, output) == {"a"}
    assert values(read_rollups(output), "asset", "volume") == [("a", 1), ("b", 2)]
    written_files = list_csv_files(tmp_path)
    assert run_extraction(posts, two_assets, output) == {"a", "b"}
    assert list_csv_files(tmp_path) == written_files and first_file in written_files

    run_extraction(posts, two_assets, output, skip_existing=False)
    assert values(read_rollups(output), "asset", "volume") == [("a", 2), ("b", 2)]


def test_overwrite_removes_stale_output_for_unmatched_asset(
    spark, make, two_assets, tmp_path
):
    output = AssetFolder(spark, str(tmp_path / "rollups"))
    run_extraction(make.posts(make_post()), two_assets, output)
    (tmp_path / "rollups" / "a.csv").write_text("an older single file")
    run_extraction(
        make.posts(make_post()),
        make.rules(a=(["9"], None)),
        output,
        skip_existing=False,
    )
    assert values(read_rollups(output), "asset") == ["b"]
    assert len(list_csv_files(tmp_path / "rollups" / "_superseded")) == 2


def test_interrupted_asset_is_extracted_again(spark, make, two_assets, tmp_path):
    output = AssetFolder(spark, str(tmp_path))
    run_extraction(make.posts(make_post()), make.rules(), output)
    with pytest.raises(Stopped), output.guarded_run({"a"}):
        output.write(
            extract_rollups(make.posts(make_post()), make.rules(b=(["1"], None)))
        )
        raise Stopped
    assert run_extraction(make.posts(make_post(), make_post()), two_assets, output) == {
        "a"
    }
    assert values(read_rollups(output), "asset", "volume") == [("a", 1), ("b", 2)]


def test_feature_files_are_wide_and_sorted_by_time(spark, make, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    saved_df = make.saved(
        ("2023-11-16 00:00:00", 1, "a.example"),
        ("never", 1),
        ("2023-10-17 00:00:00", 2, "a.example"),
    )
    result = features.write_features(
        saved_df, make.channel_rules(), AssetFolder(spark, str(tmp_path))
    )
    assert result.unreadable_rows == 1
    assert AssetFolder(spark, str(tmp_path)).reports().latest == {"unreadable_rows": 1}
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in list_csv_files(tmp_path)
    ]
    assert len(parts) > 1 and all(
        part[0] == get_expected_feature_columns() for part in parts
    )
    timestamps = [row[0] for part in parts for row in part[1:]]
    assert timestamps == sorted(set(timestamps)) and len(timestamps) == 30 * 96 + 1


def test_allowlist_leaves_other_assets_unchanged(spark, make, tmp_path):
    output = AssetFolder(spark, str(tmp_path))

    def rebuild(volume, assets, domain="a.example"):
        row = ("2023-10-17 00:00:00", volume, domain)
        saved_df = (
            make.saved(row)
            .union(make.saved(row, asset="b"))
            .select(*ROLLUP_COLUMNS[:6])
        )
        result = features.write_features(
            saved_df, make.channel_rules(), output, assets=assets
        )
        return values(result.features, "asset", "total_volume")

    assert rebuild(1, None) == [("a", 1), ("b", 1)]
    excluded_asset_files = list_csv_files(tmp_path / "asset=a")
    assert rebuild(2, ["b", "without input"]) == [("b", 2)]
    assert rebuild(3, []) == []
    assert values(features.read_features(output), "asset", "total_volume") == [
        ("a", 1),
        ("b", 2),
    ]
    assert rebuild(4, ["b"], domain="feeds no channel") == []
    assert values(features.read_features(output), "asset", "total_volume") == [("a", 1)]
    assert list_csv_files(tmp_path / "asset=a") == excluded_asset_files
    assert rebuild(5, None, domain="feeds no channel") == []


def test_missing_rollup_folder_produces_no_features(spark, make, tmp_path):
    rollups, output = (
        AssetFolder(spark, str(tmp_path / name)) for name in ("missing", "features")
    )
    assert (
        features.run_feature_job(rollups, make.channel_rules(), output).features.count()
        == 0
    )
    with pytest.raises(ValueError, match="overwrite the rollups"):
        features.run_feature_job(rollups, make.channel_rules(), rollups)


def test_reads_files_written_by_pandas(spark, make, tmp_path):
    (tmp_path / "raw").mkdir()
    saved_df = make.saved(
        ("2023-10-17T00:00:00.000Z", 2, "a.example", None, None, 0.5)
    ).drop("asset")
    saved_df.toPandas().to_csv(tmp_path / "raw" / "2222.csv", index=False)
    rollups = AssetFolder(spark, str(tmp_path / "raw"))
    output = AssetFolder(spark, str(tmp_path / "new"), "parquet")
    features.run_feature_job(rollups, make.channel_rules(), output)
    assert values(
        features.read_features(output),
        "asset",
        "microblog_sum_emotion_joy",
        "total_volume",
    ) == [
        ("2222", 0.5, 2),
    ]

    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.csv").write_text(
        "__time,4chan_volume\n2023-10-17 00:00:00+00:00,3.0\n"
    )
    assert values(
        features.read_features(AssetFolder(spark, str(tmp_path / "old")))
    ) == [("a", at("00:00"), 3.0)]


def test_missing_feature_folder_produces_empty_profile(spark, tmp_path):
    features.write_profiles(
        AssetFolder(spark, str(tmp_path / "missing")), str(tmp_path / "profile")
    )
    assert list_csv_files(tmp_path) == []


def test_restart_after_extraction_reuses_rollups(make, tmp_path, monkeypatch):
    def run_pipeline(*posts):
        result = features.run_posts_to_features(
            make.posts(*posts), make.rules(), make.channel_rules(), str(tmp_path)
        )
        return values(result.features, "total_volume")

    def simulate_failure(*args, **kwargs):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(features, "write_features", simulate_failure)
        run_pipeline(make_post())
    assert run_pipeline(make_post(), make_post()) == [1]
    assert run_pipeline(make_post(), make_post()) == [2]


def test_price_export_counts_invalid_rows(spark, make, tmp_path):
    invalid_rows = [
        ("00:00", None, 1.0),
        ("10-16 00:00", "a", 1.0),
        *(("00:00", "a", value) for value in (None, NAN, 0.0)),
    ]
    prices = make.prices(("00:01", "a", 2.0), ("00:00", "other", 1.0), *invalid_rows)
    result = export_price_bars(prices, make.rules(), AssetFolder(spark, str(tmp_path)))
    assert (result.bars.count(), result.unusable_rows) == (1, 5)


def test_reload_overwrites_only_its_own_partitions(spark, make, tmp_path):
    monday_posts = make.posts(make_post(post_id=1), make_post(post_id=2, domain=""))
    ingestion.ingest_posts(monday_posts, str(tmp_path), "monday")
    ingestion.ingest_posts(make.posts(make_post(post_id=3)), str(tmp_path), "tuesday")
    reload_result = ingestion.ingest_posts(monday_posts, str(tmp_path), "monday")
    assert values(reload_result.accepted, "post_id") == [1]
    assert values(spark.read.parquet(str(tmp_path / "zone=accepted")), "post_id") == [
        1,
        3,
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "zone=quarantine")), "post_id", "verdict"
    ) == [(2, "no_source")]


def test_reload_removes_corrected_post_from_quarantine(spark, make, tmp_path):
    for load_id, domain in [
        ("day 1", ""),
        ("day-1", ""),
        ("day 1", "repaired.example"),
    ]:
        ingestion.ingest_posts(
            make.posts(make_post(domain=domain)), str(tmp_path), load_id
        )
    assert values(spark.read.parquet(str(tmp_path)), "load", "zone") == [
        ("day 1", "accepted"),
        ("day-1", "quarantine"),
    ]


def test_redelivery_can_move_post_to_another_day(make, table):
    upserts.upsert_posts(
        table, make.posts(make_post(), make_post("10-20 00:00", post_id=2)), 0
    )
    rescored_df = make.posts(make_post("10-18 00:00", emotion_joy=0.25))
    upserts.upsert_posts(table, rescored_df, 1)
    upserts.upsert_posts(table, rescored_df, 1)
    assert values(
        table.read(),
        "post_id",
        "__time",
        "emotion_joy",
        "n_deliveries",
        "first_ingested_at",
    ) == [
        (1, at("10-18 00:00"), 0.25, 2, at("00:00")),
        (2, at("10-20 00:00"), None, 1, at("10-20 00:00")),
    ]


def test_replaying_old_responses_is_a_noop(spark, awkward_dir, table):
    responses = InputTables(spark, awkward_dir).query_responses
    upserts.upsert_responses(table, responses)
    before_df = table.read()
    upserts.upsert_responses(table, responses.where("fetched_at < '2023-10-30'"))
    assert_same_rows(table.read(), before_df)


def test_archive_merge_is_idempotent(spark, make, table, tmp_path):
    source = ("a.example", "social")
    saved_df = make.saved(
        ("2023-10-17 00:00:00", 7, *source, 0.1),
        ("2023-10-14 00:00:00", 8, *source, 0.2),
        ("never", 9),
    )
    for _ in range(2):
        upserts.initialize_archive(table, saved_df, str(tmp_path / "quarantine"))
        upserts.merge_into_archive(
            table, extract_rollups(make.posts(make_post(sentiment=None)), make.rules())
        )
        assert values(table.read(), "volume", "sentiment", "outcome") == [
            (1, None, "updated"),
            (8, 0.2, "kept"),
        ]
    assert values(
        spark.read.parquet(str(tmp_path / "quarantine")), "__time", "reason"
    ) == [("never", "bad_time")]


def test_refresh_counts_each_ingested_row_exactly_once(spark, make, tmp_path):
    posts = make.posts(
        make_post(sentiment=1.0),
        make_post(sentiment=None),
        make_post(sentiment=0.0, ingested_at=at("10-20 00:00")),
    )
    for until in (at("10-20 00:00"), at("10-20 00:00"), at("10-18 00:00"), None, None):
        table = VersionedTable(spark, str(tmp_path))
        upserts.refresh_rollups(table, posts, make.rules(), until)
    assert values(
        upserts.read_refreshed_rollups(table), "volume", "sentiment", "n_batches"
    ) == [(3, 0.5, 2)]
    assert table.version == 2


def test_backfill_applies_new_keyword_rules(make, table, tmp_path):
    rules = make.rules(a=(["1"], ["x"]), plain=(["1"], None), wordy=(None, ["x"]))
    posts = make.posts(
        make_post(), make_post(topics=None, top_keywords=["x"]), make_post("01:00")
    )
    table.commit(extract_rollups(posts, disable_keywords(rules)))
    for _ in range(2):
        changes = corrections.backfill_keywords(
            table, posts, rules, str(tmp_path / "log")
        )
        assert values(changes, "asset", "old_volume", "volume") == [
            ("a", 1, 2),
            ("wordy", 0, 1),
        ]
        assert values(table.read(), "asset", "volume") == [
            ("a", 1),
            ("a", 2),
            ("plain", 1),
            ("plain", 1),
            ("wordy", 1),
        ]


def test_restatement_is_logged_once(spark, make, table, tmp_path):
    posts = make.posts(
        make_post(sentiment=1.0),
        make_post(sentiment=0.0, ingested_at=at("09:00")),
        make_post("01:00"),
    )
    channel_df = explode_channels(
        match_posts(posts, make.rules()), make.channel_rules()
    )
    log_dir = str(tmp_path / "log")
    corrections.publish_on_time_features(table, channel_df)
    assert [
        corrections.restate_features(table, channel_df, log_dir).count()
        for _ in range(2)
    ] == [1, 0]
    assert values(table.read(), "__time", "volume", "sentiment") == [
        (at("00:00"), 2, 0.5),
        (at("01:00"), 1, 0.5),
    ]
    assert values(
        spark.read.parquet(log_dir), "old_volume", "old_sentiment", "volume"
    ) == [(1, 1.0, 2)]

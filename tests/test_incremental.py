"""Tests that incremental jobs aggregate and write only the rows affected by a late-arriving record."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moodgrid.defaults import HOUR
from moodgrid.operators.channels import explode_channels
from moodgrid.operators.matching import match_posts
from moodgrid.plans import corrections, upserts
from moodgrid.sources.versioned import VersionedTable
from moodgrid.streaming import episodes, prices
from moodgrid.streaming.rollups import RollupStream
from tests.rows import at, make_post, values

N_HOURS = 240
LATE_POST = make_post("10-18 05:10", post_id=29, ingested_at=at("11-01 00:00"))


@pytest.fixture(scope="module")
def history(make):
    return make.posts(
        *(make_post(at("00:00") + n * HOUR, post_id=n) for n in range(N_HOURS))
    )


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that patches a function to record the input row count of each subsequent call."""

    def spy_on(module, name: str) -> list[int]:
        counts, original = [], getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args: counts.append(df.count()) or original(df, *args),
        )
        return counts

    return spy_on


def count_second_commit_rows(table_dir: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in table_dir.glob("data/2-*/*/*.parquet")
    )


def test_rollup_stream_writes_only_affected_rows(make, history, tmp_path):
    job = RollupStream(make.rules(), str(tmp_path))
    job.apply(history, 0)
    job.apply(make.posts(LATE_POST), 1)
    assert count_second_commit_rows(tmp_path / "rollups") == 1
    assert values(job.result(), "volume") == [1] * (N_HOURS - 1) + [2]


def test_refresh_writes_only_affected_rows(spark, make, history, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    upserts.refresh_rollups(table, history, make.rules())
    upserts.refresh_rollups(table, history.union(make.posts(LATE_POST)), make.rules())
    assert count_second_commit_rows(tmp_path) == 1
    assert values(table.read(), "n_batches") == [1] * (N_HOURS - 1) + [2]


def test_price_stream_recomputes_only_affected_bars(
    spark, make, history, tmp_path, rows_given_to
):
    job = prices.PriceBarStream(spark, str(tmp_path))
    job.apply(
        history.selectExpr(
            "__time", "explode(array('t', 'u')) AS token", "1D AS value"
        ),
        0,
    )
    input_counts = rows_given_to(prices, "price_bars")
    job.apply(make.prices(("10-18 05:10", "t", 2.0)), 1)
    assert input_counts == [2]
    assert [
        count_second_commit_rows(tmp_path / name) for name in ("prices", "bars")
    ] == [1, 1]
    assert values(job.result(), "close_value") == [1.0] * (2 * N_HOURS - 1) + [2.0]


def test_episode_stream_merges_only_affected_episodes(
    make, history, tmp_path, rows_given_to
):
    job = episodes.EpisodeStream(make.rules(), str(tmp_path))
    job.apply(history, 0)
    input_counts = rows_given_to(episodes, "fuse_episodes")
    job.apply(make.posts(LATE_POST), 1)
    assert (input_counts, count_second_commit_rows(tmp_path / "episodes")) == ([2], 2)
    assert values(job.result(), "volume") == [1] * (N_HOURS - 1) + [2]


def test_upsert_rewrites_only_redelivered_posts(
    spark, make, history, tmp_path, rows_given_to
):
    table = VersionedTable(spark, str(tmp_path))
    upserts.upsert_posts(table, history, 0)
    input_counts = rows_given_to(upserts, "_current_posts")
    upserts.upsert_posts(table, make.posts(LATE_POST), 1)
    assert (input_counts, count_second_commit_rows(tmp_path)) == ([2], 2)
    assert values(table.read(), "n_deliveries") == [1] * (N_HOURS - 1) + [2]


def test_upsert_skips_aggregation_for_posts_delivered_once(
    spark, make, history, tmp_path, rows_given_to
):
    table = VersionedTable(spark, str(tmp_path))
    input_counts = rows_given_to(upserts, "_current_posts")
    upserts.upsert_posts(
        table, history.filter("post_id < 100").union(make.posts(LATE_POST)), 0
    )
    upserts.upsert_posts(
        table, history.filter("post_id >= 100").union(make.posts(LATE_POST)), 1
    )
    assert input_counts == [2, 2]
    assert values(table.read(), "n_deliveries") == [1] * (N_HOURS - 1) + [3]


def test_restatement_recomputes_only_affected_rows(
    spark, make, history, tmp_path, rows_given_to
):
    table = VersionedTable(spark, str(tmp_path))
    posts = history.union(make.posts(LATE_POST))
    channel_df = explode_channels(
        match_posts(posts, make.rules()), make.channel_rules()
    )
    corrections.publish_on_time_features(table, channel_df)
    input_counts = rows_given_to(corrections, "_channel_features")
    for arrived_from in (None, at("11-02 00:00")):
        corrections.restate_features(
            table, channel_df, str(tmp_path / "log"), arrived_from=arrived_from
        )
    assert (input_counts, count_second_commit_rows(tmp_path)) == ([2, 0], 1)

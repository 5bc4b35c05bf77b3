"""Tests for streaming jobs across micro-batches, failures and restarts."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from moodgrid.queries.streams_sql import SOURCE_ARRIVALS
from moodgrid.sources.asset_folders import CSV_WRITE_OPTIONS
from moodgrid.sources.files import Journal
from moodgrid.sources.tables import InputTables
from moodgrid.streaming.arrivals import ArrivalStream
from moodgrid.streaming.closing import FinalizedWindowStream, SentimentAlertStream
from moodgrid.streaming.episodes import EpisodeStream
from moodgrid.streaming.job import read_file_stream
from moodgrid.streaming.prices import PriceBarStream, SentimentPriceStream
from moodgrid.streaming.replay import (
    ReplaySource,
    assign_batches_by_time,
    replay,
    assign_shuffled_batches,
)
from moodgrid.streaming.rollups import (
    ChannelFeatureStream,
    DistinctPostStream,
    RollupStream,
)
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, make_post, values


class Stopped(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_after_each_change(monkeypatch):
    """Simulate a worst-case crash: after each table commit, but before Spark checkpoints the batch."""
    original_add = Journal.add

    def add_and_crash(journal, entry):
        original_add(journal, entry)
        raise Stopped

    monkeypatch.setattr(Journal, "add", add_and_crash)


def run_with_restarts(func, *args):
    """Call ``func`` and retry after each simulated crash, as a process supervisor would."""
    for _ in range(5):
        try:
            return func(*args)
        except Stopped:
            continue
    pytest.fail("The action changes a table every time that it is repeated")


def test_replayed_batch_is_counted_exactly_once_after_restart(
    make, tmp_path, stop_after_each_change
):
    posts = make.posts(
        make_post(sentiment=1.0),
        make_post(sentiment=0.0, ingested_at=at("10-25 00:00")),
    )
    source = ReplaySource(
        posts, assign_batches_by_time("ingested_at", [at("10-20 00:00")])
    )
    while source.waiting:
        source.deliver()
        with pytest.raises(StreamingQueryException, match="Stopped"):
            RollupStream(make.rules(), str(tmp_path)).start(
                source.stream
            ).awaitTermination()
        RollupStream(make.rules(), str(tmp_path)).start(
            source.stream
        ).awaitTermination()
    assert values(
        RollupStream(make.rules(), str(tmp_path)).result(), "volume", "sentiment"
    ) == [(2, 0.5)]


def test_running_stream_ingests_csv_files(spark, make, tmp_path):
    input_dir = str(tmp_path / "inbox")
    saved_rollups = make.saved(
        ("2023-10-17T02:15:00+02:00", 3, "a.example", "news", 0.5),
        ("never", 9, "a.example"),
    )
    saved_rollups.write.options(**CSV_WRITE_OPTIONS).csv(input_dir)
    job = ChannelFeatureStream(make.channel_rules(), str(tmp_path / "job"))
    query = job.start(
        read_file_stream(spark, input_dir, saved_rollups.schema, "csv"),
        every=timedelta(seconds=0.5),
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(job.result(), "__time", "microblog_volume", "total_volume") == [
        (at("00:00"), 3, 6)
    ]


def test_empty_stream_returns_empty_result(make, tmp_path):
    job = FinalizedWindowStream(make.rules(), str(tmp_path))
    replay(job, ReplaySource(make.posts(), assign_batches_by_time("ingested_at", [])))
    job.finish()
    assert job.result().count() == 0


def test_deduplicates_posts_across_batches(make, tmp_path, stop_after_each_change):
    job = DistinctPostStream(make.rules(), str(tmp_path))
    run_with_restarts(job.apply, make.posts(make_post(), make_post()), 0)
    run_with_restarts(
        job.apply,
        make.posts(make_post(sentiment=-1.0), make_post("00:01"), make_post(post_id=2)),
        1,
    )
    assert values(job.result(), "volume", "first_time", "last_time") == [
        (3, at("00:00"), at("00:01"))
    ]


def test_channel_means_are_weighted_across_batches(
    make, tmp_path, stop_after_each_change
):
    job = ChannelFeatureStream(make.channel_rules(), str(tmp_path))
    for batch_id, (volume, sentiment) in enumerate([(3, 1.0), (1, -1.0), (4, None)]):
        run_with_restarts(
            job.apply,
            job.prepare(
                make.saved(("2023-10-17 00:15:00", volume, "x", "news", sentiment))
            ),
            batch_id,
        )
    assert values(job.result(), "news_volume", "news_sentiment", "total_volume") == [
        (8, 0.5, 8)
    ]


def test_window_is_emitted_once_and_late_posts_go_to_late_table(
    make, tmp_path, stop_after_each_change
):
    job = FinalizedWindowStream(make.rules(), str(tmp_path))
    future_dated_post = make_post("09:00", ingested_at=at("00:20"))
    run_with_restarts(job.apply, make.posts(make_post("00:01"), future_dated_post), 0)
    assert values(job.result()) == []
    run_with_restarts(
        job.apply,
        make.posts(make_post("00:02", ingested_at=at("00:20")), make_post("00:21")),
        1,
    )
    assert values(job.result(), "__time", "volume") == [(at("00:00"), 2)]
    out_of_order_post = make_post("00:04")
    run_with_restarts(
        job.apply,
        make.posts(make_post("00:03", ingested_at=at("00:22")), out_of_order_post),
        2,
    )
    run_with_restarts(job.finish)
    assert values(job.result(), "__time", "volume") == [
        (at("00:00"), 2),
        (at("00:15"), 1),
        (at("09:00"), 1),
    ]
    assert values(job.late().read(), "__time") == [at("00:03"), at("00:04")]


def test_open_alert_persists_across_restarts(make, tmp_path, stop_after_each_change):
    def make_hourly_posts(start_hour, *scores):
        return make.posts(
            *(
                make_post(f"{hour:02d}:30", sentiment=score)
                for hour, score in enumerate(scores, start_hour)
                for _ in range(3)
            )
        )

    job = SentimentAlertStream(make.rules(), str(tmp_path))
    run_with_restarts(job.apply, make_hourly_posts(0, -0.125, -0.25, -0.125), 0)
    assert values(job.result()) == [("a", at("01:00"), None, -0.25)]
    run_with_restarts(job.apply, make_hourly_posts(3, -0.75, 0.0, -0.5), 1)
    run_with_restarts(job.finish)
    assert values(job.result()) == [
        ("a", at("01:00"), at("04:00"), -0.75),
        ("a", at("05:00"), None, -0.5),
    ]
    run_with_restarts(job.apply, make_hourly_posts(2, -1.0), 2)
    assert values(job.late().read(), "__time", "sentiment") == [(at("02:30"), -1.0)] * 3


def test_arrivals_count_all_posts_across_shuffled_batches_and_restarts(
    spark, awkward_dir, tmp_path, stop_after_each_change
):
    posts = InputTables(spark, awkward_dir).posts
    job = ArrivalStream(spark, str(tmp_path))
    source = ReplaySource(posts, assign_shuffled_batches(posts, 3))
    while source.waiting:
        source.deliver()
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.start(source.stream).awaitTermination()
        job.start(source.stream).awaitTermination()
    assert_same_rows(job.result(), run_sql(SOURCE_ARRIVALS, awkward_dir))


def test_late_post_merges_episodes_across_midnight(
    make, tmp_path, stop_after_each_change
):
    job = EpisodeStream(make.rules(), str(tmp_path))
    run_with_restarts(
        job.apply,
        make.posts(
            make_post("23:40"),
            make_post("10-18 00:40"),
            make_post("10-18 01:10:00.000001"),
        ),
        0,
    )
    assert values(job.result(), "volume") == [1, 1, 1]
    run_with_restarts(job.apply, make.posts(make_post("10-18 00:10")), 1)
    assert values(job.result(), "first_time", "volume") == [
        (at("23:40"), 3),
        (at("10-18 01:10:00.000001"), 1),
    ]


def test_higher_price_at_duplicate_timestamp_updates_bar_low(
    spark, make, tmp_path, stop_after_each_change
):
    job = PriceBarStream(spark, str(tmp_path))
    run_with_restarts(
        job.apply, make.prices(("00:10", "t", 1.0), ("00:20", "t", 5.0)), 0
    )
    run_with_restarts(
        job.apply,
        make.prices(("00:10", "t", 2.0), ("00:20", "t", 4.0), ("00:05", "t", 3.0)),
        1,
    )
    assert values(job.result()) == [("t", at("00:00"), 3.0, 5.0, 2.0, 5.0, 3)]


@pytest.mark.parametrize("order", [1, -1], ids=["posts first", "prices first"])
def test_stream_join_is_independent_of_arrival_order(
    make, tmp_path, stop_after_each_change, order
):
    job = SentimentPriceStream(make.rules(), str(tmp_path))
    batches = [
        (make.posts(make_post()), make.prices()),
        (make.posts(), make.prices(("00:59", "a", 2.0), ("01:00", "a", 3.0))),
    ]
    for batch_id, streams in enumerate(batches[::order]):
        run_with_restarts(job.apply, job.prepare(*streams), batch_id)
    assert values(job.result()) == [("a", at("00:00"), 1, 0.5, 2.0)]

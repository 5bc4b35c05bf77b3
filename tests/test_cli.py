"""End-to-end CLI tests, from synthetic posts to output files."""

import pandas as pd
import pytest

from moodgrid.cli import build_parser, main
from moodgrid.defaults import DAY, FOUR_HOURS, QUARTER_HOUR
from moodgrid.schemas import CHANNEL_RULES_SCHEMA
from moodgrid.sources.versioned import VersionedTable
from tests.rows import make_post, values


def run(command: str, **options) -> None:
    main(
        [
            *command.split(),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def read_asset_partition(base_dir, asset: str) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted((base_dir / f"asset={asset}").glob("*.csv")))
    )


@pytest.fixture(scope="module")
def posts(make, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("cli") / "posts")
    old_post = make_post(
        "10-16 20:00", topics=None, top_keywords=["aramco"], domain="4channel.org"
    )
    recent_posts = [
        make_post(time, topics=["494"], domain="4channel.org")
        for time in ("00:00", "08:00")
    ]
    make.posts(old_post, *recent_posts).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("text", "period"), [("PT15M", QUARTER_HOUR), ("240min", FOUR_HOURS), ("P1D", DAY)]
)
def test_period_accepts_multiple_formats(text, period):
    assert (
        build_parser()
        .parse_args(["extract", "--posts=p", "--output=o", f"--period={text}"])
        .period
        == period
    )


def test_extract_then_features_then_profile(posts, tmp_path):
    run("extract --legacy", posts=posts, output=tmp_path / "raw")
    run(
        "features --legacy",
        input=tmp_path / "raw",
        output=tmp_path / "features",
        period="4h",
    )
    assert list(
        read_asset_partition(tmp_path / "features", "2222")["4chan_volume"]
    ) == [1, 1, 0, 1]
    run("profile", input=tmp_path / "features", output=tmp_path / "profile")
    column_counts = (
        read_asset_partition(tmp_path / "profile" / "families", "2222")
        .set_index("family")
        .n_columns
    )
    assert column_counts.to_dict() == {
        "all": 184,
        "emotion_": 168,
        "avg_": 0,
        "sum": 168,
        "sentiment": 7,
        "volume": 8,
    }


def test_run_extracts_rollups_and_builds_features(posts, tmp_path):
    run("run", posts=posts, output=tmp_path, period="4h")
    assert list(read_asset_partition(tmp_path / "features", "2222").total_volume) == [
        1,
        0,
        1,
    ]


def test_refresh_and_stream_produce_same_rollups(spark, posts, tmp_path):
    run("refresh", posts=posts, output=tmp_path / "refreshed")
    run("stream rollups", posts=posts, output=tmp_path / "streamed")
    tables = [
        VersionedTable(spark, str(tmp_path / name))
        for name in ("refreshed", "streamed/rollups")
    ]
    assert [values(table.read(), "asset", "volume") for table in tables] == [
        [("2222", 1)] * 2
    ] * 2


def test_loads_log_accepted_and_quarantined_counts(posts, tmp_path, caplog):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        "__time,volume\n2023-10-17 00:00:00,1\nnever,1\n"
    )
    run("ingest", posts=posts, output=tmp_path / "posts", load="first")
    run(
        "load-exports",
        input=tmp_path / "exports",
        output=tmp_path / "loaded",
        load="first",
    )
    assert caplog.messages[-2:] == [
        "Accepted 3 rows and quarantined 0",
        "Accepted 1 rows and quarantined 1",
    ]


def test_price_bars_use_watchlist_tokens(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        "__time,token,value\n2023-10-17 00:01:00,shiba-inu,2.0\n"
    )
    run(
        "price-bars",
        prices=tmp_path / "prices.csv",
        input_format="csv",
        output=tmp_path / "bars",
    )
    assert list(read_asset_partition(tmp_path / "bars", "shib").close_value) == [2.0]


def test_load_responses_quarantines_invalid_json(spark, awkward_dir, tmp_path):
    run(
        "load-responses",
        input=f"{awkward_dir}/query_responses.parquet",
        output=tmp_path,
        load="first",
    )
    assert "not_a_json_object" in values(
        spark.read.parquet(str(tmp_path / "zone=quarantine")), "reason"
    )


def test_query_command_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "volume_spikes" in capsys.readouterr().out
    run("query token_price_series", input=awkward_dir, output=tmp_path / "prices")
    assert spark.read.parquet(str(tmp_path / "prices")).columns == ["__time", "value"]


def test_compare_treats_missing_windows_and_columns_as_zero(spark, tmp_path):
    files = {
        "old": "__time,x,y\n2023-10-17 00:00:00+00:00,3.0,0.3\n2023-10-17 00:15:00+00:00,2.0,0.0\n",
        "new": "__time,silent,y,x\n2023-10-17 00:00:00,0,0.30000000000000004,3\n",
    }
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(text)
    run(
        "compare",
        input=tmp_path / "old",
        rebuilt=tmp_path / "new",
        output=tmp_path / "report",
    )
    assert read_asset_partition(tmp_path / "report", "a").values.tolist() == [
        ["x", 1, 2.0, "2023-10-17 00:15:00.000000"]
    ]


def test_custom_channel_rules_define_feature_channels(make, posts, tmp_path):
    rules = [
        ("twitter", "domain", "x.example"),
        ("boards", "domain", "4channel.org"),
        ("twitter", "domain", "y.example"),
    ]
    make.table(CHANNEL_RULES_SCHEMA, *rules).coalesce(1).write.parquet(
        str(tmp_path / "rules")
    )
    run(
        "run",
        posts=posts,
        output=tmp_path,
        channel_rules=tmp_path / "rules",
        period="P1D",
    )
    volumes = read_asset_partition(tmp_path / "features", "2222").filter(like="_volume")
    assert list(volumes.iloc[0].items()) == [
        ("twitter_volume", 0),
        ("boards_volume", 2),
        ("total_volume", 2),
    ]


def test_commands_accept_arbitrary_tokens_and_topics(spark, posts, tmp_path):
    (tmp_path / "prices.csv").write_text(
        "__time,token,value\n2023-10-17 00:01:00,mine,2\n2023-10-17 00:01:00,other,3\n"
    )
    run(
        "price-series",
        prices=tmp_path / "prices.csv",
        input_format="csv",
        token="mine",
        output=tmp_path / "series",
    )
    assert values(spark.read.parquet(str(tmp_path / "series")), "value") == [2.0]
    run(
        "topic-rollup",
        posts=posts,
        topics="494",
        period="P1D",
        output=tmp_path / "rollup",
    )
    rollup = spark.read.parquet(str(tmp_path / "rollup"))
    assert (len(rollup.columns), values(rollup, "volume")) == (53, [2])


def test_export_features_handles_narrow_and_wide_schemas_in_one_run(posts, tmp_path):
    for name, flags in {"narrow": "", "wide": "--emotion-means"}.items():
        run(f"extract {flags}", posts=posts, output=tmp_path / name)
        (tmp_path / "exports" / name).mkdir(parents=True)
        read_asset_partition(tmp_path / name, "2222").iloc[::-1, ::-1].to_csv(
            tmp_path / "exports" / name / "2222.csv", index=False
        )
    run("export-features", input=tmp_path / "exports", output=tmp_path, period="4h")
    for name, n_columns in {"narrow": 184, "wide": 352}.items():
        features = read_asset_partition(tmp_path / "features" / f"run={name}", "2222")
        assert (features.shape[1], list(features.total_volume)) == (
            n_columns,
            [1, 0, 1],
        )
        assert features["__time"].is_monotonic_increasing


def test_reconcile_writes_agreement_difference_and_quarantine_reports(
    spark, posts, tmp_path
):
    run("extract", posts=posts, output=tmp_path / "raw")
    run("features --legacy", input=tmp_path / "raw", output=tmp_path / "features")
    read_asset_partition(tmp_path / "raw", "2222").to_csv(
        tmp_path / "raw" / "unfiled.csv", index=False
    )
    legacy = read_asset_partition(tmp_path / "features", "2222")
    for name, text in {
        "same": legacy.to_csv(index=False) + "cut off",
        "edited": legacy[1:].to_csv(index=False),
    }.items():
        (tmp_path / "old" / name).mkdir(parents=True)
        (tmp_path / "old" / name / "2222.csv").write_text(text)
    run("reconcile", input=tmp_path / "old", rollups=tmp_path / "raw", output=tmp_path)
    reports = {"agreement": "status", "differences": "outcome", "quarantine": "reason"}
    assert [
        values(spark.read.parquet(str(tmp_path / name)), column)
        for name, column in reports.items()
    ] == [
        ["agrees", "differs", "no_file"],
        ["only_rebuilt"],
        ["wrong_field_count"],
    ]

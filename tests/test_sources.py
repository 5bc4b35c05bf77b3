"""Tests for readers, per-asset folders, versioned tables and shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from moodgrid import schemas
from moodgrid.session import materialize, get_shared_root
from moodgrid.sources.asset_folders import AssetFolder
from moodgrid.sources.responses import decode_responses, get_failed_responses
from moodgrid.sources.tables import conform_to_schema, read_table
from moodgrid.sources.versioned import VersionedTable
from tests.rows import at, make_post, values

NOTES_SCHEMA = "asset string, note string, n int"
EVENTS_SCHEMA = "__time timestamp_ntz, key string, n bigint"


def test_read_table_raises_on_missing_column(spark, make, tmp_path):
    make.posts(make_post()).drop("emotion_joy").write.parquet(str(tmp_path / "posts"))
    with pytest.raises(ValueError, match="emotion_joy"):
        read_table(spark, str(tmp_path / "posts"), schemas.POSTS_SCHEMA)


@pytest.mark.parametrize(
    "time",
    ["'2023-10-17T02:00:00+02:00'", "1697500800000", "timestamp_seconds(1697500800)"],
)
def test_conform_to_schema_coerces_timestamps_and_arrays(make, time):
    raw_df = make.posts(make_post()).withColumns(
        {"__time": expr(time), "topics": lit(366), "top_keywords": lit(None)}
    )
    assert values(
        conform_to_schema(raw_df, schemas.POSTS_SCHEMA),
        "__time",
        "topics",
        "top_keywords",
    ) == [(at("00:00"), ["366"], None)]


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("csv", "value,token,__time\n1.5,t,2023-10-17T02:00:00+02:00\n"),
        (
            "json",
            '{"value": 1.5, "token": "t", "__time": "2023-10-17T02:00:00+02:00"}\n',
        ),
    ],
)
def test_text_formats_resolve_columns_by_name(spark, tmp_path, file_format, text):
    (tmp_path / "prices").write_text(text)
    assert values(
        read_table(spark, str(tmp_path / "prices"), schemas.PRICES_SCHEMA, file_format)
    ) == [(at("00:00"), "t", 1.5)]


def test_reads_catalog_table(spark, make):
    make.prices(("00:00", "t", 1.5)).createOrReplaceTempView("some_prices")
    assert read_table(spark, "some_prices", schemas.PRICES_SCHEMA, "table").count() == 1


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_asset_folder_round_trips_asset_names_and_text(
    spark, make, tmp_path, file_format
):
    notes = [None, "", " ", " pad ", 'a "b", c', "one\ntwo\r\nthree", "\\N", "\\", "#"]
    assets = ["0470", "a/b c+%41", "_x", ""]
    df = make.table(
        NOTES_SCHEMA,
        *((asset, note, n) for asset in assets for n, note in enumerate(notes)),
    )
    folder = AssetFolder(spark, str(tmp_path / "not" / "there"), file_format)
    folder.write(df)
    assert values(folder.read(df.schema)) == values(df)
    assert folder.finished_assets() == set(assets)


def test_asset_is_derived_from_standalone_file_name(spark, make, tmp_path):
    for name in ("2222.csv", "a b+c%41.csv", "old.csv", "partial.csv.tmp"):
        (tmp_path / name).write_text("note,n\nsingle,1\n")
    folder = AssetFolder(spark, str(tmp_path))
    df = make.table(NOTES_SCHEMA, ("old", "rewritten", 2))
    folder.write(df)
    assert values(folder.read(df.schema)) == [
        ("2222", "single", 1),
        ("a b+c%41", "single", 1),
        ("old", "rewritten", 2),
    ]


def test_missing_folder_returns_empty_dataframe(spark, tmp_path):
    df = AssetFolder(spark, str(tmp_path / "missing")).read(
        schemas.SAVED_ROLLUPS_SCHEMA
    )
    assert (df.columns, df.count()) == (schemas.SAVED_ROLLUPS_SCHEMA.names, 0)


def test_csv_header_mismatch_raises(spark, make, tmp_path):
    (tmp_path / "a.csv").write_text("n,note\n1,x\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        AssetFolder(spark, str(tmp_path)).read(
            make.table(NOTES_SCHEMA).schema
        ).collect()


def test_decode_responses_preserves_json_types(make):
    # These edge-case responses are synthetic.
    data = [
        '[{"volume": 1}]},{}] junk',
        r'["{\"volume\": 1}"]}',
        '[{"domain": 1e999, "volume": 2, "sentiment": NaN}]}',
    ]
    data += ['[{"volume": 1, "volume": 3, "domain": "1e999", "sentiment": 0.5}]}']
    rows = (
        (i, "a", at("00:00"), 200, '{"columns": [], "data": ' + text)
        for i, text in enumerate(data)
    )
    responses = make.table(schemas.QUERY_RESPONSES_SCHEMA, *rows)
    assert values(get_failed_responses(responses), "response_id", "reason") == [
        (0, "not_a_json_object")
    ]
    assert values(
        decode_responses(responses), "response_id", "volume", "domain", "sentiment"
    ) == [
        (1, None, None, None),
        (2, 2, None, None),
        (3, 3, "1e999", 0.5),
    ]


def test_failed_responses_report_failure_reason(make):
    # These invalid responses are synthetic.
    empty_result = '{"columns": [], "data": []}'
    cases = [
        (200, empty_result),
        (None, None),
        (500, empty_result),
        (200, None),
        (200, empty_result[:-1]),
        (200, '{"data": []}'),
    ]
    responses = make.table(
        schemas.QUERY_RESPONSES_SCHEMA,
        *((i, "a", at("00:00"), *case) for i, case in enumerate(cases)),
    )
    reasons = [
        "no_answer",
        "bad_status",
        "no_body",
        "not_a_json_object",
        "not_a_result_set",
    ]
    assert values(get_failed_responses(responses), "response_id", "reason") == list(
        enumerate(reasons, 1)
    )


@pytest.fixture
def table(spark, make, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(
        make.table(
            EVENTS_SCHEMA,
            (at("00:00"), None, 1),
            (at("00:00"), "k", 2),
            (at("10-18 00:00"), "k", 3),
        )
    )
    return table


def test_upsert_does_not_rewrite_existing_files(make, table):
    snapshot_df = table.read()
    original_files = table.read(["2023-10-18"]).inputFiles()
    table.upsert(
        make.table(
            EVENTS_SCHEMA, (at("00:00"), None, 10), (at("10-19 00:00"), "k", 40)
        ),
        ["__time", "key"],
    )
    assert values(table.read(), "n") == [2, 3, 10, 40]
    assert values(snapshot_df, "n") == [1, 2, 3]
    assert table.read(["2023-10-18"]).inputFiles() == original_files
    assert table.superseded_folders() == []
    table.commit(make.table(EVENTS_SCHEMA), ["2023-10-18"])
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "stored_day=2023-10-18"
    ]


def test_compaction_merges_increments_upserts_and_deletes(
    spark, make, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("moodgrid.sources.versioned.MAX_FOLDERS_PER_DAY", 3)
    totals = VersionedTable(spark, str(tmp_path / "totals"))
    key_columns = ["__time", "key"]
    for n in range(1, 5):
        totals.accumulate(
            make.table(EVENTS_SCHEMA, (at("00:00"), None, n)), key_columns
        )
        deletes_df = make.table(
            EVENTS_SCHEMA, (at("00:00"), f"k{n - 1}", 0), (at("00:00"), f"k{n}", 0)
        )
        table.upsert(
            make.table(EVENTS_SCHEMA, (at("00:00"), f"k{n}", 10 * n)),
            key_columns,
            removing=deletes_df,
        )
        assert (values(totals.read(), "n"), values(table.read(), "n")) == (
            [n * (n + 1) // 2],
            [1, 2, 3, 10 * n],
        )
    assert spark.read.parquet(*totals.read().inputFiles()).count() == 1


def test_repeated_appends_to_day_partition_are_compacted(
    spark, make, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("moodgrid.sources.versioned.MAX_FOLDERS_PER_DAY", 3)
    for n in range(4, 8):
        table.commit(make.table(EVENTS_SCHEMA, (at("00:00"), "k", n)))
        assert VersionedTable(spark, str(tmp_path)).version == table.version
    assert values(table.read(), "n") == list(range(1, 8))
    assert len(table.read(["2023-10-17"]).inputFiles()) == 2


def test_failed_commit_leaves_data_and_progress_unchanged(spark, table, tmp_path):
    with pytest.raises(Exception, match="out of disk"):
        table.commit(
            table.read().withColumn("n", raise_error("out of disk").cast("bigint")),
            table.days,
            {"batch": 5},
        )
    reopened = VersionedTable(spark, str(tmp_path))
    assert values(reopened.read(), "n") == [1, 2, 3]
    assert not reopened.has_batch(5)


def test_commit_from_stale_writer_is_rejected(spark, make, table, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(make.table(EVENTS_SCHEMA))
    with pytest.raises(FileExistsError):
        table.commit(make.table(EVENTS_SCHEMA), table.days)


def test_materialize_writes_to_shared_storage(spark, make):
    files = materialize(make.table(NOTES_SCHEMA, ("a", "x", 1))).inputFiles()
    assert files and all(
        get_shared_root(spark).removeprefix("file:") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))

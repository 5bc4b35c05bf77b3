"""Tests that shards are range-partitioned by key, balanced by byte size and numbered contiguously."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from moodgrid.llm.sharding import SplitOptions, assign_shards, write_shards
from tests.rows import values


def shard_rows(df, n_shards=8, splitting=SplitOptions()):
    return assign_shards(df, n_shards, col("key"), col("size"), col("id"), splitting)


def assert_balanced_ranges(df, tolerance):
    result = df.toPandas().sort_values(["shard", "slot"])
    assert result.key.is_monotonic_increasing and result.id.is_unique
    assert list(result.slot) == list(result.groupby("shard").cumcount())
    assert list(result.groupby("shard")["size"].sum()) == pytest.approx(
        [result["size"].sum() / 8] * 8, rel=tolerance
    )
    return result


def test_balances_bytes_when_size_correlates_with_key(spark):
    df = spark.range(60_000).selectExpr(
        "id", "format_string('%06d', id div 3) AS key", "if(id < 6000, 900, 10) AS size"
    )
    result = assert_balanced_ranges(shard_rows(df), 0.02)
    assert len(result) == 60_000 and (result.groupby("key").shard.nunique() == 1).all()
    assert values(shard_rows(df.repartition(5))) == sorted(
        result.itertuples(index=False, name=None)
    )


def test_splits_skewed_key_across_shards(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, xxhash64(id)) AS key", "1 + id % 50 AS size"
    )
    assert_balanced_ranges(shard_rows(df), 0.02)


def test_range_splitting_compensates_for_small_sample(spark):
    df = spark.range(20_000).selectExpr("id", "id AS key", "1 AS size")
    assert_balanced_ranges(
        shard_rows(df, splitting=SplitOptions(40, samples_per_range=1, tolerance=0.05)),
        0.06,
    )


def test_handles_nulls_duplicates_and_column_name_collisions(make):
    schema = "id bigint, key string, size bigint, shard string, range int, row int, place int"
    rows = [(None, None, None), (1, "a", -5), (1, "a", -5), (2, "b", 4), (3, "c", 3)]
    result = shard_rows(
        make.table(schema, *((*row, "old", 1, 2, 3) for row in rows)), 3
    )
    assert values(result, "id", "shard", "slot") == [
        (None, 0, 0),
        (1, 0, 1),
        (1, 0, 2),
        (2, 1, 0),
        (3, 2, 0),
    ]
    assert set(values(result, "range", "row", "place")) == {(1, 2, 3)}
    assert shard_rows(make.table(schema)).collect() == []


def test_writes_shard_files_in_slot_order(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_shards(
        shard_rows(spark.range(1_000).selectExpr("id", "-id AS key", "1 AS size"), 2),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert len(files) > 2
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == list(range(999, -1, -1))

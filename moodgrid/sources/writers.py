"""Writers for partitioned output."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from moodgrid.session import create_literal_df
from moodgrid.sources.files import Folder


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    options: Mapping | None = None,
) -> None:
    """Write ``df`` with dynamic partition overwrite, without repartitioning it."""
    writer = df.write.options(partitionOverwriteMode="dynamic", **(options or {}))
    writer.save(path, file_format, mode="overwrite", partitionBy=list(partition_cols))


@contextmanager
def superseding(
    spark: SparkSession, path: str, pattern: str, scope: DataFrame | None = None
) -> Iterator[None]:
    """After the ``with`` block, archive the partitions in ``scope`` that it did not rewrite. Nothing is deleted.

    Dynamic overwrite replaces only partitions that receive new rows, so a rerun could otherwise leave stale ones.
    ``pattern`` is a partition glob such as ``run=*/asset=*``; ``scope`` optionally filters matches by partition value.
    """
    folder = Folder(spark, path)
    file_pattern = f"{pattern}/[^._]*"
    files_before = folder.glob(file_pattern)
    yield
    stale_partitions = {
        file.rpartition("/")[0]
        for file in files_before and files_before & folder.glob(file_pattern)
    }
    if stale_partitions and scope is not None:
        partition_ddl = ", ".join(
            f"{level.partition('=')[0]} string" for level in pattern.split("/")
        )
        rows = (
            (name, *map(partition_value, name.split("/"))) for name in stale_partitions
        )
        in_scope_df = create_literal_df(
            spark, rows, f"folder string, {partition_ddl}"
        ).join(scope.distinct(), scope.columns)
        stale_partitions = {row.folder for row in in_scope_df.collect()}
    for name in stale_partitions:
        folder.set_aside(name)


def partition_value(folder_name: str) -> str:
    """Decode the partition value from a directory name such as ``asset=a%2Fb``."""
    value = unquote(folder_name.partition("=")[2])
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else value


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by the non-null ``partition_cols``, and return the stored table.

    Rebalancing produces one file per small partition and splits large partitions across tasks.
    """
    overwrite_partitions(df.hint("rebalance", *partition_cols), path, partition_cols)
    return restore_empty_partition_values(
        df.sparkSession.read.schema(df.schema).parquet(path), partition_cols
    ).select(*df.columns)


def overwrite_table(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Like ``write_partitioned``, but archive all other partitions so the table contains only ``df``."""
    with superseding(df.sparkSession, path, f"{partition_col}=*"):
        overwrite_partitions(df.hint("rebalance", partition_col), path, [partition_col])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def restore_empty_partition_values(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Restore empty-string partition values, which Spark reads back as null."""
    return df.fillna("", list(partition_cols))

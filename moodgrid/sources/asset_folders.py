"""Per-asset storage for rollups, features and price bars."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from moodgrid.functions.text import asset_from_path, source_path
from moodgrid.operators.series import order_by_time
from moodgrid.session import create_literal_df
from moodgrid.sources.files import Folder, Journal
from moodgrid.sources.writers import (
    partition_value,
    overwrite_partitions,
    restore_empty_partition_values,
    superseding,
)

_PARTITION_PREFIX = "asset="

_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = _CSV | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Nulls are written as empty fields and empty strings as "". Spark reads both as null by default,
# so set nullValue to a sentinel that never appears in the data.
CSV_READ_OPTIONS = _CSV | {
    "nullValue": "\0null",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def create_assets_df(spark: SparkSession, assets: Collection[str]) -> DataFrame:
    """Create a single-column DataFrame of asset names."""
    return create_literal_df(spark, zip(assets), "asset string")


class AssetFolder:
    """A dataset partitioned by asset, with all assets read or written in a single job.

    Each asset is written to ``asset=<name>/``, split into files according to its size. Reads also accept
    standalone files named ``<name>.csv``; the partition takes precedence if an asset has both.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "csv"):
        self.spark = spark
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def write(self, df: DataFrame, in_time_order: bool = False) -> None:
        """Overwrite the partitions of the assets in ``df``, leaving other assets unchanged.

        With ``in_time_order``, each asset's rows are sorted by time when its files are read in filename order.
        """
        self.write_as_arranged(
            order_by_time(df) if in_time_order else df.hint("rebalance", "asset")
        )

    def write_as_arranged(self, df: DataFrame) -> None:
        """Like ``write``, but skip the shuffle for input that is already sorted by asset."""
        options = CSV_WRITE_OPTIONS if self.file_format == "csv" else {}
        overwrite_partitions(df, self.path, ["asset"], self.file_format, options)

    @contextmanager
    def replacing(self, assets_df: DataFrame) -> Iterator[None]:
        """After the ``with`` block, archive the existing data of any asset in ``assets_df`` that it did not rewrite."""
        assets_df = assets_df.select("asset")
        with superseding(self.spark, self.path, f"{_PARTITION_PREFIX}*", assets_df):
            yield
        partitioned, standalone = self._layout(self._folder.names())
        if standalone - partitioned:
            for (asset,) in (
                create_assets_df(self.spark, standalone - partitioned)
                .join(assets_df, "asset", "semi")
                .collect()
            ):
                self._folder.set_aside(f"{asset}.{self.file_format}")

    def read(self, schema: StructType) -> DataFrame:
        """Read all assets using ``schema``, which must include ``asset``. A missing directory yields no rows.

        CSV files with mismatched headers or malformed lines raise an error; load them with ``sources.exports``.
        """
        names = self._folder.names()
        partitioned, standalone = self._layout(names)
        dfs = []
        if partitioned:
            df = self._load(
                names,
                f"{_PARTITION_PREFIX}*",
                schema,
                basePath=self.path,
                multiLine=True,
            )
            dfs.append(restore_empty_partition_values(df, ["asset"]))
        if standalone - partitioned:
            file_schema = StructType(
                [field for field in schema if field.name != "asset"]
            )
            df = self._load(
                names, f"*.{self.file_format}", file_schema, recursiveFileLookup=True
            )
            df = df.withColumn(
                "asset", asset_from_path(source_path(), self.file_format)
            )
            dfs.append(df.filter(~col("asset").isin(sorted(standalone & partitioned))))
        return reduce(
            DataFrame.unionByName, dfs, create_literal_df(self.spark, [], schema)
        )

    def columns(self) -> list[str]:
        """Return the column names inferred from one file, or an empty list if there are no files."""
        if not any(self._layout(self._folder.names())):
            return []
        reader = self.spark.read.options(
            header=True,
            recursiveFileLookup=True,
            pathGlobFilter=f"*.{self.file_format}",
        )
        return reader.load(self.path, self.file_format).columns

    def finished_assets(self) -> set[str]:
        """Return the assets with complete output, using the directory listing without scanning any data."""
        existing_assets = set().union(*self._layout(self._folder.names()))
        finished_before = self._runs().latest.get("finished_before")
        return (
            existing_assets
            if finished_before is None
            else existing_assets & set(finished_before)
        )

    @contextmanager
    def guarded_run(self, finished_before: set[str]) -> Iterator[None]:
        """Treat only the assets in ``finished_before`` as finished until the ``with`` block succeeds.

        Spark commits a fully written partition by renaming its directory, but on an object store the rename
        is a non-atomic copy, so an interrupted job can leave partial output.
        """
        run_journal = self._runs()
        run_journal.add({"finished_before": sorted(finished_before)})
        yield
        run_journal.add({"finished_before": None})

    def reports(self) -> Journal:
        """Return the journal of per-run input metrics, stored in ``_reports`` alongside the data."""
        return Journal(self.spark, f"{self.path}/_reports")

    def _runs(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_runs")

    def _load(
        self, names: list[str], pattern: str, schema: StructType, **options
    ) -> DataFrame:
        """Read the entries matching ``pattern``. Spark warns about glob paths, so use one only when needed."""
        all_match = all(fnmatchcase(name, pattern) for name in names)
        reader = self.spark.read.options(
            **options, **(CSV_READ_OPTIONS if self.file_format == "csv" else {})
        )
        return reader.load(
            self.path if all_match else f"{self.path}/{pattern}",
            self.file_format,
            schema,
        )

    def _layout(self, names: list[str]) -> tuple[set[str], set[str]]:
        """Return the assets stored as partition directories and those stored as standalone files."""
        extension = f".{self.file_format}"
        partition_dirs = {name for name in names if name.startswith(_PARTITION_PREFIX)}
        standalone = {
            name.removesuffix(extension)
            for name in set(names) - partition_dirs
            if name.endswith(extension)
        }
        return set(map(partition_value, partition_dirs)), standalone

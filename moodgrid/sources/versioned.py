"""A versioned Parquet table, partitioned by day, with snapshot isolation for readers."""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from moodgrid.functions.time import date_of
from moodgrid.operators.joins import filter_by_keys
from moodgrid.operators.ranking import max_row_per_group
from moodgrid.schemas import TIME
from moodgrid.session import cached, create_literal_df
from moodgrid.sources.files import Folder, Journal

_DAY = "stored_day"
_VERSION = "stored_version"
_KEPT = "stored_kept"

# Once a day partition spans this many directories, the next commit compacts it into one.
MAX_FOLDERS_PER_DAY = 32


class VersionedTable:
    """A merge-on-read table. Each commit writes to a new directory, then publishes a manifest of active directories.

    Write cost scales with the changed rows: rows with the same key are merged when a day is read or compacted.
    Files are immutable, so a job that fails before publishing leaves the previous version readable. The
    manifest also stores the writer's ``progress``, keeping it consistent with the data. The table
    supports one writer at a time, and its ``time_column`` must not be null.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str = TIME):
        self.spark = spark
        self.time_column = time_column
        self._data = Folder(spark, f"{path}/data")
        self._versions = Journal(spark, f"{path}/versions")

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._versions.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def progress(self) -> dict:
        """The progress metadata that writers have committed with their data."""
        return self._versions.latest.get("progress", {})

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the ``batch`` recorded in ``progress`` is ``batch_id`` or later."""
        return batch_id <= self.progress.get("batch", -1)

    def progress_time(self, name: str) -> datetime | None:
        """Return the timestamp stored under ``name`` in ``progress``, if any."""
        timestamp = self.progress.get(name)
        return timestamp and datetime.fromisoformat(timestamp)

    @property
    def days(self) -> list[str]:
        """The sorted ISO dates of the stored day partitions."""
        return sorted(self._folders)

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self._versions.latest.get("folders", {})

    def read(
        self,
        days: Collection[str] | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a snapshot of the given days, or all days by default. Later commits do not affect the result.

        ``only`` filters rows by key before they are merged.
        """
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been stored in {self._data.path}")
        requested_days = set(self.days if days is None else days)
        merge_rule = self._versions.latest.get("rule")
        days_to_merge = {
            day
            for day in requested_days
            if merge_rule and len(self._folders.get(day, [])) > 1
        }
        df = only(self._stored(requested_days - days_to_merge))
        if days_to_merge:
            df = df.unionByName(
                _merge_by_key(only(self._stored(days_to_merge)), **merge_rule)
            )
        return df.filter(_KEPT).drop(_VERSION, _KEPT)

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the distinct ISO dates in the time column of ``df``."""
        return {
            day.isoformat()
            for (day,) in df.select(date_of(self.time_column)).distinct().collect()
        }

    def merge(
        self,
        updates: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``combine(existing_df, updates)``, where ``existing_df`` holds the stored rows with matching keys."""
        if not self.days:
            self.upsert(updates, key)
            return
        with cached(updates):
            existing_df = self.read(
                self.days_of(updates),
                lambda df: filter_by_keys(df, updates.select(*key)),
            )
            self.upsert(combine(existing_df, updates), key)

    def upsert(
        self,
        updates: DataFrame,
        key: Sequence[str],
        progress: dict | None = None,
        removing: DataFrame | None = None,
    ) -> None:
        """Delete the stored rows matching ``removing`` and upsert ``updates`` by ``key``.

        ``updates`` must have one row per key. The key must include the time column; key comparison is null-safe.
        """
        changes = updates.withColumn(_KEPT, lit(True))
        if removing is not None:
            changes = changes.unionByName(
                removing.select(*key, lit(False).alias(_KEPT)), allowMissingColumns=True
            )
        self._change(changes, {"key": list(key), "totals": None}, progress)

    def accumulate(
        self,
        updates: DataFrame,
        key: Sequence[str],
        progress: dict | None = None,
        greatest: Collection[str] = (),
    ) -> None:
        """Add ``updates``, one row per ``key``, to the stored totals. Columns in ``greatest`` keep their maximum."""
        totals = {
            name: "max" if name in greatest else "sum"
            for name in updates.columns
            if name not in key
        }
        self._change(
            updates.withColumn(_KEPT, lit(True)),
            {"key": list(key), "totals": totals},
            progress,
        )

    def commit(
        self,
        df: DataFrame,
        replace_days: Collection[str] = (),
        progress: dict | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replace_days``, append ``df`` and record ``progress``."""
        self._change(
            df.withColumn(_KEPT, lit(True)),
            self._versions.latest.get("rule"),
            progress,
            replace_days,
        )

    def _stored(self, days: Collection[str]) -> DataFrame:
        schema = (
            StructType.fromJson(self._versions.latest["schema"])
            .add(_VERSION, "integer")
            .add(_KEPT, "boolean")
        )
        paths = [
            f"{self._data.path}/{folder}"
            for day in sorted(days)
            for folder in self._folders.get(day, [])
        ]
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )
        return df.withColumn(_KEPT, coalesce(_KEPT, lit(True)))

    def _change(
        self,
        df: DataFrame,
        merge_rule: dict | None,
        progress: dict | None,
        replace_days: Collection[str] = (),
    ) -> None:
        schema = df.drop(_KEPT).schema.jsonValue()
        df = df.withColumn(_VERSION, lit(self.version + 1))
        days_to_compact = {
            day
            for day, names in self._folders.items()
            if len(names) >= MAX_FOLDERS_PER_DAY
        } - set(replace_days)
        if days_to_compact:
            df, replace_days = df.unionByName(self._stored(days_to_compact)), {
                *replace_days,
                *days_to_compact,
            }
            df = _merge_by_key(df, **merge_rule).filter(_KEPT) if merge_rule else df
        commit_dir = f"{self.version + 1}-{uuid.uuid4().hex[:12]}"
        partitioned_df = df.withColumn(_DAY, date_of(self.time_column)).hint(
            "rebalance", _DAY
        )
        partitioned_df.write.parquet(
            f"{self._data.path}/{commit_dir}", partitionBy=_DAY
        )
        folders = {
            day: list(names)
            for day, names in self._folders.items()
            if day not in replace_days
        }
        for name in self._data.names(commit_dir):
            folders.setdefault(name.removeprefix(f"{_DAY}="), []).append(
                f"{commit_dir}/{name}"
            )
        progress = self.progress | (progress or {})
        self._versions.add(
            {
                "schema": schema,
                "rule": merge_rule,
                "folders": folders,
                "progress": progress,
            }
        )

    def superseded_folders(self) -> list[str]:
        """List directories not in the current manifest, for a retention job to delete once no readers use them."""
        active_folders = {
            folder for folders in self._folders.values() for folder in folders
        }
        all_folders = (
            f"{commit_dir}/{day}"
            for commit_dir in self._data.names()
            for day in self._data.names(commit_dir)
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]


def _merge_by_key(
    df: DataFrame, key: Sequence[str], totals: Mapping[str, str] | None
) -> DataFrame:
    """Return one row per key, using the per-column aggregates in ``totals`` or the latest version if it is ``None``."""
    if totals is None:
        return max_row_per_group(df, key, [_VERSION, _KEPT])
    types = dict(df.dtypes)
    aggregates = {**totals, _VERSION: "max", _KEPT: "max"}
    return df.groupBy(*key).agg(
        *(
            expr(f"CAST({aggregate}({name}) AS {types[name]}) AS {name}")
            for name, aggregate in aggregates.items()
        )
    )

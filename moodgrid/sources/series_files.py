"""CSV writer for large numbers of short time series, with one partition directory per series.

Spark's writer commits partitions sequentially on the driver, and on a mounted file system Hadoop may spawn a
process for every file and directory. With one partition per series, this overhead far exceeds the cost of writing
the data, so on mounted file systems each task commits its own files.
"""

import csv
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, lit, to_csv, xxhash64

from moodgrid.functions.text import quoted
from moodgrid.schemas import TIME
from moodgrid.session import materialize
from moodgrid.sources.asset_folders import CSV_WRITE_OPTIONS
from moodgrid.sources.files import Folder
from moodgrid.sources.writers import overwrite_partitions, superseding


def overwrite_series(
    dfs: Iterable[DataFrame], path: str, scope: DataFrame, series_col: str
) -> None:
    """Overwrite the partitions listed in ``scope`` with ``dfs``, which may have different schemas.

    ``scope`` holds the partition columns, which must be strings. Each DataFrame must be range-partitioned and sorted by
    ``series_col`` and time; ``series_col`` is not written. A partition's rows are sorted by time when its files are
    read in filename order. Existing output in ``scope`` that is not overwritten is archived.
    """
    folder = Folder(scope.sparkSession, path)
    partition_cols = scope.columns
    if folder.mounted_path is None:
        with superseding(
            scope.sparkSession,
            path,
            "/".join(f"{name}=*" for name in partition_cols),
            scope,
        ):
            for df in dfs:
                sorted_df = df.drop(series_col).sortWithinPartitions(
                    *partition_cols, TIME
                )
                overwrite_partitions(
                    sorted_df, path, partition_cols, "csv", CSV_WRITE_OPTIONS
                )
        return
    root = Path(folder.mounted_path)
    is_rerun = folder.exists()
    folder.create()
    manifests = [_write_files(df, root, partition_cols, series_col) for df in dfs]
    if is_rerun:
        partitions_df = scope.select(
            array(*partition_cols).alias("partition"),
            lit(None).cast("string").alias("name"),
        )
        _move_superseded_files(
            reduce(DataFrame.unionByName, manifests, partitions_df),
            root,
            partition_cols,
        )


def _make_partition_path_formatter(
    partition_cols: Sequence[str],
) -> Callable[[Sequence[str]], str]:
    """Return a Spark-compatible partition path formatter. As a closure, it runs on executors without this library."""

    def format_path(values: Sequence[str]) -> str:
        escaped = (
            re.sub(
                r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""",
                lambda m: f"%{ord(m[0]):02X}",
                v,
            )
            for v in values
        )
        return "/".join(
            f"{name}={value or '__HIVE_DEFAULT_PARTITION__'}"
            for name, value in zip(partition_cols, escaped)
        )

    return format_path


def _write_files(
    df: DataFrame, root: Path, partition_cols: Sequence[str], series_col: str
) -> DataFrame:
    """Write one file per series per task, and return a manifest of each file's ``partition`` and ``name``.

    Files are written atomically and named by first timestamp and series hash, so task retries are idempotent.
    """
    data_cols = [
        name for name in df.columns if name not in (*partition_cols, series_col)
    ]
    format_path = _make_partition_path_formatter(partition_cols)
    csv.writer(header_buffer := io.StringIO(), lineterminator="\n").writerow(data_cols)
    header = header_buffer.getvalue()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        written_files = []
        for (partition, series_hash), group in groupby(
            records, lambda record: (record["partition"], record["mark"])
        ):
            first_record, partition_dir = next(group), root / format_path(partition)
            name = f"part-{re.sub('[^0-9]', '', first_record['time']):0<20}-{series_hash}.csv"
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".{uuid.uuid4().hex}"
            with temp_path.open("w", encoding="utf-8", newline="") as file:
                file.write(header)
                file.writelines(
                    f"{record['line']}\n" for record in chain([first_record], group)
                )
            temp_path.replace(partition_dir / name)
            written_files.append({"partition": partition, "name": name})
        if written_files:
            yield pa.RecordBatch.from_pylist(written_files)

    lines_df = df.select(
        array(*partition_cols).alias("partition"),
        F.hex(xxhash64(series_col)).alias("mark"),
        col(TIME).cast("string").alias("time"),
        to_csv(
            expr(f"struct({', '.join(map(quoted, data_cols))})"), CSV_WRITE_OPTIONS
        ).alias("line"),
    )
    return materialize(
        lines_df.mapInArrow(write_batches, "partition array<string>, name string")
    )


def _move_superseded_files(
    manifest_df: DataFrame, root: Path, partition_cols: Sequence[str]
) -> None:
    """Move unlisted files in the manifest's partitions to ``_superseded``. A null ``name`` lists only the partition."""
    format_path = _make_partition_path_formatter(partition_cols)
    archive_dir = root / "_superseded" / uuid.uuid4().hex[:12]

    def archive_stale_files(row: Row) -> None:
        partition_dir = root / format_path(row.partition)
        stale_paths = (
            [
                file
                for file in partition_dir.glob("[!._]*")
                if file.name not in row.names
            ]
            if row.names
            else [partition_dir]
        )
        for entry in filter(Path.exists, stale_paths):
            target = archive_dir / entry.relative_to(root)
            target.parent.mkdir(parents=True, exist_ok=True)
            entry.rename(target)

    manifest_df.groupBy("partition").agg(collect_list("name").alias("names")).foreach(
        archive_stale_files
    )

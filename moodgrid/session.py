"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodgrid.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings do not affect results. They reduce the overhead of wide plans, jobs with many short stages and listing
# a few hundred directories, and keep generated methods small enough for the JVM to JIT-compile.
RECOMMENDED_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    app_name: str = "moodgrid", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodgrid-"))
        root = sc.getCheckpointDir()
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in shared storage, which is deleted when the application exits.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, Parquet also supports
    column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    temp_folder = TemporaryFolder(spark, get_shared_root(spark))
    rows.write.parquet(temp_folder.path, mode="append")
    return spark.read.schema(rows.schema).parquet(temp_folder.path)


def iterate(
    step: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    iterations: int,
    materialize_every: int = 5,
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing the state periodically to limit plan size and recovery time."""
    for i in range(iterations):
        state = step(materialize(state) if i and i % materialize_every == 0 else state)
    return state


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or model parameters without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

"""Base classes and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodgrid.defaults import CUTOFF
from moodgrid.functions.time import since
from moodgrid.operators.matching import match_posts
from moodgrid.schemas import TIME
from moodgrid.sources.asset_folders import CSV_READ_OPTIONS
from moodgrid.sources.versioned import VersionedTable


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the files arriving under ``path``, including subdirectories, as a streaming DataFrame."""
    options = CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.readStream.load(
        path, file_format, schema, recursiveFileLookup=True, **options
    )


class StreamJob(ABC):
    """Merges each micro-batch into versioned tables under ``output_dir``.

    Posts can arrive days late and must not be dropped, so an event-time watermark cannot safely evict Spark state.
    Jobs keep their state in the tables instead, where a batch writes only the rows that it changes.
    Each table commits the batch ID with its rows, which makes replaying a batch after a restart idempotent.
    The checkpoint is stored alongside the tables because batch IDs are only meaningful for that checkpoint.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def table(self, name: str, time_column: str = TIME) -> VersionedTable:
        """Return the current version of one of the job's tables."""
        return VersionedTable(self.spark, f"{self.output_dir}/{name}", time_column)

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If it is omitted, process the available data and stop."""
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.output_dir}/checkpoint")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the input. Filters and projections applied later are not pushed down to the scan."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""


class PostStreamJob(StreamJob):
    """Base class for post stream jobs. ``columns`` lists the columns required besides time, topics and keywords."""

    columns: tuple[str, ...]

    def __init__(
        self, rules: DataFrame, output_dir: str, cutoff: datetime | None = CUTOFF
    ):
        super().__init__(rules.sparkSession, output_dir)
        self.rules = rules
        self.cutoff = cutoff

    @property
    def post_columns(self) -> tuple[str, ...]:
        """All the columns that the job reads."""
        return (TIME, "topics", "top_keywords", *self.columns)

    def prepare(self, posts: DataFrame) -> DataFrame:
        return posts.filter(since(self.cutoff)).select(*self.post_columns)

    def matches(self, batch: DataFrame) -> DataFrame:
        return match_posts(batch, self.rules, self.cutoff)

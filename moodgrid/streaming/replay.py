"""Replay stored tables as streams to backfill or test a streaming job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from moodgrid.functions.time import since
from moodgrid.session import get_shared_root
from moodgrid.sources.files import TemporaryFolder
from moodgrid.streaming.job import StreamJob, read_file_stream


def assign_batches_by_time(time_column: str, boundaries: Sequence[datetime]) -> Column:
    """Assign batch IDs in ``time_column`` order, starting a new batch at each boundary."""
    return sum(
        (since(boundary, time_column).cast("int") for boundary in boundaries), lit(0)
    )


def assign_shuffled_batches(df: DataFrame, num_batches: int) -> Column:
    """Assign batch IDs by row hash to simulate out-of-order delivery, for tables without an ingestion time."""
    return pmod(xxhash64(*df.columns), num_batches)


class ReplaySource:
    """Stages all rows of a table, unchanged, as files and moves them into a watched folder one batch at a time."""

    def __init__(self, df: DataFrame, batch_id: Column):
        spark = df.sparkSession
        self._folder = TemporaryFolder(spark, get_shared_root(spark))
        df.withColumn("batch", batch_id).write.parquet(
            f"{self._folder.path}/waiting", partitionBy="batch"
        )
        self.waiting = sorted(
            int(name.removeprefix("batch=")) for name in self._folder.names("waiting")
        )
        self._folder.create("inbox")
        if not self.waiting:
            df.write.parquet(f"{self._folder.path}/inbox/empty")
        self.stream = read_file_stream(spark, f"{self._folder.path}/inbox", df.schema)

    def deliver(self) -> None:
        """Move the next pending batch, if any, into the watched folder."""
        if self.waiting:
            batch_id = self.waiting.pop(0)
            self._folder.rename(f"waiting/batch={batch_id}", f"inbox/{batch_id}")


def replay(job: StreamJob, *sources: ReplaySource) -> None:
    """Run a job until all sources are exhausted, resuming it from its checkpoint for each batch."""
    while True:
        for source in sources:
            source.deliver()
        job.start(*(source.stream for source in sources)).awaitTermination()
        if not any(source.waiting for source in sources):
            return

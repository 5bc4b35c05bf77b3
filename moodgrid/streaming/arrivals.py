"""Streaming collector metrics: post counts and ingestion delay per source."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from moodgrid.defaults import GRACE, HOUR, QUARTER_HOUR
from moodgrid.functions.time import MICROSECOND, is_late, steps_between, time_floor
from moodgrid.schemas import SOURCE_COLUMNS, TIME
from moodgrid.streaming.job import StreamJob


class ArrivalStream(StreamJob):
    """Counts posts per source and ingestion-time bucket.

    The totals are additive, so every post is counted regardless of its ingestion delay.
    """

    def __init__(self, spark: SparkSession, output_dir: str, period: timedelta = HOUR):
        super().__init__(spark, output_dir)
        self.period = period

    def prepare(self, posts: DataFrame) -> DataFrame:
        return posts.select(TIME, "ingested_at", *SOURCE_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = self.table("arrivals", "arrived_from")
        if arrivals.has_batch(batch_id):
            return
        totals = batch.groupBy(
            time_floor("ingested_at", self.period).alias("arrived_from"),
            *SOURCE_COLUMNS
        ).agg(
            count("*").alias("n_rows"),
            count_if(is_late(QUARTER_HOUR, GRACE)).alias("n_late"),
            F.sum(steps_between(TIME, "ingested_at", MICROSECOND) / 1e6).alias(
                "delay_seconds"
            ),
        )
        arrivals.accumulate(
            totals, ["arrived_from", *SOURCE_COLUMNS], {"batch": batch_id}
        )

    def result(self) -> DataFrame:
        totals = self.table("arrivals", "arrived_from").read()
        return totals.withColumn(
            "mean_delay_seconds", col("delay_seconds") / col("n_rows")
        ).drop("delay_seconds")

"""Inputs and settings shared across queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodgrid.defaults import CUTOFF
from moodgrid.functions.time import since
from moodgrid.operators.matching import match_posts
from moodgrid.operators.prices import usable_prices
from moodgrid.session import new_scratch_path
from moodgrid.sources.asset_folders import AssetFolder
from moodgrid.sources.tables import InputTables

# Incremental queries start a new batch at each of these ingestion times.
BATCH_STARTS = (datetime(2023, 10, 24), datetime(2023, 10, 31))

# Train/test split: models are trained on data before this timestamp and evaluated on the rest.
TRAINING_END = datetime(2023, 10, 31)

# Topic ID and token of the asset used by the single-asset queries.
FOCUS_TOPIC = "51726"
FOCUS_TOKEN = "wubbq-pup"


class Inputs(InputTables):
    """Input tables and the derived views used by most queries."""

    @property
    def recent_posts(self) -> DataFrame:
        return self.posts.filter(since(CUTOFF))

    @property
    def matches(self) -> DataFrame:
        return match_posts(self.posts, self.asset_rules)

    @property
    def usable_prices(self) -> DataFrame:
        return usable_prices(self.prices)


def new_asset_folder(
    spark: SparkSession, label: str, file_format: str = "csv"
) -> AssetFolder:
    """Return an empty ``AssetFolder`` at a new scratch path in shared storage."""
    return AssetFolder(spark, new_scratch_path(spark, label), file_format)

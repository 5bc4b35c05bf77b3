"""Normalise scores and timestamps for downstream operators."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from moodgrid.functions.evaluation import evaluate_once
from moodgrid.functions.numbers import finite
from moodgrid.functions.time import parse_time
from moodgrid.schemas import TIME


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in every double column with null, so that aggregates skip them."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def _has_string_time(df: DataFrame) -> bool:
    return dict(df.dtypes)[TIME] == "string"


def utc_time(df: DataFrame) -> Column:
    """Return the time column, parsing it if it is a string."""
    return parse_time(TIME) if _has_string_time(df) else col(TIME)


def unreadable_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose timestamp string cannot be parsed, unchanged."""
    return df.filter(parse_time(TIME).isNull() if _has_string_time(df) else lit(False))


def filter_valid_times(df: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp, parsed to UTC, and replace non-finite scores with null."""
    if _has_string_time(df):
        df = df.withColumn(TIME, evaluate_once(parse_time(TIME)))
    return nullify_non_finite(df.filter(col(TIME).isNotNull()))


def filter_assets(
    df: DataFrame, assets: Collection[str] | DataFrame | None
) -> DataFrame:
    """Filter to an allow-list of assets, given as names or as a DataFrame with an ``asset`` column.

    ``None`` keeps all rows; an empty allow-list keeps none.
    """
    if assets is None:
        return df
    if isinstance(assets, DataFrame):
        return df.join(assets.select("asset"), "asset", "left_semi")
    return df.filter(col("asset").isin(list(assets)))

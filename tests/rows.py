"""Helpers for building and inspecting small test DataFrames."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodgrid import schemas
from moodgrid.defaults import CHANNELS
from moodgrid.session import create_literal_df

NAN = float("nan")
INF = float("inf")


def at(text: str) -> datetime:
    """Parse ``hh:mm[:ss]`` or ``MM-DD hh:mm[:ss]``, taking omitted date parts from the default cutoff."""
    return datetime.fromisoformat(
        f"2023-{text}" if " " in text else f"2023-10-17 {text}"
    )


def make_post(time: str | datetime = "00:00", **overrides) -> dict:
    """Build a post record that defaults to topic 1 and no ingestion delay."""
    time = at(time) if isinstance(time, str) else time
    defaults = {
        "post_id": 1,
        "domain": "a.example",
        "source_type": "social",
        "topics": ["1"],
        "sentiment": 0.5,
    }
    return defaults | {"__time": time, "ingested_at": time} | overrides


def get_expected_feature_columns(
    channels: Sequence[str] = CHANNELS, stats: Sequence[str] = ("sum",)
) -> list[str]:
    """Return the expected header of a feature file."""
    metrics = [
        "volume",
        "sentiment",
        *(f"{stat}_emotion_{name}" for name in schemas.EMOTIONS for stat in stats),
    ]
    return [
        "__time",
        *(f"{channel}_{metric}" for channel in channels for metric in metrics),
        "total_volume",
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all), sorted nulls first, as tuples or as scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [value for (value,) in rows] if len(selected_df.columns) == 1 else rows


class TableFactory:
    """Builds input DataFrames. Fields omitted from a record default to null."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, schema, *rows) -> DataFrame:
        return create_literal_df(self.spark, rows, schema)

    def records(self, schema, *records: dict) -> DataFrame:
        return self.table(
            schema, *([record.get(name) for name in schema.names] for record in records)
        )

    def posts(self, *posts: dict) -> DataFrame:
        return self.records(schemas.POSTS_SCHEMA, *posts)

    def prices(self, *rows: tuple) -> DataFrame:
        """Build a prices DataFrame from ``(time, token, value)`` tuples."""
        return self.table(
            schemas.PRICES_SCHEMA,
            *((at(time), token, value) for time, token, value in rows),
        )

    def rules(self, **terms: tuple) -> DataFrame:
        """Build rules from ``asset=(topic ids, keywords)`` (default: ``a`` with topic 1). The token is the asset name."""
        terms = terms or {"a": (["1"], None)}
        return self.table(
            schemas.ASSET_RULES_SCHEMA,
            *(
                (asset, "coin", asset, *term_lists)
                for asset, term_lists in terms.items()
            ),
        )

    def channel_rules(self) -> DataFrame:
        return self.table(
            schemas.CHANNEL_RULES_SCHEMA,
            ("microblog", "domain", "a.example"),
            ("news", "source_type", "news"),
        )

    def saved(self, *rows: tuple, asset: str = "a") -> DataFrame:
        """Build a saved rollup from ``(time string, volume, domain, source type, sentiment, joy)`` tuples."""
        columns = (
            "__time",
            "volume",
            "domain",
            "source_type",
            "sentiment",
            "sum_emotion_joy",
        )
        return self.records(
            schemas.SAVED_ROLLUPS_SCHEMA,
            *({"asset": asset} | dict(zip(columns, row)) for row in rows),
        )

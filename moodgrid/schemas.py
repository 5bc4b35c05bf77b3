"""Column names and explicit schemas for the input tables and the rollup."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIME = "__time"

# The emotions that posts are scored for, in column order.
EMOTIONS = tuple("""
    excitement anger optimism fear gratitude joy admiration annoyance approval nervousness realization relief
    love sadness disgust disapproval embarrassment pride caring remorse grief curiosity desire disappointment
    """.split())
EMOTION_SCORES = tuple(f"emotion_{emotion}" for emotion in EMOTIONS)
EMOTION_SUMS = tuple(f"sum_{score}" for score in EMOTION_SCORES)
EMOTION_MEANS_AND_SUMS = tuple(
    f"{stat}_{score}" for score in EMOTION_SCORES for stat in ("avg", "sum")
)
SCORES = ("sentiment", *EMOTION_SCORES)

SOURCE_COLUMNS = ("domain", "source_type")
ROLLUP_KEY = ("asset", TIME, *SOURCE_COLUMNS)


def _build_schema(
    fields: dict[str, DataType], double_columns: Iterable[str] = ()
) -> StructType:
    fields = fields | dict.fromkeys(double_columns, DoubleType())
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def rollup_schema(
    include_emotion_means: bool = False, time_as_text: bool = False
) -> StructType:
    """Return the rollup schema: ``asset`` plus 29 columns, or 53 with ``include_emotion_means``.

    Rollups saved by other tools use varying timestamp formats; ``time_as_text`` leaves timestamps as strings.
    """
    fields = {
        "asset": StringType(),
        TIME: StringType() if time_as_text else TimestampNTZType(),
        "volume": LongType(),
        "domain": StringType(),
        "source_type": StringType(),
    }
    return _build_schema(
        fields,
        [
            "sentiment",
            *(EMOTION_MEANS_AND_SUMS if include_emotion_means else EMOTION_SUMS),
        ],
    )


ROLLUP_COLUMNS = tuple(rollup_schema().names)

POSTS_SCHEMA = _build_schema(
    {
        "post_id": LongType(),
        TIME: TimestampNTZType(),
        "ingested_at": TimestampNTZType(),
        "domain": StringType(),
        "source_type": StringType(),
        "topics": ArrayType(StringType()),
        "top_keywords": ArrayType(StringType()),
    },
    SCORES,
)
# Post columns required for extraction; only jobs that track ingestion need the ID and ingestion time.
POST_CONTENT_SCHEMA = StructType(
    [field for field in POSTS_SCHEMA if field.name not in ("post_id", "ingested_at")]
)

PRICES_SCHEMA = _build_schema(
    {TIME: TimestampNTZType(), "token": StringType(), "value": DoubleType()}
)

ASSET_RULES_SCHEMA = _build_schema(
    {
        "asset": StringType(),
        "asset_class": StringType(),
        "token": StringType(),
        "topic_ids": ArrayType(StringType()),
        "keywords": ArrayType(StringType()),
    }
)

CHANNEL_RULES_SCHEMA = _build_schema(
    {"channel": StringType(), "match_column": StringType(), "match_value": StringType()}
)

SAVED_ROLLUPS_SCHEMA = rollup_schema(time_as_text=True)

QUERY_RESPONSES_SCHEMA = _build_schema(
    {
        "response_id": LongType(),
        "asset": StringType(),
        "fetched_at": TimestampNTZType(),
        "status_code": IntegerType(),
        "body": StringType(),
    }
)

ROLLUP_FILES_SCHEMA = _build_schema(
    {"file_path": StringType(), "csv_text": StringType()}
)

FEATURE_FILES_SCHEMA = _build_schema(
    {"file_id": LongType(), "file_path": StringType(), "csv_text": StringType()}
)

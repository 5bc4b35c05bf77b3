"""Readers for the input tables. Schemas are always explicit, never inferred from the data."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, unix_micros, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from moodgrid import schemas
from moodgrid.functions.time import MICROSECOND, from_epoch, parse_time


@dataclass(frozen=True)
class InputTables:
    """Reader for input tables stored as ``<name>.parquet`` under ``path``."""

    spark: SparkSession
    path: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    @property
    def posts(self) -> DataFrame:
        return self._read("posts", schemas.POSTS_SCHEMA)

    @property
    def prices(self) -> DataFrame:
        return self._read("prices", schemas.PRICES_SCHEMA)

    @property
    def asset_rules(self) -> DataFrame:
        return self._read("asset_rules", schemas.ASSET_RULES_SCHEMA)

    @property
    def channel_rules(self) -> DataFrame:
        return self._read("channel_rules", schemas.CHANNEL_RULES_SCHEMA)

    @property
    def saved_rollups(self) -> DataFrame:
        return self._read("saved_rollups", schemas.SAVED_ROLLUPS_SCHEMA)

    @property
    def query_responses(self) -> DataFrame:
        return self._read("query_responses", schemas.QUERY_RESPONSES_SCHEMA)

    @property
    def rollup_files(self) -> DataFrame:
        return self._read("rollup_files", schemas.ROLLUP_FILES_SCHEMA)

    @property
    def legacy_rollups(self) -> DataFrame:
        return self._read("legacy_rollups", schemas.SAVED_ROLLUPS_SCHEMA)

    @property
    def feature_files(self) -> DataFrame:
        return self._read("feature_files", schemas.FEATURE_FILES_SCHEMA)


def read_table(
    spark: SparkSession, source: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read files, or a catalog table if ``file_format`` is ``table``, and conform the result to ``schema``.

    Self-describing sources are validated first, because reading them with an explicit schema would
    silently fill missing columns with nulls. JSON Lines files have no embedded schema to validate.
    """
    if file_format == "table":
        source_df = spark.table(source)
    elif file_format == "csv":
        source_df = spark.read.csv(source, header=True, escape='"')
    elif file_format == "json":
        read_schema = StructType()
        for field in schema:
            read_schema.add(
                field.name,
                (
                    StringType()
                    if field.dataType == TimestampNTZType()
                    else field.dataType
                ),
            )
        source_df = spark.read.json(source, read_schema, mode="FAILFAST")
    else:
        source_df = spark.read.load(source, file_format)
    return conform_to_schema(source_df, schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types, failing if any are missing.

    Timestamps may be strings, epoch milliseconds or ``TimestampType``. Scalars are wrapped where an array is expected.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [name for name in schema.names if name not in source_types]
    if missing_columns:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_columns)}")
    casts = {
        field.name: _cast_column(
            col(field.name), source_types[field.name], field.dataType
        )
        for field in schema
        if source_types[field.name] != field.dataType
    }
    return df.select(*schema.names).withColumns(casts)


def _cast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    match target_type, source_type:
        case TimestampNTZType(), StringType():
            return parse_time(column)
        case TimestampNTZType(), LongType():
            return from_epoch(column, timedelta(milliseconds=1))
        case TimestampNTZType(), TimestampType():
            return from_epoch(unix_micros(column), MICROSECOND)
        case ArrayType(), _ if not isinstance(source_type, ArrayType):
            return when(column.isNotNull(), array(column)).cast(target_type)
        case _:
            return column.cast(target_type)

"""Decode saved JSON responses from a remote query service into rollup rows.

A response body has the form ``{"columns": [...], "data": [record, ...]}``, with one record per rollup row.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    posexplode_outer,
    transform,
    when,
)

from moodgrid.functions.evaluation import evaluate_once
from moodgrid.functions.time import parse_time
from moodgrid.operators.cleaning import nullify_non_finite
from moodgrid.schemas import EMOTION_SUMS, QUERY_RESPONSES_SCHEMA, SOURCE_COLUMNS, TIME

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_SCORES = ("sentiment", *EMOTION_SUMS)
_ERROR_COLUMNS = ("status_code", "body", "reason")

# Variants preserve each value's JSON type. A string field would also accept numbers and objects, and reserialize them.
_RECORD_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in (TIME, 'volume', *SOURCE_COLUMNS, *_SCORES))}>"


def _parse_envelope(element_type: str) -> Column:
    """Parse the response body, returning null unless it is exactly one JSON object.

    Spark's parser ignores content after the first value. To detect trailing content, parse the body as the first
    element of an array and require a random sentinel as the next element.
    """
    sentinel = uuid.uuid4().hex
    schema = f"array<struct<columns: array<string>, data: array<{element_type}>, `{sentinel}`: boolean>>"
    parsed = from_json(
        concat(lit("["), "body", lit(f',{{"{sentinel}":true}}]')), schema, _JSON_OPTIONS
    )
    return transform(
        array(parsed),
        lambda arr: when(get(arr, 1)[sentinel], arr[0].dropFields(f"`{sentinel}`")),
    )[0]


def _with_records(responses: DataFrame) -> DataFrame:
    """Add ``records`` for valid responses and a failure ``reason`` for invalid ones."""
    envelope = col("envelope")
    is_status_ok = col("status_code") == 200
    parsed_df = responses.withColumn(
        "envelope", evaluate_once(when(is_status_ok, _parse_envelope(_RECORD_SCHEMA)))
    )
    # A non-object element makes the whole array fail to parse. Reparse as variants so only that element becomes null.
    fallback = when(
        envelope["columns"].isNotNull(),
        _parse_envelope("variant")["data"].try_cast(f"array<{_RECORD_SCHEMA}>"),
    )
    reason = (
        when(col("status_code").isNull(), "no_answer")
        .when(~is_status_ok, "bad_status")
        .when(col("body").isNull(), "no_body")
        .when(envelope.isNull(), "not_a_json_object")
        .when(
            envelope["columns"].isNull() | col("records").isNull(), "not_a_result_set"
        )
    )
    records_df = parsed_df.withColumn(
        "records", evaluate_once(coalesce(envelope["data"], fallback))
    )
    return records_df.withColumn("reason", reason).withColumns(
        {
            "records": when(col("reason").isNull(), col("records")),
            "body": when(reason.isNotNull(), col("body")),
        }
    )


def _extract_typed_field(name: str, type_predicate: str, sql_type: str) -> Column:
    """Cast a record field to ``sql_type`` if its JSON type satisfies ``type_predicate``; otherwise return null."""
    return expr(
        f"if(schema_of_variant(record.{name}) {type_predicate}, try_cast(record.{name} AS {sql_type}), null)"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one typed rollup row per record in valid responses, and one row with a ``reason`` per failed response.

    Records include ``response_id``, ``fetched_at`` and a 1-based ``record_no``. Fields are matched by name; missing or
    mistyped fields become null and extra fields are ignored. Use ``split_responses`` to separate records from failures.
    """
    exploded_df = _with_records(responses).select(
        "*", posexplode_outer("records").alias("place", "record")
    )
    string_columns = {
        name: _extract_typed_field(name, "= 'STRING'", "string")
        for name in (TIME, *SOURCE_COLUMNS)
    }
    typed_df = exploded_df.filter(
        col("place").isNotNull() | col("reason").isNotNull()
    ).withColumns(string_columns)
    return nullify_non_finite(
        typed_df.select(
            "response_id",
            (col("place") + 1).alias("record_no"),
            "asset",
            parse_time(TIME).alias(TIME),
            _extract_typed_field("volume", "= 'BIGINT'", "bigint").alias("volume"),
            *SOURCE_COLUMNS,
            *(
                _extract_typed_field(
                    name, "NOT IN ('STRING', 'BOOLEAN')", "double"
                ).alias(name)
                for name in _SCORES
            ),
            "fetched_at",
            *_ERROR_COLUMNS,
        )
    )


def split_responses(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_responses`` into records and failed responses, each with its own schema."""
    is_valid = col("reason").isNull()
    return df.filter(is_valid).drop(*_ERROR_COLUMNS), df.filter(~is_valid).select(
        *QUERY_RESPONSES_SCHEMA.names, "reason"
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Return the records from valid responses."""
    return split_responses(
        parse_responses(responses.filter(col("status_code") == 200))
    )[0]


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that cannot be decoded, each with a failure ``reason``."""
    return split_responses(parse_responses(responses))[1]

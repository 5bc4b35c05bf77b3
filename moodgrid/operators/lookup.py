"""Label rows by looking up their terms in a rule table."""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    crc32,
    first,
    flatten,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from moodgrid.operators.joins import skew_aware_join

INLINE_LIMIT_SETTING = "spark.moodgrid.rules.inlineLimit"
DEFAULT_INLINE_LIMIT = 20_000


class RuleIndex:
    """An index of ``(column, term, label)`` rules. A row gets the label if that column contains the term.

    Up to ``spark.moodgrid.rules.inlineLimit`` entries are inlined in the query plan as a hash table, so labelling
    needs no shuffle. Larger rule sets are joined instead, with the same result. Either way the input is read once.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.toDF("column", "term", "label").dropna()
        limit = int(
            entries.sparkSession.conf.get(
                INLINE_LIMIT_SETTING, str(DEFAULT_INLINE_LIMIT)
            )
        )
        head = self._entries.take(limit + 1)
        self._inline = head if len(head) <= limit else None

    def with_labels(
        self, df: DataFrame, output_columns: Mapping[str, str]
    ) -> DataFrame:
        """Add an array of matching labels, which may contain duplicates, for each input column.

        ``output_columns`` maps each input column, holding a term or an array of terms, to its output column.
        """
        if self._inline is None:
            return self._join(df, output_columns)
        return df.withColumns(
            {name: self._look_up(df, column) for column, name in output_columns.items()}
        )

    def _look_up(self, df: DataFrame, column: str) -> Column:
        """Build an expression that looks up the labels for ``column`` in the inlined rules.

        Spark scans a map literal linearly, so the terms are hashed into many small maps by CRC32.
        """
        entries = sorted(
            {
                (term, label)
                for entry_column, term, label in self._inline
                if entry_column == column
            }
        )
        buckets = [{} for _ in range(len(entries) + 1)]
        for term, label in entries:
            buckets[zlib.crc32(term.encode()) % len(buckets)].setdefault(
                term, []
            ).append(label)
        hash_table = from_json(
            lit(json.dumps(buckets)), "array<map<string, array<string>>>"
        )

        def get_labels(term: Column) -> Column:
            return _coalesce_to_empty_array(
                hash_table[(crc32(term) % len(buckets)).cast("int")][term]
            )

        if _is_array_column(df, column):
            return _coalesce_to_empty_array(flatten(transform(column, get_labels)))
        return get_labels(col(column))

    def _join(self, df: DataFrame, output_columns: Mapping[str, str]) -> DataFrame:
        """Explode each row into its terms, join them to the rules, and regroup by row.

        Only the first exploded record carries the original row.
        """

        def tag_terms(column: str) -> Column:
            terms = (
                _coalesce_to_empty_array(col(column))
                if _is_array_column(df, column)
                else array(column)
            )
            return transform(
                terms,
                lambda term: struct(lit(column).alias("column"), term.alias("term")),
            )

        numbered = df.select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("row_no"),
            concat(*map(tag_terms, output_columns)).alias("terms"),
        )
        exploded = numbered.select(
            "row", "row_no", posexplode_outer("terms").alias("place", "held")
        )
        exploded = exploded.select(
            "row_no",
            "held.*",
            when(coalesce("place", lit(0)) == 0, col("row")).alias("row"),
        )
        labels = self._entries.groupBy("column", "term").agg(
            collect_set("label").alias("labels")
        )
        label_aggs = (
            flatten(collect_list(when(col("column") == column, col("labels")))).alias(
                name
            )
            for column, name in output_columns.items()
        )
        grouped = skew_aware_join(exploded, labels, ["column", "term"], "left").groupBy(
            "row_no"
        )
        return grouped.agg(
            first("row", ignorenulls=True).alias("row"), *label_aggs
        ).select("row.*", *output_columns.values())


def _is_array_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def _coalesce_to_empty_array(string_array: Column) -> Column:
    return coalesce(string_array, array().cast("array<string>"))

"""DataFrame transformations shared by the corpus operators. All use built-in functions only."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    floor,
    length,
    lit,
    log2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zip_with,
)

from moodgrid.functions.evaluation import evaluate_once
from moodgrid.llm.columns import let
from moodgrid.operators.joins import split_by_bitmap
from moodgrid.session import materialize

BROADCAST_SETTING = "spark.moodgrid.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column. The struct is evaluated once, regardless of later filters."""
    tmp_col = temp_column_name("result")
    df = df.withColumn(tmp_col, evaluate_once(struct_col))
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def unpack_struct(
    df: DataFrame, col_name: str, updates: Mapping[str, Column]
) -> DataFrame:
    """Select the fields of the struct ``col_name`` as top-level columns, adding or replacing those in ``updates``.

    Operators wrap their input rows in a struct to avoid name collisions with temporary columns.
    """
    struct_col = col(col_name)
    for field, value in updates.items():
        struct_col = struct_col.withField(field, value)
    return df.select(struct_col.alias(col_name)).select(f"{col_name}.*")


def join_narrow(
    df: DataFrame,
    narrow_df: DataFrame,
    how: str,
    on: Sequence[str] = ("doc_id",),
    fixed_width: bool = True,
) -> DataFrame:
    """Join wide rows, such as documents, to a narrow table of a few numeric columns using null-safe equality.

    ``narrow_df`` is counted and, up to ``spark.moodgrid.llm.broadcastRows`` rows, broadcast to avoid shuffling the
    wide rows. Above that limit, or if ``fixed_width`` is false, only the rows that may match are shuffled.
    ``how`` is inner, left, semi or anti. Non-key columns of ``narrow_df`` replace those of the same name in ``df``.
    """
    narrow_df = materialize(narrow_df)
    df = df.drop(*(name for name in narrow_df.columns if name not in on))

    def join_with_hint(left: DataFrame, strategy: str) -> DataFrame:
        keys = {key: temp_column_name(key) for key in on}
        right = narrow_df.withColumnsRenamed(keys).hint(strategy)
        return left.join(
            right, [col(key).eqNullSafe(col(keys[key])) for key in on], how
        ).drop(*keys.values())

    if fixed_width and narrow_df.count() <= _get_broadcast_row_limit(df):
        return join_with_hint(df, "broadcast")
    candidates, unmatched = split_by_key_bitmap(df, narrow_df.select(*on))
    joined = join_with_hint(candidates, "merge")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def split_by_key_bitmap(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a hash bitmap of ``keys``.

    ``df`` is not shuffled. The broadcast bitmap has at most ``spark.moodgrid.llm.broadcastRows`` machine words.
    """
    return split_by_bitmap(df, keys, max(_get_broadcast_row_limit(df), 1))


def replace_spans(docs: DataFrame, edits: DataFrame, replacement: str) -> DataFrame:
    """Replace the sorted, disjoint byte ``spans`` listed in ``edits`` for each ``doc_id`` with ``replacement``.

    If ``edits`` has a ``text_hash`` column, each edit applies only to the text with that ``xxhash64``, not to others
    with the same id. Only texts that may have an edit are shuffled.
    """
    join_keys = [name for name in ("doc_id", "text_hash") if name in edits.columns]
    keyed_docs = docs.select(
        struct("*").alias("doc"), "doc_id", xxhash64("text").alias("text_hash")
    )
    joined = join_narrow(
        keyed_docs,
        edits.select(*join_keys, "spans"),
        "left",
        join_keys,
        fixed_width=False,
    )
    text = col("doc.text")

    def apply_edits(data: Column) -> Column:
        starts = array_prepend("spans.end_byte", lit(0).cast("bigint"))
        ends = array_append("spans.start_byte", length(data).cast("bigint"))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return concat_ws(replacement, segments)

    result = when(col("spans").isNull() | text.isNull(), text).otherwise(
        let(text.cast("binary"), apply_edits)
    )
    return unpack_struct(joined, "doc", {"text": result})


def with_prefix_sums(
    df: DataFrame,
    sum_cols: Mapping[str, Column],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum within each ``by`` group for every named expression in ``sum_cols``.

    Rows are evenly range-partitioned and only partition totals are carried forward, so a single group can span the
    whole dataset. Sampling the range boundaries reads ``df`` twice. The ``by`` columns must not be null.
    """
    pid_col = temp_column_name("range")
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(pid_col, spark_partition_id())
    )
    prior_partitions = (
        Window.partitionBy(*by)
        .orderBy(pid_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy(*by, pid_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy(*by, pid_col)
        .agg(*(F.sum(value).alias(name) for name, value in sum_cols.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(prior_partitions), lit(0))
                for name in sum_cols
            }
        )
    )
    sums = {
        name: col(name) + coalesce(F.sum(value).over(prior_rows), lit(0))
        for name, value in sum_cols.items()
    }
    return (
        partitioned.join(partition_offsets, [*by, pid_col])
        .withColumns(sums)
        .drop(pid_col)
    )


def approx_top_k_condition(df: DataFrame, score: Column, limit: int) -> Column:
    """Return a filter condition using the lowest positive ``score`` threshold that selects at most ``limit`` rows.

    The threshold comes from a histogram with eight buckets per doubling, which avoids a global sort and keeps ties
    together.
    """
    bucket = floor(8 * log2(score))
    condition, cumulative_count = lit(False), 0
    for bucket_id, count in sorted(
        df.filter(score > 0).groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            break
        condition = (score > 0) & (bucket >= bucket_id)
    return condition


def _get_broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex}"

"""Join helpers for cases where both sides grow with the data."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from moodgrid.functions.text import quoted


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a sort-merge join so that neither side is broadcast.

    Spark's size estimates ignore ``explode``, so it may mistake a large exploded side for a small one.
    """
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)


def skew_aware_join(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only when both sides of the join come directly from a
    shuffle. An aggregate is already partitioned by its key and would skip that shuffle, so the join key is
    passed through a generator, which hides the existing partitioning from the planner.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    value_columns = (
        col(quoted(name)) for name in aggregated.columns if name not in join_keys
    )
    return shuffle_join(
        df,
        aggregated.select(inline(array(struct(*join_keys))), *value_columns),
        join_keys,
        how,
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi-join on all columns of ``keys``."""
    renamed_keys = keys.toDF(*(f"wanted_{name}" for name in keys.columns))
    return df.join(
        renamed_keys,
        [col(name).eqNullSafe(col(f"wanted_{name}")) for name in keys.columns],
        "left_semi",
    )


def split_by_bitmap(
    df: DataFrame, keys: DataFrame, n_words: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not, without shuffling it.

    The keys are hashed into a broadcast bitmap (a single-hash Bloom filter) of at most ``n_words`` 64-bit words.
    """
    key_hash = xxhash64(*(col(name).cast("string") for name in keys.columns))
    word_index = pmod(shiftright(key_hash, 6), lit(n_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    index_column, bits_column = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("place", "bits")
    )
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = keys.groupBy(word_index.alias(index_column)).agg(
        bit_or(mask).alias(bits_column)
    )
    joined = df.join(broadcast(bitmap), word_index == col(index_column), "left")
    is_set = bit_get(bits_column, bit_index).eqNullSafe(1)
    return joined.filter(is_set).drop(index_column, bits_column), joined.filter(
        ~is_set
    ).drop(index_column, bits_column)

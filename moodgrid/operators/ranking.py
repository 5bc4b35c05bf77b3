"""Select the top N rows per group.

Spark applies a limit on ``row_number`` both before and after the shuffle, so each task shuffles at most
``n`` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``."""
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= n)


def max_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the single row with the highest ``order_by`` values in each group, ranking nulls lowest."""
    descending = [desc_nulls_last(column) for column in order_by]
    return top_n_per_group(df, by, descending, 1, "_place").drop("_place")

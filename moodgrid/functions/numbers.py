"""Numeric expressions that treat NaN and infinities as missing.

Expressions that are applied to every metric of a table are written as SQL snippets. A feature table has
hundreds of columns, and a snippet costs one call into the JVM where the ``Column`` operators cost dozens.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, expr, stddev_pop, try_divide, when

from moodgrid.functions.text import quoted


def finite(col_name: str) -> Column:
    """Return the column's value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return expr(
        f"if(abs({quoted(col_name)}) < double('Infinity'), {quoted(col_name)}, null)"
    )


def weighted_sum(value_col: str, weight_col: str = "volume") -> Column:
    """Return an aggregate that sums each value times its weight."""
    return expr(f"sum({quoted(value_col)} * {quoted(weight_col)})")


def non_null_weight_sum(value_col: str, weight_col: str = "volume") -> Column:
    """Return an aggregate that sums the weights of rows with a non-null value."""
    return expr(f"sum(if({quoted(value_col)} IS NULL, null, {quoted(weight_col)}))")


def weighted_mean(value_col: str, weight_col: str = "volume") -> Column:
    """Aggregate rows with a non-null value and weight into a weighted mean; null if their weights sum to 0."""
    return try_divide(
        weighted_sum(value_col, weight_col), non_null_weight_sum(value_col, weight_col)
    )


def varies(column: Column | str) -> Column:
    """Check whether a group's values are non-constant. Unlike variance, this is unaffected by rounding error."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate, which is null if either column is constant."""
    return when(
        varies(x) & varies(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def share_of_group(value_col: str, *group_keys: str) -> Column:
    """Return each row's share of its group total. Groups must be small, as each is one window partition."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_keys))


def relative_change(before: str, after: str) -> Column:
    """Return ``after / before - 1``, or null if either is missing."""
    return try_divide(after, before) - 1

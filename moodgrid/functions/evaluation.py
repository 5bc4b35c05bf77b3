"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Use at most once per ``select`` or ``withColumn``.

    Spark inlines a regular column's expression into every filter on that column. It cannot inline the output
    of ``explode``, so the value is wrapped in a single-element array and exploded.
    """
    return explode(array(expr))

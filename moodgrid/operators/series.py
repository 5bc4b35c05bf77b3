"""Time series operators: next-row lookup, gap filling, interpolation and rolling windows.

A series is the set of rows with the same ``by`` key, with at most one row per timestamp. No operator here
processes a whole series in one task. Each partitions the series into time chunks, and only one or two
boundary rows per chunk are brought together to propagate values across chunks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from moodgrid.functions.text import quoted
from moodgrid.functions.time import (
    EPOCH,
    MICROSECOND,
    steps_between,
    time_floor,
    timestamp,
)
from moodgrid.schemas import TIME

STEPS_PER_CHUNK = 1000


def order_by_time(df: DataFrame, by: Sequence[str] = ("asset",)) -> DataFrame:
    """Sort each series by time. Unlike hash partitioning, range partitioning lets a long series span several tasks."""
    return df.repartitionByRange(*by, TIME).sortWithinPartitions(*by, TIME)


def _split_into_chunks(
    df: DataFrame, by: Sequence[str], period: timedelta
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the rows assigned to time chunks, a per-chunk window, and a window over chunk boundaries.

    The boundary window puts the first and last rows of all chunks of a series in one partition. Each chunk's
    interior rows form a separate partition, where the results of that window are not meaningful.
    """
    chunk_window = Window.partitionBy(*by, "_chunk")
    ordered_window = chunk_window.orderBy(TIME)
    chunked = df.withColumn("_chunk", time_floor(TIME, period * STEPS_PER_CHUNK))
    is_inner = (
        lag(TIME).over(ordered_window).isNotNull()
        & lead(TIME).over(ordered_window).isNotNull()
    )
    return (
        chunked.withColumn("_inner", when(is_inner, col("_chunk"))),
        chunk_window,
        Window.partitionBy(*by, "_inner"),
    )


def with_next_row(
    df: DataFrame, by: Sequence[str], period: timedelta, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``next``, a struct of the next row's timestamp and ``columns``; null for the last row of a series.

    ``period`` is the approximate minimum interval between rows, and only determines the chunk size.
    """
    chunked, chunk_window, boundary_window = _split_into_chunks(df, by, period)
    next_row = lead(struct(TIME, *map(quoted, columns)))
    with_chunk_lead = chunked.withColumn(
        "next", next_row.over(chunk_window.orderBy(TIME))
    )
    return with_chunk_lead.withColumn(
        "next", coalesce("next", next_row.over(boundary_window.orderBy(TIME)))
    ).drop("_chunk", "_inner")


def forward_fill_rows(
    df: DataFrame,
    by: Sequence[str],
    period: timedelta,
    columns: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Forward-fill each row to every time step before the next row of its series.

    ``at_most`` caps the number of copies, and gives the last row of a series that many instead of one. Each copy has
    its own timestamp, its distance in steps from the original in ``offset``, and ``next`` from ``with_next_row``.
    Rows are exploded one chunk at a time, so a multi-year gap never creates one huge array.
    """
    last_offset = greatest(
        least(steps_between(TIME, f"next.{TIME}", period), lit(at_most)) - 1, lit(0)
    )
    exploded = (
        with_next_row(df, by, period, columns)
        .withColumn("_last", last_offset)
        .selectExpr("*", f"explode(sequence(0, _last, {STEPS_PER_CHUNK})) AS _block")
        .selectExpr(
            "*",
            f"explode(sequence(_block, least(_block + {STEPS_PER_CHUNK - 1}, _last))) AS offset",
        )
    )
    return exploded.withColumn(TIME, col(TIME) + lit(period) * col("offset")).drop(
        "_last", "_block"
    )


def densify(
    df: DataFrame, period: timedelta, by: Sequence[str] = ("asset",)
) -> DataFrame:
    """Add a row of nulls for each missing time step between the first and last rows of a series."""
    values = struct(*(quoted(name) for name in df.columns if name not in (*by, TIME)))
    filled = forward_fill_rows(df.select(*by, TIME, values.alias("values")), by, period)
    return filled.withColumn("values", when(col("offset") == 0, col("values"))).select(
        *by, TIME, "values.*"
    )


def range_partition_by_chunk(
    df: DataFrame, period: timedelta, by: Sequence[str] = ("asset",)
) -> DataFrame:
    """Range-partition by series and ``chunk``, padding both ends of each chunk with a row of nulls.

    Each chunk can then be gap-filled independently, with no further shuffle. ``df`` should be cheap to recompute.
    """
    chunk_duration = period * STEPS_PER_CHUNK
    series_bounds = df.groupBy(*by).agg(
        F.min(TIME).alias("first"), F.max(TIME).alias("last")
    )
    origin = time_floor("first", chunk_duration)
    chunks = series_bounds.withColumn(
        "number",
        explode(sequence(lit(0), steps_between(origin, "last", chunk_duration))),
    )
    chunk_start = origin + lit(chunk_duration) * col("number")
    chunk_bounds = array(
        greatest(chunk_start, "first"),
        least(chunk_start + (chunk_duration - period), "last"),
    )
    padded = df.unionByName(
        chunks.select(*by, explode(chunk_bounds).alias(TIME)), allowMissingColumns=True
    )
    # Gap filling multiplies the row count, so pin the partition count to stop AQE from coalescing small partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return padded.withColumn(
        "chunk", time_floor(TIME, chunk_duration)
    ).repartitionByRange(num_partitions, *by, "chunk")


def densify_chunks(
    chunked: DataFrame, period: timedelta, by: Sequence[str] = ("asset",)
) -> DataFrame:
    """Fill gaps and sort chunked data, equivalent to ``densify`` followed by ``order_by_time``.

    Expects one row per series and timestamp, partitioned by ``range_partition_by_chunk``.
    """
    value_columns = [
        name for name in chunked.columns if name not in (*by, "chunk", TIME)
    ]
    next_time = lead(TIME).over(Window.partitionBy(*by, "chunk").orderBy(TIME))
    with_gaps = chunked.withColumn(
        "gap", coalesce(steps_between(TIME, next_time, period) - 1, lit(0))
    )
    offset = col("offset")
    filled = with_gaps.withColumn("offset", explode(sequence(lit(0), "gap"))).select(
        *by,
        (col(TIME) + lit(period) * offset).alias(TIME),
        *(when(offset == 0, col(quoted(name))).alias(name) for name in value_columns),
    )
    return filled.sortWithinPartitions(*by, TIME)


def with_nearest_non_null(
    df: DataFrame,
    columns: Sequence[str],
    period: timedelta,
    by: Sequence[str],
    sides: Sequence[str] = ("before", "after"),
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_after``: the nearest non-null ``(time, value)`` in each direction.

    A row with a non-null value uses its own. Values are propagated within each chunk, then across the chunks'
    boundary rows, and finally from the boundary rows back into each chunk.
    """
    chunked, chunk_window, boundary_window = _split_into_chunks(df, by, period)
    point_exprs = {
        name: f"if({quoted(name)} IS NULL, null, ({TIME} AS time, {quoted(name)} AS value))"
        for name in columns
    }
    chunked = chunked.withColumns(
        {
            f"{name}_{side}": expr(point_exprs[name])
            for name in columns
            for side in sides
        }
    )
    for window in (chunk_window, boundary_window, chunk_window):
        for side in sides:
            order = asc(TIME) if side == "before" else desc(TIME)
            running_window = window.orderBy(order).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            fill_columns = [f"{name}_{side}" for name in columns]
            chunked = chunked.withColumns(
                {
                    name: last(quoted(name), True).over(running_window)
                    for name in fill_columns
                }
            )
    return chunked.drop("_chunk", "_inner")


def interpolated(column: str) -> Column:
    """Linearly interpolate between the column's nearest non-null values, forward-filling after the last one."""
    before = col(quoted(f"{column}_before"))
    after = col(quoted(f"{column}_after"))
    fraction = try_divide(
        steps_between(before["time"], TIME, MICROSECOND),
        steps_between(before["time"], after["time"], MICROSECOND),
    )
    return coalesce(
        before["value"] + (after["value"] - before["value"]) * fraction, before["value"]
    )


def interpolate(
    df: DataFrame,
    columns: Sequence[str],
    period: timedelta,
    by: Sequence[str] = ("asset",),
) -> DataFrame:
    """Linearly interpolate nulls between non-null values, and forward-fill trailing nulls.

    Leading nulls in a series are left unchanged.
    """
    with_neighbours = with_nearest_non_null(df, columns, period, by)
    return with_neighbours.withColumns(
        {name: interpolated(name) for name in columns}
    ).selectExpr(*map(quoted, df.columns))


def fill_zero(df: DataFrame) -> DataFrame:
    """Replace nulls with 0 in every int, bigint and double column."""
    numeric_types = ("int", "bigint", "double")
    return df.selectExpr(
        *(
            (
                f"coalesce({quoted(name)}, 0) AS {quoted(name)}"
                if dtype in numeric_types
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


class LookbackWindow:
    """Window functions over a series with a lookback of at most ``steps`` time steps.

    Each chunk includes the overlap rows it needs from the end of the previous chunk. Add window columns to
    ``rows``, then pass the result to ``own_rows`` to drop the overlap rows.
    """

    def __init__(
        self,
        series: DataFrame,
        period: timedelta,
        steps: int,
        by: Sequence[str] = ("asset",),
    ):
        chunk_steps = max(STEPS_PER_CHUNK, 4 * steps)
        primary_chunk = time_floor(TIME, period * chunk_steps)
        overlap_chunk = time_floor(col(TIME) + period * steps, period * chunk_steps)
        self._window = Window.partitionBy(*by, "_chunk").orderBy("_step")
        self.rows = series.select(
            "*",
            steps_between(timestamp(EPOCH), TIME, period).alias("_step"),
            posexplode(array_distinct(array(primary_chunk, overlap_chunk))).alias(
                "_borrowed", "_chunk"
            ),
        )

    def steps_ago(self, max_lag: int, min_lag: int = 0) -> WindowSpec:
        """Return a range frame from ``max_lag`` to ``min_lag`` steps before the current row. Steps may be missing."""
        return self._window.rangeBetween(-max_lag, -min_lag)

    def earlier(self, column: str, steps: int) -> Column:
        """Return the column lagged by exactly ``steps`` time steps, or null if that step has no row."""
        return first(column).over(self.steps_ago(steps, steps))

    @staticmethod
    def own_rows(df: DataFrame) -> DataFrame:
        return df.filter(col("_borrowed") == 0).drop("_step", "_borrowed", "_chunk")

"""Time expressions. All timestamps are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    regexp_extract,
    substring,
    when,
)

from moodgrid.schemas import TIME

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)

_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    rf"\A([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_HOURS_MINUTES}:[0-5][0-9](?:\.[0-9]{{1,6}})?)"
    rf"(?:Z|[+-]{_HOURS_MINUTES})?\z"
)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def micros(duration: timedelta) -> int:
    """Convert a positive duration to microseconds."""
    if duration <= timedelta(0):
        raise ValueError(f"A period must be positive, not {duration}")
    return duration // MICROSECOND


def steps_between(start: Column | str, end: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods from ``start`` to ``end``, negative if ``end`` comes first."""
    return call_function("div", _to_column(end) - _to_column(start), lit(period))


def epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return steps_between(timestamp(EPOCH), time, MICROSECOND)


def from_epoch(count: Column | str, unit: timedelta) -> Column:
    """Return the timestamp ``count`` units after the Unix epoch."""
    return timestamp(EPOCH) + lit(unit) * _to_column(count)


def time_floor(time: Column | str, period: timedelta) -> Column:
    """Round ``time`` down to its window start. Windows align to the epoch (midnight if ``period`` divides a day)."""
    return _to_column(time) - lit(MICROSECOND) * pmod(
        epoch_micros(time), micros(period)
    )


def time_ceil(time: Column | str, period: timedelta) -> Column:
    """Return the first window boundary at or after ``time``."""
    return _to_column(time) + lit(MICROSECOND) * pmod(
        -epoch_micros(time), micros(period)
    )


def date_of(time: Column | str = TIME) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_column(time).cast("date")


def since(cutoff: datetime | None, time: Column | str = TIME) -> Column:
    """Check whether a timestamp is at or after ``cutoff``; always true if ``cutoff`` is None."""
    return lit(True) if cutoff is None else _to_column(time) >= timestamp(cutoff)


def within(
    start: datetime | None, end: datetime | None, time: Column | str = TIME
) -> Column:
    """Check whether a timestamp is in ``[start, end)``. Pass None to leave either side unbounded."""
    return since(start, time) if end is None else since(start, time) & ~since(end, time)


def step_deadline(period: timedelta, grace: timedelta) -> Column:
    """Return the latest arrival time at which a post is still included in its window."""
    return time_floor(TIME, period) + (period + grace)


def is_late(period: timedelta, grace: timedelta) -> Column:
    """Check whether a post arrived more than ``grace`` after the end of its window."""
    return col("ingested_at") > step_deadline(period, grace)


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp string to UTC, returning null if it is invalid.

    The accepted format is a valid ``YYYY-MM-DD``, ``T`` or a space, a valid ``hh:mm:ss``, up to six fractional digits,
    and optionally ``Z`` or an offset such as ``+02:00``. A plain cast would be far more lenient, and would drop
    the offset instead of applying it.
    """
    text = _to_column(text)
    local_time = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    has_offset = substring(text, -6, 1).isin("+", "-")
    offset = when(
        has_offset, substring(text, -6, 6).try_cast("interval hour to minute")
    )
    return local_time - offset.otherwise(timedelta(0))

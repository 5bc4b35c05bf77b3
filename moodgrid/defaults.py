"""Default job settings. Every function that uses one also accepts it as a parameter."""

from datetime import datetime, timedelta

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
FOUR_HOURS = timedelta(hours=4)
DAY = timedelta(days=1)

# Earliest timestamp to process (UTC, inclusive).
CUTOFF = datetime(2023, 10, 17)

# Allowed lateness: how long after the end of its time window a post may arrive without being considered late.
GRACE = timedelta(minutes=5)

# The channels of a feature table, in column order.
CHANNELS = (
    "microblog",
    "linkboard",
    "video",
    "imageboard",
    "news",
    "financial",
    "crypto",
)

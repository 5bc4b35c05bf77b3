"""Batch DuckDB SQL equivalents of the streaming queries' final output."""

from moodgrid.queries.features_sql import features, pivot_channels_sql
from moodgrid.queries.inputs_sql import (
    IS_LATE,
    MATCHES,
    ROLLUP_AGGREGATES,
    SAVED_ROLLUP,
    TIME_BUCKET,
    VALID_PRICES,
    bucket,
)
from moodgrid.queries.market_sql import OHLC_AGGREGATES

DISTINCT_POST_VOLUME = f"""WITH {MATCHES}
SELECT asset, {TIME_BUCKET} AS __time, count(DISTINCT (post_id, __time)) AS volume, min(__time) AS first_time,
    max(__time) AS last_time
FROM matches GROUP BY 1, 2"""

ATTENTION_EPISODES = f"""WITH {MATCHES},
marked AS (
    SELECT *, __time - lag(__time) OVER (PARTITION BY asset, domain ORDER BY __time) > INTERVAL 30 MINUTE AS starts
    FROM matches),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY asset, domain ORDER BY __time) AS episode FROM marked)
SELECT asset, domain, min(__time) AS first_time, max(__time) AS last_time, count(*) AS volume,
    avg(sentiment) AS sentiment
FROM numbered GROUP BY asset, domain, episode"""

CLOSED_BUCKETS = f"""WITH {MATCHES}
SELECT asset, {TIME_BUCKET} AS __time, {ROLLUP_AGGREGATES} FROM matches WHERE NOT {IS_LATE} GROUP BY 1, 2"""

SENTIMENT_ALERTS = f"""WITH {MATCHES},
hours AS (
    SELECT asset, {bucket("1 hour")} AS __time, avg(sentiment) AS mood FROM matches
    WHERE sentiment IS NOT NULL AND ingested_at <= {bucket("1 hour")} + INTERVAL 65 MINUTE
    GROUP BY 1, 2 HAVING count(*) >= 3),
changes AS (
    SELECT asset, __time, mood < 0 AS opens FROM hours WHERE mood <= -0.25 OR mood >= 0
    QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY asset ORDER BY __time)),
alerts AS (
    SELECT asset, __time AS opened_at, lead(__time) OVER (PARTITION BY asset ORDER BY __time) AS cleared_at
    FROM changes QUALIFY opens)
SELECT asset, opened_at, cleared_at, min(mood) AS lowest_sentiment FROM alerts JOIN hours USING (asset)
WHERE __time >= opened_at AND (cleared_at IS NULL OR __time < cleared_at) GROUP BY 1, 2, 3"""

HOURLY_PRICE_BARS = f"WITH {VALID_PRICES} SELECT token, {bucket('1 hour')} AS __time, {OHLC_AGGREGATES} FROM usable GROUP BY 1, 2"

SENTIMENT_WITH_PRICES = f"""WITH {MATCHES}
SELECT asset, __time, volume, sentiment, close_value
FROM (
    SELECT asset, token, {bucket("1 hour")} AS __time, count(*) AS volume, avg(sentiment) AS sentiment
    FROM matches GROUP BY 1, 2, 3)
LEFT JOIN ({HOURLY_PRICE_BARS}) USING (token, __time)"""

HOURLY_CHANNEL_FEATURES = f"""WITH {SAVED_ROLLUP}, {features("saved", "1 hour")}
SELECT asset, __time, {pivot_channels_sql(["volume", "sentiment"], "coalesce(@, 0)")},
    coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM steps GROUP BY 1, 2"""

SOURCE_ARRIVALS = f"""SELECT {bucket("1 hour", "ingested_at")} AS arrived_from, domain, source_type, count(*) AS n_rows,
    count(*) FILTER ({IS_LATE}) AS n_late, avg(epoch_us(ingested_at) - epoch_us(__time)) / 1e6 AS mean_delay_seconds
FROM posts GROUP BY 1, 2, 3"""

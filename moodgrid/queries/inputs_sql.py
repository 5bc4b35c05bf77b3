"""DuckDB CTEs and expressions over the input tables, shared by the reference queries.

The SQL favors easily verified correctness on small tables over performance, and shares no logic with the operators.
"""

from collections.abc import Iterable

from moodgrid.defaults import CHANNELS
from moodgrid.schemas import EMOTION_SCORES, EMOTION_SUMS, SCORES


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``@`` with that name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def bucket(period: str, time_expr: str = "__time") -> str:
    return f"time_bucket(INTERVAL '{period}', {time_expr}, TIMESTAMP '1970-01-01')"


def parse_time_sql(column: str) -> str:
    """Return SQL that parses a string column as a UTC timestamp, yielding null for invalid values."""
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    )
    return rf"""CASE WHEN regexp_full_match({column}, '{timestamp_pattern}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        THEN try_cast(regexp_extract({column}, '{timestamp_pattern}') AS TIMESTAMP) - to_minutes(
            CASE WHEN regexp_matches({column}, '[+-]\d\d:\d\d$')
            THEN if({column}[-6] = '-', -1, 1) * (60 * try_cast({column}[-5:-4] AS INT) + try_cast({column}[-2:] AS INT))
            ELSE 0 END) END"""


def price_as_of_sql(token_expr: str, time_expr: str) -> str:
    """Return a subquery for the as-of price with a 24-hour lookback. Requires the ``VALID_PRICES`` CTE."""
    return f"""(SELECT arg_max(u.value, u.__time) FROM usable u
        WHERE u.token = {token_expr} AND u.__time <= {time_expr} AND u.__time >= {time_expr} - INTERVAL 24 HOUR)"""


CUTOFF = "TIMESTAMP '2023-10-17'"
TIME_BUCKET = bucket("15 minutes")
FINITE_OR_NULL = "if(isfinite(@), @, NULL) AS @"
IS_LATE = f"ingested_at > {TIME_BUCKET} + INTERVAL 20 MINUTE"
WEIGHTED_MEAN = "sum(@ * volume) / nullif(sum(volume) FILTER (@ IS NOT NULL), 0)"
ROLLUP_SCORES = ("sentiment", *EMOTION_SUMS)
ROLLUP_AGGREGATES = f"count(*) AS volume, avg(sentiment) AS sentiment, {expand_template('sum(@) AS sum_@', EMOTION_SCORES)}"
EMOTION_MEANS = expand_template("avg(@) AS avg_@", EMOTION_SCORES)
OUTPUT_CHANNELS = f"(SELECT unnest({list(CHANNELS)}) AS channel)"

SCORED_POSTS = f"""scored AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * REPLACE ({expand_template(FINITE_OR_NULL, SCORES)}) FROM posts)"""

MATCHES = f"""{SCORED_POSTS},
tagged AS (
    SELECT * FROM (
        SELECT p.*, r.asset, r.asset_class, r.token, coalesce(len(r.topic_ids), 0) > 0 AS tracked,
            coalesce(list_has_any(p.topics, r.topic_ids), false) AS by_topic,
            coalesce(list_has_any(p.top_keywords, r.keywords), false) AS by_keyword
        FROM scored p, asset_rules r)
    WHERE by_topic OR by_keyword),
matches AS (SELECT * FROM tagged WHERE tracked AND __time >= {CUTOFF})"""

FRESH_ROLLUP = f"""{MATCHES},
fresh AS (SELECT asset, {TIME_BUCKET} AS __time, domain, source_type, {ROLLUP_AGGREGATES} FROM matches GROUP BY 1, 2, 3, 4)"""

FULL_ROLLUP = f"""{MATCHES},
fresh AS (
    SELECT asset, {TIME_BUCKET} AS __time, domain, source_type, {ROLLUP_AGGREGATES}, {EMOTION_MEANS}
    FROM matches GROUP BY 1, 2, 3, 4)"""

SAVED_ROLLUP = f"""timed AS (
    SELECT asset, __time AS time_text, {parse_time_sql("s.__time")} AS __time, volume, domain, source_type,
        {expand_template(FINITE_OR_NULL, ROLLUP_SCORES)}
    FROM saved_rollups s),
saved AS (SELECT * FROM timed WHERE __time IS NOT NULL)"""

VALID_PRICES = f"""usable AS (
    SELECT token, __time, max(value) AS value FROM prices
    WHERE token IS NOT NULL AND __time >= {CUTOFF} AND isfinite(value) AND value > 0 GROUP BY 1, 2)"""


def channel_rows_cte(table: str) -> str:
    """Return the ``fed`` CTE, which contains each row of ``table`` once per matching channel."""
    return f"""fed AS (
    SELECT r.*, c.channel FROM {table} r JOIN (
        SELECT channel, list(match_value) FILTER (match_column = 'domain') AS domains,
            list(match_value) FILTER (match_column = 'source_type') AS types
        FROM channel_rules GROUP BY 1) c
    ON list_contains(c.domains, r.domain) OR list_contains(c.types, r.source_type))"""


def time_grid_sql(table: str, period: str = "15 minutes", key: str = "asset") -> str:
    """Return a subquery that generates every time bucket from each key's first to last timestamp in ``table``."""
    return f"""(SELECT {key}, unnest(generate_series(min(__time), max(__time), INTERVAL '{period}')) AS __time
        FROM {table} GROUP BY 1)"""

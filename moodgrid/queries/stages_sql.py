"""DuckDB reference SQL for the pipeline stage queries."""

from moodgrid.queries.features_sql import (
    CELL_FAMILY_COVERAGE,
    FULL_METRICS,
    METRICS,
    SAVED_FEATURES,
    CELL_SUMMARY,
    CELL_ZERO_COUNTS,
    cells,
    features,
    pivot_channels_sql,
)
from moodgrid.queries.inputs_sql import (
    CUTOFF,
    FRESH_ROLLUP,
    FULL_ROLLUP,
    MATCHES,
    SAVED_ROLLUP,
    SCORED_POSTS,
    TIME_BUCKET,
    WEIGHTED_MEAN,
    bucket,
    expand_template,
    channel_rows_cte,
    time_grid_sql,
)
from moodgrid.queries.storage_sql import DECODED_RECORDS

_POSTS = f"WITH {SCORED_POSTS} SELECT post_id, __time, domain, source_type, sentiment FROM scored"
_HAS_TOPIC = "list_has_any(topics, ['52418', '58298'])"
_HAS_KEYWORD = (
    "list_has_any(top_keywords, ['snorfl', 'snorflcoin', '$snorfl', 'snorfl token'])"
)
_CHANNEL_ROWS = f"WITH {SAVED_ROLLUP}, {channel_rows_cte('saved')} SELECT * EXCLUDE (time_text) FROM fed"
_OVERALL_METRICS = f"asset, {TIME_BUCKET} AS __time, sum(volume)::BIGINT AS volume, {expand_template(WEIGHTED_MEAN, ['sentiment'])} AS sentiment"
_WIDE = f"SELECT asset, __time, {pivot_channels_sql(METRICS)}, max(total_volume) AS total_volume FROM features GROUP BY 1, 2"
_DAILY_CELLS = (
    f"{FULL_ROLLUP}, {features('fresh', '1 day', FULL_METRICS)}, {cells(FULL_METRICS)}"
)
_FLAT_TERMS = expand_template(
    "coalesce(list_aggregate(@, 'string_agg', '|'), '') AS @",
    ["topics", "top_keywords"],
)

CLEANED_POSTS = (
    f"WITH {SCORED_POSTS} SELECT * EXCLUDE (row_id) REPLACE ({_FLAT_TERMS}) FROM scored"
)

CLEANED_PRICES = (
    "SELECT __time, token, if(isfinite(value), value, NULL) AS value FROM prices"
)

ASSET_PRICE_SERIES = f"""SELECT asset, __time, value FROM ({CLEANED_PRICES}) JOIN asset_rules USING (token)
WHERE __time >= {CUTOFF}"""

RESPONSE_RECORDS = f"WITH {DECODED_RECORDS} SELECT * FROM decoded"

EXPORT_FILE_ASSETS = """SELECT file_path, split_part(file_path, '/', -1)[:-5] AS asset
FROM rollup_files WHERE file_path LIKE '%.csv'"""

POSTS_SINCE_CUTOFF = f"{_POSTS} WHERE __time >= {CUTOFF}"

POSTS_WITH_TOPIC = f"{_POSTS} WHERE {_HAS_TOPIC}"

POSTS_WITH_KEYWORD = f"{_POSTS} WHERE {_HAS_KEYWORD}"

POSTS_MATCHING_RULE = f"""SELECT post_id, __time, domain, source_type, __time >= {CUTOFF} AS in_standard
FROM posts WHERE ({_HAS_TOPIC} AND __time >= {CUTOFF}) OR {_HAS_KEYWORD}"""

POST_ASSETS = f"WITH {MATCHES} SELECT post_id, __time, asset, by_topic, by_keyword FROM tagged WHERE __time >= {CUTOFF}"

POST_BUCKETS = f"""SELECT post_id, __time, {bucket("1 minute")} AS minute_start, {TIME_BUCKET} AS quarter_hour_start,
    {bucket("1 hour")} AS hour_start, {bucket("4 hours")} AS four_hours_start, {bucket("1 day")} AS day_start
FROM posts"""

PENDING_ASSETS = """SELECT asset, asset_class, token FROM asset_rules
WHERE len(topic_ids) > 0 AND asset NOT IN (SELECT asset FROM saved_rollups)"""

ROLLUP_VOLUMES = (
    f"WITH {FRESH_ROLLUP} SELECT asset, __time, domain, source_type, volume FROM fresh"
)

ROLLUP_SENTIMENTS = f"WITH {FRESH_ROLLUP} SELECT asset, __time, domain, source_type, sentiment FROM fresh"

ROLLUP_EMOTION_SUMS = (
    f"WITH {FRESH_ROLLUP} SELECT * EXCLUDE (volume, sentiment) FROM fresh"
)

ROLLUP_EMOTION_MEANS = (
    f"WITH {FULL_ROLLUP} SELECT * EXCLUDE (volume, sentiment) FROM fresh"
)

FULL_ROLLUPS = f"WITH {FULL_ROLLUP} SELECT * FROM fresh"

SAVED_ROLLUPS_WITH_RAW_TIMES = f"WITH {SAVED_ROLLUP} SELECT * EXCLUDE (time_text) REPLACE (time_text AS __time) FROM timed"

PARSED_ROLLUP_TIMES = f"WITH {SAVED_ROLLUP} SELECT asset, time_text, __time FROM timed"

ROLLUPS_WITH_ASSET_RULES = f"""WITH {SAVED_ROLLUP}
SELECT * EXCLUDE (time_text) FROM saved SEMI JOIN asset_rules USING (asset)"""

PLATFORM_ROWS = f"{_CHANNEL_ROWS} WHERE channel IN ('microblog', 'linkboard', 'video', 'imageboard')"

NEWS_ROWS = f"{_CHANNEL_ROWS} WHERE channel = 'news'"

HOST_LIST_ROWS = f"{_CHANNEL_ROWS} WHERE channel IN ('financial', 'crypto')"

ROLLUP_METRICS = (
    f"WITH {SAVED_ROLLUP} SELECT * EXCLUDE (time_text, domain, source_type) FROM saved"
)

NEWS_METRICS = f"SELECT asset, __time, {expand_template('@ AS news_@', METRICS)} FROM ({NEWS_ROWS})"

SAVED_VS_FRESH_ROLLUPS = f"""WITH {SAVED_ROLLUP}, {FRESH_ROLLUP}
SELECT asset, __time, s.volume AS saved_volume, s.sentiment AS saved_sentiment, f.volume AS fresh_volume,
    f.sentiment AS fresh_sentiment
FROM (SELECT {_OVERALL_METRICS} FROM saved GROUP BY 1, 2) s
FULL JOIN (SELECT {_OVERALL_METRICS} FROM fresh GROUP BY 1, 2) f USING (asset, __time)"""

FOUR_HOUR_SUMS = f"""WITH {SAVED_ROLLUP}
SELECT asset, {bucket("4 hours")} AS __time, sum(volume)::BIGINT AS volume, {expand_template("sum(@) AS @", METRICS[1:])}
FROM saved GROUP BY 1, 2"""

WIDE_BUCKETS = f"WITH {SAVED_FEATURES} SELECT asset, __time, {pivot_channels_sql(METRICS)} FROM steps GROUP BY 1, 2"

ZERO_FILLED_BUCKETS = f"""WITH {SAVED_FEATURES}
SELECT asset, __time, {pivot_channels_sql(METRICS, "coalesce(@, 0)")} FROM steps GROUP BY 1, 2"""

BUCKET_VOLUMES = f"""WITH {SAVED_FEATURES}
SELECT asset, __time, {pivot_channels_sql(["volume"])}, coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM steps GROUP BY 1, 2"""

ORDERED_BUCKET_VOLUMES = f"""SELECT *, row_number() OVER (PARTITION BY asset ORDER BY __time) AS row_no
FROM ({BUCKET_VOLUMES})"""

GAP_FREE_SERIES = f"""WITH {SAVED_ROLLUP}, steps AS (SELECT {_OVERALL_METRICS} FROM saved GROUP BY 1, 2)
SELECT * FROM {time_grid_sql("steps")} LEFT JOIN steps USING (asset, __time)"""

INTERPOLATED_SERIES = f"""WITH series AS ({GAP_FREE_SERIES}),
known AS (SELECT * FROM series WHERE sentiment IS NOT NULL)
SELECT s.asset, s.__time, s.volume, coalesce(
    s.sentiment,
    b.sentiment + (a.sentiment - b.sentiment) * (epoch(s.__time - b.__time) / epoch(a.__time - b.__time)),
    b.sentiment) AS sentiment
FROM series s
ASOF LEFT JOIN known b ON s.asset = b.asset AND s.__time >= b.__time
ASOF LEFT JOIN known a ON s.asset = a.asset AND s.__time <= a.__time"""

WIDE_FEATURES = f"WITH {SAVED_FEATURES} {_WIDE}"

HOURLY_WIDE_FEATURES = f"WITH {SAVED_ROLLUP}, {features('saved', '1 hour')} {_WIDE}"

FIRST_PRICES = f"""SELECT *, row_number() OVER (PARTITION BY token ORDER BY __time, value)::INT AS row_no
FROM ({CLEANED_PRICES}) QUALIFY row_no <= 100"""

DAILY_FEATURE_SUMMARY = f"WITH {_DAILY_CELLS} {CELL_SUMMARY}"

DAILY_ALL_ZERO_COLUMNS = f"WITH {_DAILY_CELLS} {CELL_ZERO_COUNTS} HAVING all_zero"

DAILY_COLUMN_FAMILIES = f"WITH {_DAILY_CELLS} {CELL_FAMILY_COVERAGE}"

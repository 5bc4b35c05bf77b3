"""DuckDB reference SQL for the feature queries."""

from collections.abc import Sequence

from moodgrid.defaults import CHANNELS
from moodgrid.queries.inputs_sql import (
    FRESH_ROLLUP,
    FULL_ROLLUP,
    OUTPUT_CHANNELS,
    SAVED_ROLLUP,
    TIME_BUCKET,
    WEIGHTED_MEAN,
    bucket,
    expand_template,
    channel_rows_cte,
    time_grid_sql,
    parse_time_sql,
)
from moodgrid.queries.storage_sql import LOADED_EXPORTS, parse_csv_cte
from moodgrid.schemas import EMOTION_MEANS_AND_SUMS, EMOTION_SUMS

METRICS = ("volume", "sentiment", *EMOTION_SUMS)
FULL_METRICS = ("volume", "sentiment", *EMOTION_MEANS_AND_SUMS)


def _zero_filled_features_cte(
    period: str, metrics: Sequence[str], volume_type: str = "BIGINT"
) -> str:
    return f"""features AS (
    SELECT *, sum(volume) OVER (PARTITION BY asset, __time)::{volume_type} AS total_volume FROM (
        SELECT asset, __time, channel, {expand_template("coalesce(@, 0) AS @", metrics)}
        FROM (SELECT * FROM {time_grid_sql("steps", period)}, {OUTPUT_CHANNELS})
        LEFT JOIN steps USING (asset, __time, channel)))"""


def features(
    rollup: str, period: str = "15 minutes", metrics: Sequence[str] = METRICS
) -> str:
    """Return the ``steps`` (sparse) and ``features`` (gap-filled) CTEs, keyed by asset, time bucket and channel."""
    sum_columns = [name for name in metrics if name.startswith("sum_")]
    mean_columns = [name for name in metrics if name not in ("volume", *sum_columns)]
    return f"""{channel_rows_cte(rollup)},
steps AS (
    SELECT asset, {bucket(period)} AS __time, channel, sum(volume)::BIGINT AS volume,
        {expand_template(f"{WEIGHTED_MEAN} AS @", mean_columns)}, {expand_template("sum(@) AS @", sum_columns)}
    FROM fed SEMI JOIN {OUTPUT_CHANNELS} USING (channel) GROUP BY 1, 2, 3),
{_zero_filled_features_cte(period, metrics)}"""


def pivot_channels_sql(metrics: Sequence[str], value_template: str = "@") -> str:
    """Return aggregate expressions that pivot per-channel rows into ``<channel>_<metric>`` columns."""
    return ", ".join(
        value_template.replace("@", f"max({metric}) FILTER (channel = '{channel}')")
        + f" AS {channel}_{metric}"
        for channel in CHANNELS
        for metric in metrics
    )


def cells(metrics: Sequence[str] = METRICS) -> str:
    """Return the ``cells`` CTE, which unpivots ``features`` to one row per asset, time bucket and feature column."""
    return f"""cells AS (
    SELECT asset, __time, channel || '_' || unnest({list(metrics)}) AS column_name,
        unnest([{expand_template("@::DOUBLE", metrics)}]) AS value, list_position({list(CHANNELS)}, channel) AS block
    FROM features
    UNION ALL SELECT DISTINCT asset, __time, 'total_volume', total_volume::DOUBLE, 8 FROM features)"""


CELL_SUMMARY = """SELECT asset, column_name, count(*) AS n_rows, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM cells GROUP BY 1, 2"""

CELL_ZERO_COUNTS = """SELECT asset, column_name, count(*) FILTER (value = 0) AS zero_count, count(*) AS n_rows,
    zero_count > 0.999999999 * n_rows AS all_zero
FROM cells GROUP BY 1, 2"""

CELL_FAMILY_COVERAGE = """SELECT asset, family,
    (count(*) FILTER (member) + (family = 'all')::INT)::INT AS n_columns,
    count(*) FILTER (member AND has_data)::INT AS n_nonzero_columns,
    string_agg(column_name, ', ' ORDER BY block) FILTER (member AND family IN ('sentiment', 'volume')) AS column_names,
    min(first_time) AS first_time, max(last_time) AS last_time
FROM (
    SELECT *, family = 'all' OR contains(column_name, family) AS member
    FROM (SELECT asset, column_name, block, bool_or(value <> 0) AS has_data, min(__time) AS first_time,
            max(__time) AS last_time FROM cells GROUP BY 1, 2, 3),
        (SELECT unnest(['all', 'emotion_', 'avg_', 'sum', 'sentiment', 'volume']) AS family))
GROUP BY 1, 2"""

SAVED_FEATURES = f"{SAVED_ROLLUP}, {features('saved')}"

FEATURE_TABLES = f"WITH {SAVED_FEATURES} SELECT * FROM features"

FOUR_HOUR_FEATURE_TABLES = (
    f"WITH {SAVED_ROLLUP}, {features('saved', '4 hours')} SELECT * FROM features"
)

INTERPOLATED_FEATURE_TABLES = f"""WITH {SAVED_ROLLUP}, {features("saved", "1 hour")},
known AS (SELECT * FROM steps WHERE sentiment IS NOT NULL)
SELECT f.* REPLACE (coalesce(
    b.sentiment + (a.sentiment - b.sentiment) * (epoch(f.__time - b.__time) / nullif(epoch(a.__time - b.__time), 0)),
    b.sentiment, 0) AS sentiment)
FROM features f
ASOF LEFT JOIN known b ON f.asset = b.asset AND f.channel = b.channel AND f.__time >= b.__time
ASOF LEFT JOIN known a ON f.asset = a.asset AND f.channel = a.channel AND f.__time <= a.__time"""

SELECTED_FEATURES = f"{FEATURE_TABLES} WHERE asset IN (SELECT asset FROM asset_rules)"

FEATURES_FROM_POSTS = f"WITH {FRESH_ROLLUP}, {features('fresh')} SELECT * FROM features"

FULL_EMOTION_FEATURES = f"WITH {FULL_ROLLUP}, {features('fresh', '4 hours', FULL_METRICS)} SELECT * FROM features"

# Join the channels explicitly to independently verify the operator's closed-form calculation.
_CHANNEL_ROWS = f"""(
    SELECT asset, time_text, __time, struct_pack({", ".join(METRICS)}) AS @ FROM fed WHERE channel = '@')"""
LEGACY_FEATURE_TABLES = f"""WITH {SAVED_ROLLUP}, {channel_rows_cte("saved")},
joined AS (
    SELECT * FROM {expand_template(_CHANNEL_ROWS, CHANNELS[:1])}
    {expand_template(f"FULL JOIN {_CHANNEL_ROWS} USING (asset, time_text, __time)", CHANNELS[1:], " ")}),
steps AS (
    SELECT asset, {TIME_BUCKET} AS __time, channel, sum(block.volume)::DOUBLE AS volume,
        {expand_template("sum(block.@) AS @", METRICS[1:])}
    FROM (SELECT asset, __time, unnest({list(CHANNELS)}) AS channel, unnest([{", ".join(CHANNELS)}]) AS block
        FROM joined)
    GROUP BY 1, 2, 3),
{_zero_filled_features_cte("15 minutes", METRICS, "DOUBLE")}
SELECT * FROM features"""

ALIGNED_CHANNELS = f"""WITH {SAVED_ROLLUP}, {features("saved", "1 microsecond")}
SELECT asset, __time, {pivot_channels_sql(METRICS[:2])}, coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM steps GROUP BY 1, 2"""

INTERPOLATED_SENTIMENT = f"""WITH {SAVED_ROLLUP}, {channel_rows_cte("saved")},
steps AS (
    SELECT asset, channel, {TIME_BUCKET} AS __time, sum(volume) AS volume, {expand_template(WEIGHTED_MEAN, ["sentiment"])} AS known
    FROM fed GROUP BY 1, 2, 3),
observed AS (SELECT * FROM steps WHERE known IS NOT NULL),
series AS (
    SELECT * FROM (SELECT * FROM {time_grid_sql("steps")}, (SELECT DISTINCT channel FROM channel_rules))
    LEFT JOIN steps USING (asset, channel, __time))
SELECT s.asset, s.channel, s.__time, coalesce(s.volume, 0)::BIGINT AS volume,
    CASE WHEN s.known IS NOT NULL THEN s.known WHEN b.known IS NULL THEN 0 WHEN a.known IS NULL THEN b.known
        ELSE b.known + (a.known - b.known) * (epoch(s.__time - b.__time) / epoch(a.__time - b.__time)) END AS sentiment,
    CASE WHEN s.known IS NOT NULL THEN 'observed' WHEN b.known IS NULL THEN 'zero' WHEN a.known IS NULL THEN 'carried'
        ELSE 'interpolated' END AS fill_kind
FROM series s
ASOF LEFT JOIN observed b ON s.asset = b.asset AND s.channel = b.channel AND s.__time >= b.__time
ASOF LEFT JOIN observed a ON s.asset = a.asset AND s.channel = a.channel AND s.__time <= a.__time"""

FEATURE_SUMMARY = f"WITH {SAVED_FEATURES}, {cells()} {CELL_SUMMARY}"

ZERO_FEATURE_COLUMNS = f"WITH {SAVED_FEATURES}, {cells()} {CELL_ZERO_COUNTS} HAVING zero_count * 10 > n_rows * 9"

FAMILY_COVERAGE = f"WITH {SAVED_FEATURES}, {cells()} {CELL_FAMILY_COVERAGE}"

LEGACY_FEATURE_DIFFERENCES = f"""SELECT asset, column_name, count(*) AS n_steps,
    max(abs(rebuilt.value - legacy.value)) AS max_difference, min(__time) AS first_time
FROM (WITH features AS ({LEGACY_FEATURE_TABLES}), {cells()} SELECT * FROM cells) legacy
JOIN (WITH {SAVED_FEATURES}, {cells()} SELECT * FROM cells) rebuilt USING (asset, __time, column_name)
WHERE abs(rebuilt.value - legacy.value) > 1e-9 * greatest(abs(legacy.value), 1) GROUP BY 1, 2"""

FEATURES_FROM_EXPORTS = f"""WITH {parse_csv_cte("rollup_files")},
by_file AS (SELECT * REPLACE (file_path AS asset) FROM ({LOADED_EXPORTS})), {features("by_file", metrics=FULL_METRICS)}
SELECT file_path, f.* REPLACE (split_part(file_path, '/', -1)[:-5] AS asset,
    {expand_template("if(list_contains(cells, '@'), @, NULL) AS @", EMOTION_MEANS_AND_SUMS)})
FROM features f JOIN split ON file_path = f.asset AND line_no = 1"""

FEATURE_FILE_DIFFERENCES = f"""WITH {parse_csv_cte("feature_files")},
files AS (SELECT file_id, split_part(file_path, '/', -1)[:-5] AS asset FROM feature_files WHERE file_path LIKE '%.csv'),
rebuilt AS (
    WITH saved_rollups AS (SELECT * FROM legacy_rollups), features AS ({LEGACY_FEATURE_TABLES}), {cells()}
    SELECT file_id, __time, column_name, value AS rebuilt_value FROM cells JOIN files USING (asset)),
usable AS (
    SELECT file_id, cells, header, {parse_time_sql("time_text")} AS __time
    FROM (SELECT *, cells[list_position(header, '__time')] AS time_text
        FROM split JOIN (SELECT file_id, cells AS header FROM split WHERE line_no = 1) USING (file_id))
    WHERE line_no > 1 AND len(cells) = len(header) AND __time IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, __time)),
written AS (SELECT file_id, __time, unnest(header) AS column_name, unnest(cells) AS field FROM usable),
compared AS (
    SELECT *, try_cast(coalesce(field, '0') AS DOUBLE) AS number, if(isfinite(number), number, NULL) AS file_value
    FROM rebuilt SEMI JOIN usable USING (file_id, __time) LEFT JOIN written USING (file_id, __time, column_name))
SELECT * FROM files JOIN (
    SELECT file_id, __time, column_name, 'changed' AS outcome, file_value, rebuilt_value FROM compared
    WHERE file_value IS NULL OR abs(file_value - rebuilt_value) > 1e-9 * greatest(1, abs(rebuilt_value))
    UNION ALL SELECT file_id, __time, '__time', 'only_in_file', NULL, NULL
    FROM usable ANTI JOIN rebuilt USING (file_id, __time)
    UNION ALL SELECT DISTINCT file_id, __time, '__time', 'only_rebuilt', NULL, NULL
    FROM rebuilt ANTI JOIN usable USING (file_id, __time)) USING (file_id)"""

"""DuckDB reference SQL for the ingestion and table maintenance queries."""

from moodgrid.queries.inputs_sql import (
    CUTOFF,
    FINITE_OR_NULL,
    FRESH_ROLLUP,
    IS_LATE,
    MATCHES,
    ROLLUP_AGGREGATES,
    ROLLUP_SCORES,
    SAVED_ROLLUP,
    SCORED_POSTS,
    TIME_BUCKET,
    expand_template,
    channel_rows_cte,
    parse_time_sql,
)
from moodgrid.schemas import EMOTION_MEANS_AND_SUMS, EMOTION_SCORES, SOURCE_COLUMNS

VALIDATION_STATUS_COUNTS = f"""SELECT __time::DATE AS post_date,
    CASE WHEN coalesce(domain, '') = '' THEN 'no_source'
        WHEN coalesce(list_count(topics), 0) + coalesce(list_count(top_keywords), 0) = 0 THEN 'no_terms'
        WHEN isnan(sentiment) OR abs(sentiment) > 1 OR {expand_template("isnan(@) OR @ < 0 OR @ > 1", EMOTION_SCORES, " OR ")}
            THEN 'bad_score'
        WHEN __time > ingested_at THEN 'future_time' ELSE 'ok' END AS verdict,
    count(*) AS n_rows, count(DISTINCT post_id) AS n_posts
FROM posts GROUP BY 1, 2"""

_TEXT_FIELD = "if(json_type(record, '$.@') = 'VARCHAR', record ->> '$.@', NULL) AS @"
_NUMBER_FIELD = """if(json_type(record, '$.@') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
    try_cast(record ->> '$.@' AS DOUBLE), NULL) AS @"""
DECODED_RECORDS = f"""answers AS (
    SELECT *, if(json_valid(body), body, NULL) AS doc FROM query_responses WHERE status_code = 200),
records AS (
    SELECT response_id, asset, fetched_at, unnest(items) AS record, generate_subscripts(items, 1)::INT AS record_no
    FROM (SELECT *, json_extract(doc, '$.data[*]') AS items FROM answers
        WHERE json_type(doc, '$.columns') = 'ARRAY' AND json_type(doc, '$.data') = 'ARRAY')),
fields AS (
    SELECT * EXCLUDE (record), {expand_template(_TEXT_FIELD, ["__time", *SOURCE_COLUMNS])}, {expand_template(_NUMBER_FIELD, ROLLUP_SCORES)},
        if(json_type(record, '$.volume') IN ('BIGINT', 'UBIGINT'),
            try_cast(record ->> '$.volume' AS BIGINT), NULL) AS volume
    FROM records),
decoded AS (SELECT * REPLACE ({parse_time_sql("f.__time")} AS __time, {expand_template(FINITE_OR_NULL, ROLLUP_SCORES)}) FROM fields f)"""

DECODED_RESPONSES = f"WITH {DECODED_RECORDS} SELECT * EXCLUDE (fetched_at) FROM decoded"

_EXPORT_SCORES = ("sentiment", *EMOTION_MEANS_AND_SUMS)
_CELL = "nullif(cells[list_position(header, '@')], '')"
_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",][^,]*|),"""


def parse_csv_cte(files_table: str) -> str:
    """Build the ``split`` CTE, which parses each correctly quoted line in a table of CSV files into ``cells``."""
    return rf"""lines AS (
    SELECT * EXCLUDE (csv_text, texts), unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM {files_table})
    WHERE file_path LIKE '%.csv'),
split AS (
    SELECT * EXCLUDE (line), [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS cells
    FROM lines WHERE regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN})+'))"""


LOADED_EXPORTS = rf"""WITH {parse_csv_cte("rollup_files")},
named AS (
    SELECT file_path, line_no, split_part(file_path, '/', -1)[:-5] AS asset,
        {expand_template(f"{_CELL} AS @", ["__time", "volume", *SOURCE_COLUMNS])},
        {expand_template(f"try_cast({_CELL} AS DOUBLE) AS @", _EXPORT_SCORES)}
    FROM split JOIN (SELECT file_path, cells AS header FROM split WHERE line_no = 1) USING (file_path)
    WHERE line_no > 1 AND len(cells) = len(header))
SELECT * REPLACE ({parse_time_sql("n.__time")} AS __time, try_cast(split_part(volume, '.', 1) AS BIGINT) AS volume,
    {expand_template(FINITE_OR_NULL, _EXPORT_SCORES)})
FROM named n WHERE {parse_time_sql("n.__time")} IS NOT NULL AND regexp_full_match(n.volume, '\d{{1,15}}(\.0)?')"""

CURRENT_POSTS = f"""WITH {SCORED_POSTS}
SELECT post_id, __time, ingested_at, domain, sentiment, count(*) OVER post AS n_deliveries,
    min(ingested_at) OVER post AS first_ingested_at
FROM scored WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY ingested_at DESC, sentiment DESC NULLS LAST, __time DESC, domain DESC NULLS LAST) = 1"""

LATEST_FETCHED_ROLLUPS = f"""WITH {DECODED_RECORDS}
SELECT * EXCLUDE (record_no) FROM decoded WHERE __time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset, __time, domain, source_type ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1"""

MERGED_ARCHIVE = f"""WITH {FRESH_ROLLUP}, {SAVED_ROLLUP},
sides AS (
    SELECT *, true AS is_fresh FROM fresh UNION ALL BY NAME SELECT * EXCLUDE (time_text), false AS is_fresh FROM saved)
SELECT * EXCLUDE (is_fresh),
    CASE WHEN NOT is_fresh THEN 'kept'
        WHEN bool_and(is_fresh) OVER (PARTITION BY asset, __time, domain, source_type) THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM sides
QUALIFY row_number() OVER (PARTITION BY asset, __time, domain, source_type
    ORDER BY {expand_template("@ DESC NULLS LAST", ["is_fresh", "volume", *ROLLUP_SCORES])}) = 1"""

REFRESHED_ROLLUPS = f"""WITH {MATCHES}
SELECT asset, {TIME_BUCKET} AS __time, domain, source_type, {ROLLUP_AGGREGATES},
    count(DISTINCT (ingested_at >= '2023-10-24')::INT + (ingested_at >= '2023-10-31')::INT)::INT AS n_batches,
    max(ingested_at) AS last_ingested_at
FROM matches GROUP BY 1, 2, 3, 4"""

BACKFILLED_ROWS = f"""WITH {MATCHES}
SELECT asset, {TIME_BUCKET} AS __time, domain, source_type, {ROLLUP_AGGREGATES}, count(*) FILTER (by_topic) AS old_volume
FROM tagged WHERE __time >= {CUTOFF} GROUP BY 1, 2, 3, 4 HAVING NOT bool_and(by_topic)"""

RESTATED_FEATURES = f"""WITH {MATCHES}, {channel_rows_cte("matches")}
SELECT asset, {TIME_BUCKET} AS __time, channel, count(*) FILTER (NOT late) AS old_volume,
    coalesce(avg(sentiment) FILTER (NOT late), 0) AS old_sentiment, count(*) AS volume,
    coalesce(avg(sentiment), 0) AS sentiment
FROM (SELECT *, {IS_LATE} AS late FROM fed) GROUP BY 1, 2, 3 HAVING bool_or(late)"""

"""DuckDB reference SQL for the data quality queries."""

from moodgrid.queries.inputs_sql import (
    CUTOFF,
    IS_LATE,
    MATCHES,
    SAVED_ROLLUP,
    TIME_BUCKET,
    VALID_PRICES,
    channel_rows_cte,
)
from moodgrid.schemas import SCORES

QUALITY_ISSUE_COUNTS = f"""WITH {SAVED_ROLLUP}
SELECT asset, count(*) AS n_rows, count(*) - count(__time) AS n_bad_time,
    count(*) FILTER (__time <> {TIME_BUCKET}) AS n_off_step, count(*) FILTER (coalesce(volume, 0) < 1) AS n_bad_volume,
    count(*) - count(sentiment) AS n_no_sentiment,
    count(__time) - count(DISTINCT (__time, domain, source_type)) FILTER (__time IS NOT NULL) AS n_repeated,
    min(__time) AS first_time, max(__time) AS last_time
FROM timed GROUP BY 1"""

ROLLUP_PREVIEW = f"""WITH {SAVED_ROLLUP}
SELECT asset, __time, volume, domain, source_type, sentiment,
    row_number() OVER (PARTITION BY asset ORDER BY __time, domain, source_type, volume, sentiment)::INT AS row_no
FROM saved QUALIFY row_no <= 5"""

CHANNEL_ROW_COUNTS = f"""WITH {channel_rows_cte("saved_rollups")}
SELECT a.asset, a.channel, count(fed.channel) AS n_rows, count(DISTINCT fed.domain) AS n_domains
FROM (SELECT * FROM (SELECT DISTINCT asset FROM saved_rollups), (SELECT DISTINCT channel FROM channel_rules)) a
LEFT JOIN fed ON a.asset = fed.asset AND a.channel = fed.channel GROUP BY 1, 2"""

CHANNEL_OVERLAP = f"""WITH {SAVED_ROLLUP},
sets AS (
    SELECT asset, volume, coalesce((
        SELECT list_sort(list(DISTINCT channel)) FROM channel_rules
        WHERE match_value = CASE match_column WHEN 'domain' THEN s.domain WHEN 'source_type' THEN s.source_type END
    ), []) AS channels FROM saved s)
SELECT asset, if(len(channels) = 0, '(none)', array_to_string(channels, '+')) AS channel_set,
    len(channels)::INT AS n_channels, count(*) AS n_rows, coalesce(sum(volume), 0)::BIGINT AS volume,
    coalesce(sum(volume * len(channels)), 0)::BIGINT AS counted_volume
FROM sets GROUP BY 1, 2, 3"""

LEGACY_INFLATION = f"""WITH {SAVED_ROLLUP}, {channel_rows_cte("saved")},
spellings AS (
    SELECT asset, channel, coalesce(sum(volume), 0) AS posts,
        product(count(*)) OVER (PARTITION BY asset, time_text) / count(*) AS factor
    FROM fed GROUP BY asset, time_text, channel)
SELECT asset, channel, sum(posts)::BIGINT AS volume, sum(posts * factor) AS as_written_volume,
    max(factor) AS max_factor, as_written_volume / nullif(volume, 0) AS inflation
FROM spellings GROUP BY 1, 2"""

ASSETS_WITHOUT_PRICES = f"""WITH {MATCHES}, {VALID_PRICES},
counts AS (
    SELECT asset, count(*) FILTER (is_post) AS n_post_rows, count(*) FILTER (NOT is_post) AS n_saved_rows
    FROM (SELECT asset, true AS is_post FROM tagged WHERE __time >= {CUTOFF}
        UNION ALL SELECT asset, false FROM saved_rollups)
    GROUP BY 1)
SELECT c.*, r.token,
    CASE WHEN r.asset IS NULL THEN 'no_rule' WHEN r.token IS NULL THEN 'no_token' ELSE 'no_prices' END AS reason
FROM counts c LEFT JOIN asset_rules r ON c.asset = r.asset
WHERE NOT EXISTS (SELECT 1 FROM usable WHERE usable.token = r.token)"""

TERM_HITS = f"""WITH recent AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM posts WHERE __time >= {CUTOFF}),
terms AS (
    SELECT asset, 'topic' AS term_kind, unnest(topic_ids) AS term FROM asset_rules
    UNION SELECT asset, 'keyword', unnest(keywords) FROM asset_rules),
hits AS (
    SELECT terms.*, count(*) OVER (PARTITION BY asset, row_id) AS n_terms
    FROM terms JOIN recent ON list_contains(if(term_kind = 'topic', topics, top_keywords), term))
SELECT asset, term_kind, term, count(n_terms) AS n_rows, count(*) FILTER (n_terms = 1) AS n_sole
FROM terms LEFT JOIN hits USING (asset, term_kind, term) WHERE term IS NOT NULL GROUP BY 1, 2, 3"""

SUGGESTED_KEYWORDS = f"""WITH {MATCHES},
held AS (
    SELECT DISTINCT * FROM (SELECT row_id, unnest(top_keywords) AS keyword FROM scored WHERE __time >= {CUTOFF})
    WHERE keyword <> ''),
candidates AS (
    SELECT *, n_both / (n_asset + n_keyword - n_both) AS score
    FROM (SELECT asset, keyword, count(*) AS n_both FROM matches JOIN held USING (row_id) GROUP BY 1, 2) c
    JOIN (SELECT asset, count(*) AS n_asset FROM matches GROUP BY 1) USING (asset)
    JOIN (SELECT keyword, count(*) AS n_keyword FROM held GROUP BY 1) USING (keyword)
    WHERE n_both >= 3
        AND NOT EXISTS (SELECT 1 FROM asset_rules r WHERE r.asset = c.asset AND list_contains(r.keywords, c.keyword)))
SELECT *, row_number() OVER (PARTITION BY asset ORDER BY score DESC, keyword)::INT AS place
FROM candidates QUALIFY place <= 10"""

UNASSIGNED_SOURCES = f"""WITH {MATCHES}, {channel_rows_cte("matches")}
SELECT domain, source_type, count(DISTINCT row_id) AS n_rows, count(DISTINCT asset) AS n_assets,
    max(__time) AS last_time, n_rows / (SELECT count(DISTINCT row_id) FROM matches) AS row_share
FROM matches WHERE row_id NOT IN (SELECT row_id FROM fed) GROUP BY 1, 2"""

SOURCE_OUTAGES = f"""WITH gaps AS (
    SELECT domain, __time AS silent_from, lead(__time) OVER (PARTITION BY domain ORDER BY __time) AS silent_until,
        epoch_us(silent_until) - epoch_us(silent_from) AS gap
    FROM (SELECT DISTINCT domain, __time FROM posts WHERE __time >= {CUTOFF} AND domain IS NOT NULL))
SELECT domain, silent_from, silent_until, gap / 1e6 AS gap_seconds,
    sum(gap) OVER source / 1e6 / count(gap) OVER source AS mean_gap_seconds
FROM gaps WINDOW source AS (PARTITION BY domain)
QUALIFY gap > 3600000000 AND gap::HUGEINT * count(gap) OVER source > 5 * sum(gap) OVER source"""

ARRIVAL_DELAYS = f"""WITH {channel_rows_cte("posts")}
SELECT channel, __time::DATE AS post_date, count(*) AS n_rows, quantile_cont(delay, 0.5) AS p50_seconds,
    quantile_cont(delay, 0.95) AS p95_seconds, max(delay) AS max_seconds, count(*) FILTER ({IS_LATE}) AS n_late
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(__time)) / 1e6 AS delay FROM fed WHERE __time >= {CUTOFF})
GROUP BY 1, 2"""

REDELIVERY_IMPACT = f"""WITH {MATCHES}
SELECT asset, __time::DATE AS post_date, count(*) AS volume, avg(sentiment) AS sentiment,
    count(*) FILTER (age = 1) AS current_volume, avg(sentiment) FILTER (age = 1) AS current_sentiment
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY asset, __time::DATE, post_id ORDER BY ingested_at DESC, sentiment DESC NULLS LAST) AS age
    FROM matches)
GROUP BY 1, 2"""

SCORE_DRIFT = f"""WITH scores AS (
    SELECT __time::DATE AS post_date, unnest({list(SCORES)}) AS score_name, unnest([{", ".join(SCORES)}]) AS value
    FROM posts WHERE __time >= {CUTOFF}),
shares AS (
    SELECT score_name, post_date, bin, count(*) AS n_values,
        avg((floor(greatest(-1, least(1, value)) * 10) = bin)::INT) AS share
    FROM scores, range(-10, 11) bins(bin) WHERE isfinite(value) GROUP BY 1, 2, 3)
SELECT t.score_name, t.post_date, t.n_values, sum(abs(t.share - y.share)) / 2 AS drift
FROM shares t LEFT JOIN shares y ON t.score_name = y.score_name AND t.bin = y.bin AND t.post_date = y.post_date + 1
GROUP BY 1, 2, 3"""

"""DuckDB reference SQL for the attention, sentiment and keyword queries."""

from moodgrid.queries.inputs_sql import (
    CUTOFF,
    MATCHES,
    SAVED_ROLLUP,
    TIME_BUCKET,
    bucket,
    time_grid_sql,
)
from moodgrid.schemas import EMOTION_SUMS, EMOTIONS

ROLLING_SIGNALS = f"""WITH {MATCHES},
steps AS (
    SELECT asset, {TIME_BUCKET} AS __time, count(*) AS n, sum(sentiment) AS total, count(sentiment) AS n_scored
    FROM matches GROUP BY 1, 2),
rolled AS (
    SELECT asset, __time, coalesce(n, 0) AS volume, coalesce(sum(n) OVER last_day, 0)::BIGINT AS volume_24h,
        sum(total) OVER last_day / nullif(sum(n_scored) OVER last_day, 0) AS sentiment_24h
    FROM {time_grid_sql("steps")} LEFT JOIN steps USING (asset, __time)
    WINDOW last_day AS (PARTITION BY asset ORDER BY __time ROWS 95 PRECEDING))
SELECT *, volume_24h - lag(volume_24h, 96) OVER series AS volume_change,
    sentiment_24h - lag(sentiment_24h, 96) OVER series AS sentiment_change
FROM rolled WINDOW series AS (PARTITION BY asset ORDER BY __time)"""

SPIKES = f"""{MATCHES},
hourly AS (SELECT * REPLACE ({bucket("1 hour")} AS __time) FROM matches),
hours AS (SELECT asset, token, __time, count(*) AS volume, avg(sentiment) AS sentiment FROM hourly GROUP BY 1, 2, 3),
spikes AS (
    SELECT * FROM (
        SELECT *, (SELECT coalesce(sum(e.volume), 0) FROM hours e
            WHERE e.asset = h.asset AND e.__time < h.__time AND e.__time >= h.__time - INTERVAL 24 HOUR) AS recent
        FROM hours h)
    WHERE __time >= '2023-10-18' AND volume >= 5 AND volume * 8 > recent)"""

VOLUME_SPIKES = f"""WITH {SPIKES},
leaders AS (
    SELECT asset, __time, first(domain ORDER BY n DESC, domain) AS top_domain
    FROM (SELECT asset, __time, domain, count(*) AS n FROM hourly WHERE domain IS NOT NULL GROUP BY 1, 2, 3)
    GROUP BY 1, 2)
SELECT asset, __time, volume, recent / 24 AS baseline, sentiment, top_domain
FROM spikes LEFT JOIN leaders USING (asset, __time)"""

SHARE_OF_VOICE = f"""WITH {MATCHES},
ranked AS (
    SELECT *, volume / sum(volume) OVER (PARTITION BY asset_class, post_date) AS volume_share,
        rank() OVER (PARTITION BY asset_class, post_date ORDER BY volume DESC)::INT AS place
    FROM (SELECT asset, __time::DATE AS post_date, asset_class, count(*) AS volume FROM matches GROUP BY 1, 2, 3))
SELECT today.*, yesterday.place - today.place AS places_gained
FROM ranked today
LEFT JOIN ranked yesterday ON today.asset = yesterday.asset AND today.post_date = yesterday.post_date + 1"""

SOURCE_CONCENTRATION = f"""WITH {MATCHES},
shares AS (
    SELECT asset, __time::DATE AS post_date, count(*) AS n, n / sum(n) OVER (PARTITION BY asset, post_date) AS share
    FROM matches WHERE domain IS NOT NULL GROUP BY asset, post_date, domain)
SELECT asset, post_date, sum(n)::BIGINT AS volume, count(*) AS n_domains, max(share) AS top_share,
    1 / sum(share * share) AS effective_domains
FROM shares GROUP BY 1, 2"""

CLASS_INDEX = f"""WITH {MATCHES},
scoped AS (SELECT * REPLACE (unnest([asset_class, NULL]) AS asset_class, {bucket("1 hour")} AS __time) FROM matches),
once AS (SELECT DISTINCT asset_class, __time, row_id, sentiment, emotion_fear, emotion_optimism FROM scoped)
SELECT asset_class, __time, count(*) AS volume,
    (SELECT count(DISTINCT asset) FROM scoped s
        WHERE s.asset_class IS NOT DISTINCT FROM once.asset_class AND s.__time = once.__time) AS n_assets,
    avg(sentiment) AS sentiment,
    sum(emotion_fear) FILTER (emotion_optimism IS NOT NULL)
        / nullif(sum(emotion_fear + emotion_optimism), 0) AS fear_share
FROM once GROUP BY 1, 2"""

CO_MENTIONS = f"""WITH {MATCHES},
sized AS (SELECT row_id, asset, sentiment, count(*) OVER (PARTITION BY asset) AS n FROM matches)
SELECT a.asset AS asset_a, b.asset AS asset_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
    n_both * (SELECT count(DISTINCT row_id) FROM matches) / (n_a * n_b) AS lift, avg(a.sentiment) AS sentiment
FROM sized a JOIN sized b ON a.row_id = b.row_id AND a.asset < b.asset GROUP BY 1, 2, 3, 4"""

SENTIMENT_CORRELATIONS = f"""WITH {MATCHES},
series AS (
    SELECT asset, {bucket("4 hours")} AS __time, avg(sentiment) AS mood FROM matches WHERE sentiment IS NOT NULL
    GROUP BY 1, 2)
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS n_steps,
    if(count(DISTINCT a.mood) > 1 AND count(DISTINCT b.mood) > 1, corr(a.mood, b.mood), NULL) AS correlation
FROM series a JOIN series b ON a.__time = b.__time AND a.asset < b.asset GROUP BY 1, 2 HAVING n_steps >= 6"""

TOP_EMOTIONS = f"""WITH {SAVED_ROLLUP},
totals AS (
    SELECT asset, __time::DATE AS post_date, emotion, sum(value) AS emotion_total
    FROM (SELECT asset, __time, unnest({list(EMOTIONS)}) AS emotion, unnest([{", ".join(EMOTION_SUMS)}]) AS value
        FROM saved)
    GROUP BY 1, 2, 3 HAVING emotion_total > 0)
SELECT *, emotion_total / sum(emotion_total) OVER (PARTITION BY asset, post_date) AS emotion_share,
    row_number() OVER (PARTITION BY asset, post_date ORDER BY emotion_total DESC, emotion)::INT AS place
FROM totals QUALIFY place <= 3"""

NEWS_DIVERGENCE = f"""WITH {MATCHES},
kinds AS (
    SELECT asset, __time::DATE AS post_date, source_type IS NOT DISTINCT FROM 'news' AS is_news, count(*) AS n,
        avg(sentiment) AS mean, var_samp(sentiment) AS variance
    FROM matches WHERE sentiment IS NOT NULL GROUP BY 1, 2, 3)
SELECT asset, post_date, news.n AS n_news, crowd.n AS n_crowd, news.mean AS news_sentiment,
    crowd.mean AS crowd_sentiment, news.mean - crowd.mean AS divergence,
    divergence / nullif(sqrt(news.variance / news.n + crowd.variance / crowd.n), 0) AS t_value
FROM kinds news JOIN kinds crowd USING (asset, post_date) WHERE news.is_news AND NOT crowd.is_news"""

DECAYED_SENTIMENT = f"""WITH {MATCHES},
kept AS (SELECT asset, __time, sentiment FROM matches WHERE sentiment IS NOT NULL)
SELECT asset, __time, sum(weight) AS attention, sum(weight * sentiment) / sum(weight) AS sentiment
FROM (
    SELECT i.*, k.sentiment, pow(0.5, (epoch_us(i.__time) - epoch_us(k.__time)) / 21600e6) AS weight
    FROM (SELECT DISTINCT asset, __time FROM kept) i JOIN kept k ON k.asset = i.asset AND k.__time <= i.__time)
GROUP BY 1, 2"""

_BIAS_ITERATIONS = ", ".join(f"""mood_{n} AS (
    SELECT asset, day, avg(sentiment - bias) AS mood FROM kept JOIN bias_{n - 1} USING (domain) GROUP BY 1, 2),
bias_{n} AS MATERIALIZED (
    SELECT domain, count(*) AS n_matches, avg(sentiment) AS raw_sentiment,
        sum(sentiment - mood) / (count(*) + 10) AS bias
    FROM kept JOIN mood_{n} USING (asset, day) GROUP BY 1)""" for n in range(1, 11))
DOMAIN_BIAS = f"""WITH {MATCHES},
kept AS (
    SELECT asset, __time::DATE AS day, domain, sentiment FROM matches
    WHERE sentiment IS NOT NULL AND domain IS NOT NULL),
bias_0 AS (SELECT DISTINCT domain, 0 AS bias FROM kept), {_BIAS_ITERATIONS}
SELECT * FROM bias_10"""

TRENDING_KEYWORDS = f"""WITH {MATCHES},
days AS (
    SELECT asset, __time::DATE AS post_date, keyword, count(DISTINCT row_id) AS n_rows
    FROM (SELECT *, unnest(top_keywords) AS keyword FROM matches) WHERE keyword <> '' GROUP BY 1, 2, 3),
compared AS (
    SELECT t.*, coalesce(y.n_rows, 0) AS n_previous, (t.n_rows + 1) / (n_previous + 1) AS growth
    FROM days t LEFT JOIN days y ON t.asset = y.asset AND t.keyword = y.keyword AND t.post_date = y.post_date + 1)
SELECT *, row_number() OVER (PARTITION BY asset, post_date ORDER BY growth DESC, n_rows DESC, keyword)::INT AS place
FROM compared WHERE post_date >= '2023-10-18' AND n_rows >= 3 AND n_rows > n_previous QUALIFY place <= 5"""

_KEYWORD_EDGES = f"""held AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS n_posts
    FROM (SELECT DISTINCT post_id, unnest(top_keywords) AS keyword FROM posts WHERE __time >= {CUTOFF})
    WHERE keyword <> ''),
links AS MATERIALIZED (
    SELECT a.keyword AS a, b.keyword AS b, a.n_posts AS n_a, b.n_posts AS n_b, count(*) AS weight
    FROM held a JOIN held b ON a.post_id = b.post_id AND a.keyword <> b.keyword GROUP BY 1, 2, 3, 4
    HAVING weight >= 2)"""

STORYLINES = f"""WITH RECURSIVE {_KEYWORD_EDGES},
strong AS MATERIALIZED (SELECT * FROM links WHERE weight * 10 >= n_a + n_b - weight),
reach(keyword, n_posts, other) AS (
    SELECT a, n_a, a FROM strong UNION SELECT keyword, n_posts, b FROM reach JOIN strong ON other = a)
SELECT *, count(*) OVER (PARTITION BY storyline) AS n_keywords
FROM (SELECT keyword, n_posts, min(other) AS storyline FROM reach GROUP BY 1, 2)"""

_PAGERANK_ITERATIONS = ", ".join(
    f"""score_{n} AS MATERIALIZED (
    SELECT t.keyword, t.is_seed, t.strength, 0.85 * sum(s.score * l.weight / s.strength) + 0.15 * t.base AS score
    FROM score_{n - 1} s JOIN links l ON l.a = s.keyword JOIN nodes t ON l.b = t.keyword GROUP BY 1, 2, 3, t.base)"""
    for n in range(1, 11)
)
KEYWORD_PROXIMITY = f"""WITH {_KEYWORD_EDGES},
nodes AS MATERIALIZED (
    SELECT *, if(is_seed, 1 / sum(is_seed::INT) OVER (), 0) AS base FROM (
        SELECT a AS keyword, sum(weight) AS strength,
            EXISTS (SELECT 1 FROM asset_rules WHERE list_contains(keywords, a)) AS is_seed
        FROM links GROUP BY 1)),
score_0 AS (SELECT *, base AS score FROM nodes), {_PAGERANK_ITERATIONS}
SELECT keyword, is_seed, score FROM score_10"""

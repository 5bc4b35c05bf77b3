"""DuckDB reference SQL for the extraction queries."""

from moodgrid.queries.inputs_sql import (
    CUTOFF,
    EMOTION_MEANS,
    FRESH_ROLLUP,
    MATCHES,
    ROLLUP_AGGREGATES,
    SCORED_POSTS,
    TIME_BUCKET,
)

ASSET_ROLLUPS = f"WITH {FRESH_ROLLUP} SELECT * FROM fresh"

LEGACY_ROLLUPS = f"""WITH {MATCHES}
SELECT asset, {TIME_BUCKET} AS __time, domain, source_type, {ROLLUP_AGGREGATES}
FROM tagged WHERE tracked AND (by_keyword OR __time >= {CUTOFF}) GROUP BY 1, 2, 3, 4"""

EXTRACTION_STATUS = f"""WITH {FRESH_ROLLUP},
old AS (SELECT asset, count(*) AS n, coalesce(sum(volume), 0) AS volume FROM saved_rollups GROUP BY 1),
new AS (SELECT asset, count(*) AS n, sum(volume) AS volume FROM fresh GROUP BY 1)
SELECT asset, CASE WHEN old.n > 0 THEN 'skipped' WHEN new.n > 0 THEN 'written' ELSE 'empty' END AS status,
    coalesce(old.n, new.n, 0) AS n_rows, coalesce(old.volume, new.volume, 0)::BIGINT AS volume
FROM asset_rules LEFT JOIN old USING (asset) LEFT JOIN new USING (asset) WHERE len(topic_ids) > 0"""

FULL_EMOTION_ROLLUP = f"""WITH {SCORED_POSTS}
SELECT {TIME_BUCKET} AS __time, domain, source_type, {ROLLUP_AGGREGATES}, {EMOTION_MEANS}
FROM scored WHERE __time >= {CUTOFF} AND list_contains(topics, '51726') GROUP BY 1, 2, 3"""

TAGGED_POSTS = f"WITH {MATCHES} SELECT post_id, __time, domain, asset, by_topic, by_keyword FROM matches"

MULTI_PERIOD_ROLLUPS = f"""WITH {MATCHES}
SELECT granularity, asset, date_trunc(unit, __time)::TIMESTAMP AS __time, domain, source_type, {ROLLUP_AGGREGATES}
FROM matches, (VALUES ('PT1M', 'minute'), ('PT1H', 'hour'), ('P1D', 'day')) periods(granularity, unit)
GROUP BY 1, 2, 3, 4, 5"""

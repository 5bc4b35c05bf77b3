"""DuckDB reference SQL for the price queries."""

from moodgrid.queries.inputs_sql import (
    CUTOFF,
    MATCHES,
    TIME_BUCKET,
    VALID_PRICES,
    bucket,
    time_grid_sql,
    price_as_of_sql,
)
from moodgrid.queries.signals_sql import SPIKES


def _price_at_offset(minutes: int) -> str:
    """Return a subquery for the price of ``r.token`` as of ``r.__time`` plus ``minutes``."""
    return price_as_of_sql("r.token", f"r.__time + INTERVAL ({minutes}) MINUTE")


OHLC_AGGREGATES = """arg_min(value, __time) AS open_value, max(value) AS high_value, min(value) AS low_value,
    arg_max(value, __time) AS close_value, count(*) AS n_prices"""

_HOURLY_SENTIMENT = f"""{MATCHES}, {VALID_PRICES},
hours AS (
    SELECT asset, token, {bucket("1 hour")} AS __time, avg(sentiment) AS mood
    FROM matches WHERE sentiment IS NOT NULL GROUP BY 1, 2, 3)"""

TOKEN_PRICES = f"""SELECT __time, if(isfinite(value), value, NULL) AS value
FROM prices WHERE token = 'wubbq-pup' AND __time >= {CUTOFF}"""

ASSET_PRICE_BARS = f"""WITH {VALID_PRICES}
SELECT asset, {TIME_BUCKET} AS __time, token, {OHLC_AGGREGATES} FROM usable JOIN asset_rules USING (token) GROUP BY 1, 2, 3"""

PRICE_GRID = f"""WITH {VALID_PRICES},
closes AS (SELECT token, {TIME_BUCKET} AS __time, arg_max(value, __time) AS value FROM usable GROUP BY 1, 2)
SELECT g.token, g.__time, b.__time = g.__time AS observed,
    if(observed, b.value,
        b.value + (a.value - b.value) * (epoch(g.__time - b.__time) / epoch(a.__time - b.__time))) AS value
FROM {time_grid_sql("closes", key="token")} g
ASOF JOIN closes b ON g.token = b.token AND g.__time >= b.__time
ASOF JOIN closes a ON g.token = a.token AND g.__time <= a.__time"""

DAILY_RISK = f"""WITH {VALID_PRICES}
SELECT token, __time::DATE AS price_date, count(*) AS n_prices,
    arg_max(value, __time) / arg_min(value, __time) - 1 AS day_return,
    sqrt(coalesce(sum(pow(ln(value / previous), 2)), 0)) AS volatility, max(1 - value / peak) AS max_drawdown
FROM (
    SELECT *, lag(value) OVER in_day AS previous, max(value) OVER in_day AS peak
    FROM usable WINDOW in_day AS (PARTITION BY token, __time::DATE ORDER BY __time))
GROUP BY 1, 2"""

FEATURES_WITH_PRICES = f"""WITH {MATCHES}, {VALID_PRICES},
steps AS (SELECT asset, {TIME_BUCKET} AS __time, count(*) AS volume, avg(sentiment) AS sentiment FROM matches GROUP BY 1, 2),
series AS (SELECT * FROM {time_grid_sql("steps")} LEFT JOIN steps USING (asset, __time) JOIN asset_rules USING (asset))
SELECT asset, __time, coalesce(volume, 0) AS volume, coalesce(sentiment, 0) AS sentiment, {_price_at_offset(15)} AS price,
    {_price_at_offset(75)} / {_price_at_offset(15)} - 1 AS return_1h, {_price_at_offset(255)} / {_price_at_offset(15)} - 1 AS return_4h
FROM series r"""

LAG_CORRELATIONS = f"""WITH {_HOURLY_SENTIMENT},
lagged AS (SELECT * REPLACE (__time + to_hours(lag_hours) AS __time) FROM hours, range(-6, 7) lags(lag_hours)),
pairs AS (SELECT *, {_price_at_offset(60)} / {_price_at_offset(0)} - 1 AS change FROM lagged r)
SELECT asset, lag_hours::INT AS lag_hours, count(*) AS n_pairs,
    if(count(DISTINCT mood) > 1 AND count(DISTINCT change) > 1, corr(mood, change), NULL) AS correlation
FROM pairs WHERE change IS NOT NULL GROUP BY 1, 2 HAVING n_pairs >= 10"""

SPIKE_RETURNS = f"""WITH {SPIKES}, {VALID_PRICES}
SELECT asset, __time, volume, {_price_at_offset(0)} / {_price_at_offset(-240)} - 1 AS return_before,
    {_price_at_offset(60)} / {_price_at_offset(0)} - 1 AS return_during, {_price_at_offset(300)} / {_price_at_offset(60)} - 1 AS return_4h,
    {_price_at_offset(1500)} / {_price_at_offset(60)} - 1 AS return_24h
FROM spikes r"""

DOMAIN_HIT_RATES = f"""WITH {MATCHES}, {VALID_PRICES},
calls AS (
    SELECT domain, sign(sentiment) AS tone, {_price_at_offset(0)} AS p0, {_price_at_offset(240)} AS p1 FROM matches r WHERE sentiment <> 0)
SELECT domain, count(*) AS n_calls, count(*) FILTER (tone = sign(p1 - p0)) AS n_hits, n_hits / n_calls AS hit_rate,
    avg(tone * (p1 / p0 - 1)) AS mean_signed_return
FROM calls WHERE p0 <> p1 GROUP BY 1"""

# Compute each slope by regressing on the predictor residualized against the other (Frisch-Waugh-Lovell).
RETURN_REGRESSIONS = f"""WITH {_HOURLY_SENTIMENT},
examples AS (
    SELECT * FROM (
        SELECT asset, mood AS s, {_price_at_offset(60)} / {_price_at_offset(0)} - 1 AS x, {_price_at_offset(120)} / {_price_at_offset(60)} - 1 AS y
        FROM hours r)
    WHERE x IS NOT NULL AND y IS NOT NULL),
residuals AS (
    SELECT *, s - x * nullif(regr_slope(s, x) OVER same, 'NaN') AS own_s,
        x - s * nullif(regr_slope(x, s) OVER same, 'NaN') AS own_x
    FROM examples WINDOW same AS (PARTITION BY asset))
SELECT * EXCLUDE (solvable) FROM (
    SELECT asset, count(*) AS n_hours,
        least(count(DISTINCT s), count(DISTINCT x), count(DISTINCT y)) > 1 AND regr_r2(s, x) < 1 - 1e-12 AS solvable,
        if(solvable, regr_slope(y, own_s), NULL) AS sentiment_beta,
        if(solvable, regr_slope(y, own_x), NULL) AS return_beta,
        avg(y) - sentiment_beta * avg(s) - return_beta * avg(x) AS intercept,
        (sentiment_beta * covar_pop(s, y) + return_beta * covar_pop(x, y)) / var_pop(y) AS r_squared
    FROM residuals GROUP BY 1 HAVING n_hours >= 20)"""

PORTFOLIO_RETURNS = f"""WITH {MATCHES}, {VALID_PRICES},
signals AS (
    SELECT asset, token, {bucket("4 hours")} + INTERVAL 4 HOUR AS __time, avg(sentiment) AS signal
    FROM matches WHERE sentiment IS NOT NULL AND ingested_at < {bucket("4 hours")} + INTERVAL 4 HOUR GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY __time) AS n,
        row_number() OVER (PARTITION BY __time ORDER BY signal DESC, asset) AS place
    FROM (SELECT *, {_price_at_offset(0)} AS entry, {_price_at_offset(240)} AS later FROM signals r) WHERE entry IS NOT NULL),
held AS (SELECT *, if(place <= 3, 1, -1) / 6 AS weight FROM ranked WHERE n >= 6 AND (place <= 3 OR place > n - 3)),
calendar AS (SELECT unnest(generate_series(min(__time), max(__time), INTERVAL 4 HOUR)) AS __time FROM held),
steps AS (
    SELECT c.__time, (SELECT count(*) FROM ranked r WHERE r.__time = c.__time)::INT AS n_ranked,
        coalesce(sum(h.weight * (h.later / h.entry - 1)), 0) AS gross_return,
        sum(abs(coalesce(h.weight, 0) - coalesce(b.weight, 0))) AS turnover
    FROM calendar c CROSS JOIN asset_rules a
    LEFT JOIN held h ON h.asset = a.asset AND h.__time = c.__time
    LEFT JOIN held b ON b.asset = a.asset AND b.__time = c.__time - INTERVAL 4 HOUR GROUP BY 1)
SELECT *, gross_return - 0.001 * turnover AS net_return,
    product(1 + gross_return - 0.001 * turnover) OVER (ORDER BY __time) AS equity
FROM steps"""

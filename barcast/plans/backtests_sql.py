"""DuckDB reference queries for the ``backtests`` jobs with their default options."""

from barcast.plans.extraction_sql import CSV_CTES
from barcast.plans.shared_sql import SERIES_CTES, build_series_ctes
from barcast.schemas import PRICE_RETURN_COLUMNS

_HORIZON_STEPS = "range(1, 6) AS steps(step)"
_ERROR_METRICS = "avg(miss * miss) AS mse, avg(abs(miss)) AS mae"

BASELINE_PREDICTIONS = f"""WITH {SERIES_CTES}
SELECT symbol, end_date, step::INT AS step, end_targets[step] AS actual, naive AS predicted
FROM windows, {_HORIZON_STEPS} WHERE split = 'test'
"""

BASELINE_ERRORS = f"""WITH {SERIES_CTES},
misses AS (
    SELECT symbol, split, 'start' AS anchor, unnest(start_targets) - naive AS miss FROM windows
    UNION ALL SELECT symbol, split, 'end', unnest(end_targets) - naive FROM windows)
SELECT symbol, split, anchor, count(*) // 5 AS n_windows, {_ERROR_METRICS} FROM misses GROUP BY ALL
"""

SECTOR_HORIZON_ERRORS = f"""WITH {SERIES_CTES},
misses AS (
    SELECT symbol, coalesce(gics, 'unknown') AS sector, step, end_targets[step] - naive AS miss
    FROM windows LEFT JOIN companies USING (symbol), {_HORIZON_STEPS} WHERE split = 'test')
SELECT sector, step::INT AS step, count(DISTINCT symbol) AS n_symbols, count(*) AS n_windows,
    {_ERROR_METRICS}
FROM misses GROUP BY ALL
"""

BASELINE_LEADERBOARD = f"""WITH {SERIES_CTES},
misses AS (
    SELECT symbol, model, unnest(end_targets)
        - CASE model WHEN 'naive' THEN naive WHEN 'last' THEN last_return ELSE 0 END AS miss
    FROM windows, (VALUES ('naive'), ('zero'), ('last')) AS models(model) WHERE split = 'test'),
scores AS (SELECT symbol, model, count(*) // 5 AS n_windows, {_ERROR_METRICS} FROM misses GROUP BY ALL)
SELECT scores.*, scores.mae < naive.mae AS outperforms,
    (row_number() OVER (PARTITION BY symbol ORDER BY scores.mae, scores.model))::INT AS rank
FROM scores JOIN (SELECT * FROM scores WHERE model = 'naive') AS naive USING (symbol)
"""

ROLLING_BACKTEST = f"""WITH {SERIES_CTES},
origins AS (
    SELECT *, avg(close_r) OVER (PARTITION BY symbol ORDER BY date ROWS 99 PRECEDING) AS naive
    FROM kept QUALIFY nth >= 100)
SELECT origin.symbol, origin.date AS origin_date, step::INT AS step,
    origin.close * exp(step * naive) AS predicted_price,
    later.date AS actual_date, later.close AS actual_price
FROM (SELECT * FROM origins, {_HORIZON_STEPS}) AS origin
LEFT JOIN kept AS later ON later.symbol = origin.symbol AND later.nth = origin.nth + step
"""

LOOKBACK_HORIZON_ERRORS = f"""WITH {SERIES_CTES},
surrounded AS (
    SELECT symbol, list(close_r) OVER (w ROWS 251 PRECEDING) AS past,
        list(close_r) OVER (w ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS coming
    FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY date)),
guesses AS (
    SELECT symbol, coming, n_days_backward, list_avg(past[-n_days_backward:]) AS naive
    FROM surrounded, (VALUES (20), (60), (100), (252)) AS lookbacks(n_days_backward)
    WHERE len(past) >= n_days_backward),
misses AS (
    SELECT symbol, n_days_backward, n_days_forward, unnest(coming[:n_days_forward]) - naive AS miss
    FROM guesses, (VALUES (1), (5), (10)) AS horizons(n_days_forward)
    WHERE len(coming) >= n_days_forward)
SELECT symbol, n_days_backward, n_days_forward, count(*) // n_days_forward AS n_windows, {_ERROR_METRICS}
FROM misses GROUP BY symbol, n_days_backward, n_days_forward
"""

CSV_BASELINE_ERRORS = f"""WITH {CSV_CTES},
restated AS (
    SELECT * FROM csv_bars QUALIFY line_id = max(line_id) OVER (PARTITION BY symbol, date)),
{build_series_ctes("restated", PRICE_RETURN_COLUMNS)},
misses AS (SELECT symbol, unnest(start_targets) - naive AS miss FROM windows WHERE split = 'test')
SELECT symbol, count(*) // 5 AS n_windows, {_ERROR_METRICS}, avg(abs(miss)) / 5 AS mae_per_day
FROM misses GROUP BY symbol
"""

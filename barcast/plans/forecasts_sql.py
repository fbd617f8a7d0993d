"""DuckDB reference queries for the ``forecasts`` jobs with their default options."""

from barcast.plans.shared_sql import (
    BASELINE_CTES,
    REQUEST_CTES,
    SERIES_CTES,
    round_to_cents_sql,
    add_weekdays_sql,
)

FORECAST_TABLE_SQL = f"""WITH {SERIES_CTES}, {BASELINE_CTES}
SELECT symbol, date, 'actual' AS type, close AS price FROM kept WHERE age <= 100 AND n_kept >= 100
UNION ALL
SELECT symbol, {add_weekdays_sql("last_date", "step")}, 'predicted',
    last_close * exp(step * mean_return)
FROM baseline, range(1, 6) AS steps(step)
"""

# Assumes a run date of 2024-06-03.
DAILY_FORECASTS_SQL = f"""WITH {SERIES_CTES}, {BASELINE_CTES},
existing AS (
    SELECT symbol, min(prediction_id) AS existing_id FROM predictions
    WHERE date = DATE '2024-06-03' AND config = '{{"model":"naive"}}'
        AND n_days_backward = 100 AND n_days_forward = 5
    GROUP BY symbol)
SELECT symbol, mean_return AS predicted_return, existing_id IS NULL AS inserted, existing_id
FROM baseline LEFT JOIN existing USING (symbol)
"""

FORECAST_RESPONSE_CTES = f"""{SERIES_CTES}, {REQUEST_CTES},
answered AS (
    SELECT request_id, list(kept.date ORDER BY kept.date) AS dates,
        list(close ORDER BY kept.date) AS closes, avg(close_r) AS mean_return,
        any_value(range(1, n_days_forward + 1)) AS steps
    FROM requests JOIN kept USING (symbol)
    WHERE status = 'ok' AND n_kept >= n_days_backward::BIGINT + n_days_forward
        AND age <= n_days_backward
    GROUP BY request_id)
"""

BASELINE_RESPONSES_SQL = f"""WITH {FORECAST_RESPONSE_CTES}
SELECT request_id,
    CASE WHEN status = 'ok' AND dates IS NULL THEN 'short_history' ELSE status END AS status,
    dates AS actual_dates, list_transform(closes, lambda price: {round_to_cents_sql("price")}) AS actual_prices,
    list_transform(steps, lambda step: {add_weekdays_sql("dates[-1]", "step")}) AS predicted_dates,
    list_transform(steps, lambda step: {round_to_cents_sql("closes[-1] * exp(step * mean_return)")})
        AS predicted_prices
FROM requests LEFT JOIN answered USING (request_id)
"""

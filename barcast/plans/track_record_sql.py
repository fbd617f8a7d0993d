"""DuckDB reference queries for the ``track_record`` jobs with their default options."""

from barcast.plans.shared_sql import SERIES_CTES, add_weekdays_sql

_PREDICTION_STEP_CTES = f"""{SERIES_CTES},
outer_values AS (
    SELECT *, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS document FROM predictions),
inner_values AS (
    SELECT *, CASE WHEN json_type(document) != 'VARCHAR' THEN document
        WHEN json_valid(json_extract_string(document, '$')) THEN json_extract_string(document, '$')
        END AS items
    FROM outer_values),
usable AS (
    SELECT prediction_id, date, config, symbol, n_days_backward,
        try_cast(json_extract_string(items, '$[*]') AS DOUBLE[]) AS predicted
    FROM inner_values WHERE json_array_length(items) > 0
        AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(items, '$[*]'))),
based AS (
    SELECT usable.*, kept.date AS base_date, kept.close AS base_close, coalesce(nth, 0) AS n_known
    FROM usable ASOF LEFT JOIN kept ON usable.symbol = kept.symbol AND usable.date >= kept.date),
steps AS (SELECT *, unnest(range(1, len(predicted) + 1))::INT AS step FROM based),
paths AS (
    SELECT prediction_id, step, symbol, base_date,
        {add_weekdays_sql("base_date", "step")} AS target_date,
        base_close * exp(list_sum(predicted[:step])) AS price
    FROM steps WHERE n_known > 0),
scored AS (
    SELECT steps.*, close_r AS actual, close_r - predicted[step] AS miss
    FROM steps LEFT JOIN kept ON kept.symbol = steps.symbol AND nth = n_known + step)
"""

PREDICTION_PATHS_SQL = f"WITH {_PREDICTION_STEP_CTES} SELECT * FROM paths"

FORECAST_CHART_LINES_SQL = f"""WITH {_PREDICTION_STEP_CTES},
newest AS (
    SELECT * FROM based
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, prediction_id DESC) = 1)
SELECT symbol, 'actual' AS series, kept.date, close AS price, prediction_id
FROM newest JOIN kept USING (symbol) WHERE nth BETWEEN n_known - 99 AND n_known
UNION ALL SELECT symbol, 'predicted', base_date, base_close, prediction_id
FROM newest WHERE n_known > 0
UNION ALL SELECT symbol, 'predicted', target_date, price, prediction_id
FROM paths SEMI JOIN newest USING (prediction_id)
"""

PREDICTION_SCORES_SQL = f"""WITH {_PREDICTION_STEP_CTES}
SELECT prediction_id, count(*)::INT AS n_steps, count(miss)::INT AS n_scored,
    avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM scored GROUP BY prediction_id
"""

MODEL_LEADERBOARD_SQL = f"""WITH {_PREDICTION_STEP_CTES},
baselines AS (
    SELECT prediction_id, avg(close_r) AS naive FROM based JOIN kept USING (symbol)
    WHERE n_known >= n_days_backward AND nth > n_known - n_days_backward AND nth <= n_known
    GROUP BY prediction_id),
configs AS (
    SELECT config, count(DISTINCT prediction_id) AS n_predictions, count(*) AS n_scored,
        avg(abs(miss)) AS mae, avg(abs(actual - naive)) AS naive_mae
    FROM scored JOIN baselines USING (prediction_id) WHERE actual IS NOT NULL GROUP BY config)
SELECT *, mae < naive_mae AS outperforms, (row_number() OVER (ORDER BY mae, config))::INT AS rank
FROM configs
"""

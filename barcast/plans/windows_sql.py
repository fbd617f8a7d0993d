"""DuckDB reference queries for the ``windows`` jobs with their default options."""

from barcast.plans.shared_sql import (
    REQUEST_CTES,
    RETURN_COLUMNS_SQL,
    SERIES_CTES,
    join_formatted,
    unpivot_returns_sql,
)
from barcast.schemas import OHLCV_COLUMNS, RETURN_COLUMNS

_EXPANDED_WINDOW_CTES = f"""{SERIES_CTES},
members AS (
    SELECT samples.*, window_no FROM windows JOIN samples USING (symbol, split)
    WHERE row_no BETWEEN window_no AND window_no + 99),
spelled_out AS (
    SELECT * FROM windows JOIN (
        SELECT symbol, split, window_no, list([{RETURN_COLUMNS_SQL}] ORDER BY date) AS features
        FROM members GROUP BY ALL) USING (symbol, split, window_no)),
train_members AS (SELECT * FROM members WHERE split = 'train')
"""

TRAINING_WINDOWS_SQL = f"""WITH {_EXPANDED_WINDOW_CTES}
SELECT symbol, split, window_no, start_date, end_date, features, start_targets AS targets
FROM spelled_out
"""

FORECAST_WINDOWS_SQL = f"""WITH {_EXPANDED_WINDOW_CTES}
SELECT symbol, split, start_date, end_date, flatten(features) AS features, end_targets AS targets
FROM spelled_out QUALIFY window_no <= max(window_no) OVER (PARTITION BY symbol, split) - 5
"""

_WITHIN_QUANTILES_TEMPLATE = """{0} > quantile_cont({0}, 0.001) OVER question
    AND {0} < quantile_cont({0}, 0.999) OVER question"""

DEPLOYMENT_WINDOWS_SQL = f"""WITH {SERIES_CTES}, {REQUEST_CTES},
questions AS (
    SELECT DISTINCT symbol, n_days_backward, n_days_forward FROM requests WHERE status = 'ok'),
typical AS (
    SELECT * FROM questions JOIN kept USING (symbol) WHERE age > n_days_forward
    WINDOW question AS (PARTITION BY symbol, n_days_backward, n_days_forward)
    QUALIFY {join_formatted(_WITHIN_QUANTILES_TEMPLATE, RETURN_COLUMNS, " AND ")}),
runs AS (
    SELECT symbol, n_days_backward, n_days_forward, (row_number() OVER w - 1)::INT AS window_no,
        date AS start_date, lead(date, n_days_backward - 1) OVER w AS end_date, nth
    FROM typical WINDOW w AS (PARTITION BY symbol, n_days_backward, n_days_forward ORDER BY date))
SELECT runs.* EXCLUDE (nth), closes[nth + 1 : nth + n_days_forward] AS targets
FROM runs JOIN (SELECT symbol, list(close_r ORDER BY date) AS closes FROM kept GROUP BY ALL)
    USING (symbol)
WHERE end_date IS NOT NULL
"""

WINDOW_FEATURE_STATS_SQL = f"""WITH {_EXPANDED_WINDOW_CTES}
SELECT symbol, feature, count(*) // 100 AS n_windows, avg(value) AS mean, var_pop(value) AS variance
FROM {unpivot_returns_sql("train_members")} GROUP BY ALL
"""

STANDARDIZED_FEATURES_SQL = f"""WITH {_EXPANDED_WINDOW_CTES},
scalers AS (
    SELECT symbol, {join_formatted("avg({0}) AS {0}_mean, stddev_pop({0}) AS {0}_deviation", RETURN_COLUMNS)}
    FROM train_members GROUP BY ALL)
SELECT symbol, date, split,
    {join_formatted("({0}_r - {0}_r_mean) / greatest({0}_r_deviation, 1e-7) AS {0}_z", OHLCV_COLUMNS)}
FROM samples JOIN scalers USING (symbol)
"""

TARGET_LEAKAGE_SQL = f"""WITH {SERIES_CTES},
anchored AS (
    SELECT *, max(end_date) OVER (PARTITION BY symbol, split) AS split_end,
        CASE anchor WHEN 'start' THEN start_target_dates ELSE end_target_dates END AS target_dates
    FROM windows, (VALUES ('start'), ('end')) AS anchors(anchor))
SELECT symbol, split, anchor, count(*) AS n_windows,
    count(*) FILTER (list_has_any(dates, target_dates)) AS n_inside,
    count(*) FILTER (list_max(target_dates) > split_end) AS n_beyond
FROM anchored GROUP BY ALL
"""

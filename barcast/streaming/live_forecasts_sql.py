"""DuckDB reference queries for the final results of the ``live_forecasts`` streams on a new store."""

from barcast.plans.forecasts_sql import FORECAST_RESPONSE_CTES
from barcast.plans.shared_sql import (
    BASELINE_CTES,
    BAR_MERGE_CTES,
    RECORD_CTES,
    build_series_ctes,
)

REQUESTED_FORECASTS_SQL = f"""WITH {FORECAST_RESPONSE_CTES}
SELECT date, symbol, n_days_backward, n_days_forward, count(*) AS n_requests,
    min(mean_return) AS predicted_return,
    min(closes[-1] * exp(n_days_forward * mean_return)) AS final_price
FROM requests JOIN answered USING (request_id) GROUP BY ALL
"""

LATEST_FORECASTS_SQL = f"""WITH {RECORD_CTES}, {BAR_MERGE_CTES}, {build_series_ctes("merged")}, {BASELINE_CTES}
SELECT symbol, last_date, last_close, mean_return AS predicted_return,
    last_close * exp(5 * mean_return) AS final_price
FROM baseline
"""

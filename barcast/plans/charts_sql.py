"""DuckDB reference queries for the ``charts`` jobs with their default options."""

from barcast.plans.shared_sql import SERIES_CTES, unpivot_returns_sql
from barcast.schemas import PRICE_RETURN_COLUMNS

CANDLES = f"""WITH {SERIES_CTES}
SELECT bar.*, (least(n_kept, 100) - age)::INT AS slot,
    CASE WHEN bar.close >= bar.open THEN 'up' ELSE 'down' END AS direction
FROM daily_bars AS bar JOIN kept USING (symbol, date) WHERE age <= 100
"""

RETURN_PANELS = f"""WITH {SERIES_CTES}
SELECT symbol, date, feature AS series, value
FROM {unpivot_returns_sql("kept WHERE age <= 252", PRICE_RETURN_COLUMNS)}
"""

PRICE_LINES = f"""WITH {SERIES_CTES}
SELECT symbol, count(*)::INT AS n_points,
    list(date ORDER BY date) AS dates, list(close ORDER BY date) AS prices
FROM kept WHERE age <= 252 GROUP BY symbol
"""

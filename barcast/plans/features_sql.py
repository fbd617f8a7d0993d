"""DuckDB reference queries for the ``features`` jobs with their default options."""

from barcast.plans.shared_sql import (
    RETURN_COLUMNS_SQL,
    SERIES_CTES,
    join_formatted,
    unpivot_returns_sql,
)
from barcast.schemas import OHLCV_COLUMNS, PRICE_RETURN_COLUMNS, RETURN_COLUMNS

LOG_RETURNS = f"WITH {SERIES_CTES} SELECT symbol, date, previous_date, {RETURN_COLUMNS_SQL} FROM returns"

DROPPED_BARS = f"""WITH {SERIES_CTES}
SELECT symbol, date,
    CASE WHEN ({join_formatted("{0} > 0", OHLCV_COLUMNS, " AND ")}) IS NOT TRUE THEN 'bad_value'
        WHEN previous_date IS NULL THEN 'first_bar' ELSE 'after_bad_value' END AS reason,
    list_filter([{join_formatted("CASE WHEN {0} IS NULL THEN '{0}' END", RETURN_COLUMNS)}],
        lambda name: name IS NOT NULL) AS missing
FROM returns ANTI JOIN kept USING (symbol, date)
"""

FEATURE_TABLE_SQL = f"""WITH {SERIES_CTES}
SELECT symbol, date, open, high, low, close, volume, {RETURN_COLUMNS_SQL},
    {join_formatted("lead(close_r, {0}) OVER w AS close_r{0}", range(1, 6))}
FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

LAST_SAMPLE_SQL = f"""WITH {SERIES_CTES}
SELECT symbol, date, (least(n_kept, 100) - age)::INT AS row_no, close, {RETURN_COLUMNS_SQL}
FROM kept WHERE age <= 100
"""

QUANTILE_THRESHOLDS_SQL = f"""WITH {SERIES_CTES}
SELECT symbol, feature, count(*) AS n_rows,
    quantile_cont(value, 0.001) AS lower_bound, quantile_cont(value, 0.999) AS upper_bound
FROM {unpivot_returns_sql("labelled")} GROUP BY ALL
"""

TRIMMED_ROWS_SQL = f"WITH {SERIES_CTES} SELECT symbol, date, {RETURN_COLUMNS_SQL}, targets FROM trimmed"

EXTREME_PRICE_DAYS_SQL = f"""WITH {SERIES_CTES}
SELECT symbol, date, close_r,
    list_filter([{join_formatted("CASE WHEN {0} <= {0}_low THEN '{0}' END", PRICE_RETURN_COLUMNS)}],
        lambda name: name IS NOT NULL) AS too_low,
    list_filter([{join_formatted("CASE WHEN {0} >= {0}_high THEN '{0}' END", PRICE_RETURN_COLUMNS)}],
        lambda name: name IS NOT NULL) AS too_high
FROM labelled JOIN bounds USING (symbol)
WHERE {join_formatted("{0} <= {0}_low OR {0} >= {0}_high", PRICE_RETURN_COLUMNS, " OR ")}
"""

SEQUENTIAL_SPLIT_SQL = (
    f"WITH {SERIES_CTES} SELECT symbol, date, split, row_no, close_r FROM samples"
)

SPLIT_PERIODS_SQL = f"""WITH {SERIES_CTES},
candidates(ratios, train, validation, total) AS (
    VALUES ('0.8/0.1/0.1', 8, 1, 10), ('1/0/0', 1, 0, 1), ('0.8/0.2/0.2', 8, 2, 12)),
splits(split) AS (VALUES ('train'), ('validation'), ('test')),
placed AS (
    SELECT symbol, ratios, split, CASE WHEN split = CASE
        WHEN place <= n * train // total THEN 'train'
        WHEN place <= n * train // total + n * validation // total THEN 'validation'
        ELSE 'test' END THEN date END AS day
    FROM trimmed, candidates, splits)
SELECT symbol, ratios, split, count(day) AS n_rows, min(day) AS first_date, max(day) AS last_date,
    greatest(count(day) - 99, 0) AS n_windows,
    (greatest(count(day) - 99, 0) + 63) // 64 AS n_batches
FROM placed GROUP BY symbol, ratios, split
"""

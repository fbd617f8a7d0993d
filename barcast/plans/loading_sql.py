"""DuckDB reference queries for the ``loading`` jobs when run against a new store."""

from barcast.plans.shared_sql import (
    ATTEMPT_CTES,
    IS_NEGATIVE_SQL,
    IS_UNSTORABLE_SQL,
    PREDICTION_KEY_SQL,
    LISTING_CTES,
    BAR_MERGE_CTES,
    RECORD_CTES,
    API_RESPONSE_CTES,
    RETURN_COLUMNS_SQL,
    STORAGE_CASTS_SQL,
    join_formatted,
    build_record_ctes,
    build_series_ctes,
)
from barcast.schemas import OHLCV_COLUMNS

_TABLE_REPORT_TEMPLATE = """SELECT '{0}' AS table_name, count(*) AS n_rows,
    (SELECT count(*) FROM {0}) - count(*) AS n_rejected, count(DISTINCT symbol) AS n_symbols,
    min(date) AS first_date, max(date) AS last_date
FROM loaded_{0}"""

STORE_REPORT_SQL = f"""WITH
loaded_companies AS (
    SELECT symbol, NULL::DATE AS date FROM companies
    WHERE (length(symbol) > 10 OR length(name) > 100 OR length(gics) > 50) IS NOT TRUE),
loaded_daily_bars AS (
    SELECT * FROM daily_bars SEMI JOIN loaded_companies USING (symbol)
    WHERE ({join_formatted("{0} < 0", OHLCV_COLUMNS, " OR ")}) IS NOT TRUE),
loaded_predictions AS (
    SELECT * FROM predictions
    WHERE (length(symbol) > 10 OR n_days_backward < 1 OR n_days_forward < 1) IS NOT TRUE
    QUALIFY prediction_id = min(prediction_id) OVER (PARTITION BY {PREDICTION_KEY_SQL})
        OR symbol IS NULL OR n_days_backward IS NULL OR n_days_forward IS NULL)
{join_formatted(_TABLE_REPORT_TEMPLATE, ("companies", "daily_bars", "predictions"), " UNION ALL ")}
"""

_COMPANY_REFRESH_CTES = f"""{LISTING_CTES},
newest AS (
    SELECT symbol, name, gics FROM listings
    WHERE length(symbol) BETWEEN 1 AND 10 AND (length(name) > 100 OR length(gics) > 50) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, listing_id DESC) = 1),
refreshed AS (
    SELECT *, 'inserted' AS action FROM newest ANTI JOIN companies USING (symbol)
    UNION ALL SELECT *, 'replaced' FROM newest SEMI JOIN companies USING (symbol)
    UNION ALL SELECT *, 'untouched' FROM companies ANTI JOIN newest USING (symbol))
"""

MERGED_COMPANIES_SQL = f"WITH {_COMPANY_REFRESH_CTES} SELECT * FROM refreshed"

MERGED_BARS_SQL = f"""WITH {RECORD_CTES}, {BAR_MERGE_CTES}
SELECT merged.* EXCLUDE (source_id), CASE WHEN source_id IS NULL THEN 'untouched'
    WHEN held.symbol IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM merged LEFT JOIN daily_bars AS held USING (symbol, date)
"""

BARS_FROM_RESPONSES_SQL = f"""WITH {API_RESPONSE_CTES},
accepted AS (
    SELECT response_id FROM entries SEMI JOIN companies USING (symbol) GROUP BY response_id
    HAVING count(DISTINCT date) = count(*) AND {join_formatted("count({0}) = count(*)", OHLCV_COLUMNS, " AND ")}
        AND NOT bool_or({IS_NEGATIVE_SQL} OR {IS_UNSTORABLE_SQL})),
incoming AS (
    SELECT symbol, date, {STORAGE_CASTS_SQL}, fetched_at, response_id AS source_id
    FROM entries SEMI JOIN accepted USING (response_id)),
{BAR_MERGE_CTES}
SELECT * EXCLUDE (source_id), source_id AS response_id FROM merged
"""

NIGHTLY_REPORT_SQL = f"""WITH {_COMPANY_REFRESH_CTES}, {build_record_ctes("refreshed")}, {BAR_MERGE_CTES}
SELECT symbol, action = 'inserted' AS is_new,
    CASE WHEN count(held.date) = 0 THEN 'full' ELSE 'compact' END AS output_size,
    count(source_id) FILTER (held.date IS NULL) AS n_inserted,
    count(source_id) FILTER (held.date IS NOT NULL) AS n_replaced,
    count(merged.date) AS n_bars, max(merged.date) AS last_date
FROM refreshed LEFT JOIN merged USING (symbol) LEFT JOIN daily_bars AS held USING (symbol, date)
GROUP BY symbol, action
"""

CASCADE_REPORT_SQL = f"""WITH {LISTING_CTES},
counted AS (
    SELECT symbol, NOT EXISTS (FROM listings WHERE listings.symbol = company.symbol) AS deleted,
        (SELECT count(*) FROM daily_bars AS bar WHERE bar.symbol = company.symbol) AS n_bars,
        (SELECT count(*) FROM predictions AS made WHERE made.symbol = company.symbol) AS n_made
    FROM companies AS company)
SELECT symbol, deleted, CASE WHEN deleted THEN n_bars ELSE 0 END AS bars_deleted,
    CASE WHEN deleted THEN 0 ELSE n_bars END AS bars_left, n_made AS predictions_left
FROM counted
"""

ATTEMPT_OUTCOMES_SQL = f"""WITH {ATTEMPT_CTES}
SELECT attempt_id,
    CASE WHEN NOT is_valid THEN 'rejected' WHEN winner_id IS NULL THEN 'already_stored'
        WHEN winner_id = attempt_id THEN 'inserted' ELSE 'repeat' END AS outcome,
    CASE WHEN is_valid THEN winner_id END AS winner_id
FROM attempts LEFT JOIN inserted USING ({PREDICTION_KEY_SQL})
"""

AFFECTED_RETURNS_SQL = f"""WITH {RECORD_CTES}, {BAR_MERGE_CTES}, {build_series_ctes("merged")},
altered AS (SELECT * EXCLUDE (source_id) FROM merged EXCEPT SELECT * FROM daily_bars),
flagged AS (
    SELECT symbol, date, altered.date IS NOT NULL AS changed, {RETURN_COLUMNS_SQL}
    FROM returns LEFT JOIN altered USING (symbol, date))
SELECT * FROM flagged QUALIFY changed OR lag(changed) OVER (PARTITION BY symbol ORDER BY date)
"""

EXPORTED_BARS_SQL = (
    "SELECT symbol, date, open, high, low, close, volume FROM daily_bars"
)

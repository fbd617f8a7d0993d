"""DuckDB reference queries for the ``extraction`` jobs with their default options."""

from barcast.plans.shared_sql import (
    LISTING_CTES,
    NUMBER_PATTERN,
    REQUEST_CTES,
    API_RESPONSE_CTES,
    parse_date_sql,
    join_formatted,
)
from barcast.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

CLEAN_LISTINGS = f"""WITH {LISTING_CTES}
SELECT DISTINCT listing_id, tidy.symbol, tidy.name, tidy.gics,
    tidy.symbol IS DISTINCT FROM raw.symbol OR tidy.name IS DISTINCT FROM raw.name
        OR tidy.gics IS DISTINCT FROM raw.gics AS changed
FROM listings AS tidy JOIN company_feed AS raw USING (listing_id)
"""

RESPONSE_STATUS = f"""WITH {API_RESPONSE_CTES}
SELECT response_id, symbol, status,
    CASE WHEN status = 'ok' THEN len(list_distinct(json_keys(series)))::INT END AS n_entries
FROM responses
"""

RESPONSE_BARS = f"WITH {API_RESPONSE_CTES} SELECT * EXCLUDE (fetched_at) FROM entries"

RETRY_QUEUE = f"""WITH {API_RESPONSE_CTES},
backwards AS (
    SELECT *, row_number() OVER w AS age, bool_and(status = 'retry') OVER w AS is_open
    FROM responses WINDOW w AS (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC))
SELECT symbol, count(*) AS n_attempts, count(*) FILTER (status = 'retry') AS n_retries,
    arg_min(status, age) AS last_status, arg_min(output_size, age) AS output_size,
    count(*) FILTER (is_open) AS open_retries, bool_or(is_open) AS needs_retry,
    arg_min(response_id, age) FILTER (status = 'ok') AS last_ok_id
FROM backwards GROUP BY symbol
"""

LOAD_PLAN = """
SELECT symbol, CASE WHEN count(date) = 0 THEN 'full' ELSE 'compact' END AS output_size,
    count(date) AS n_bars, max(date) AS last_date
FROM companies LEFT JOIN daily_bars USING (symbol) GROUP BY symbol
"""

_FIELDS = ("date", "symbol", *OHLCV_COLUMNS)
_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(_FIELDS))
_UNQUOTE_TEMPLATE = """CASE WHEN field.{0} LIKE '"%' THEN replace(field.{0}[2:-2], '""', '"')
    ELSE field.{0} END AS {0}"""

CSV_CTES = f"""
    fields AS (
        SELECT line_id, {join_formatted(_UNQUOTE_TEMPLATE, _FIELDS)}
        FROM (SELECT *, regexp_extract(line, '^{_CSV_LINE_PATTERN}$', {list(_FIELDS)}) AS field
            FROM csv_lines)),
    csv_bars AS (
        SELECT line_id, symbol, try_cast(date AS DATE) AS date,
            {join_formatted("try_cast({0} AS DOUBLE) AS {0}", PRICE_COLUMNS)}, try_cast(volume AS BIGINT) AS volume
        FROM fields
        WHERE length(date) = 10 AND {parse_date_sql("date")} IS NOT NULL AND symbol != ''
            AND {join_formatted(f"regexp_full_match({{0}}, '({NUMBER_PATTERN})?')", PRICE_COLUMNS, " AND ")}
            AND (volume = '' OR regexp_full_match(volume, '[+-]?[0-9]+')
                AND try_cast(volume AS BIGINT) IS NOT NULL))
"""

CSV_BARS = f"WITH {CSV_CTES} SELECT * EXCLUDE (line_id) FROM csv_bars"

REQUESTED_BARS = f"""
SELECT symbol, date, {join_formatted("{0}::DOUBLE AS {0}", PRICE_COLUMNS)}, volume,
    (row_number() OVER (PARTITION BY symbol ORDER BY date))::INT AS bar_no
FROM daily_bars WHERE symbol != '' AND symbol IN (SELECT symbol FROM forecast_requests)
"""

REQUEST_PARAMS = f"WITH {REQUEST_CTES} SELECT * EXCLUDE (date) FROM requests"

MISSING_DATE_RANGES = """WITH
days AS (
    SELECT date, row_number() OVER (ORDER BY date DESC) AS age
    FROM (SELECT DISTINCT date FROM daily_bars WHERE isodow(date) <= 5)),
starts AS (
    SELECT symbol, min(date) AS start FROM daily_bars SEMI JOIN companies USING (symbol)
    GROUP BY symbol),
missing AS (
    SELECT symbol, date, age, age + row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
    FROM (FROM starts JOIN days ON date > start) ANTI JOIN daily_bars USING (symbol, date))
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS n_days,
    min(age) = 1 AS is_open, if(max(age) <= 100, 'compact', 'full') AS output_size
FROM missing GROUP BY symbol, run
"""

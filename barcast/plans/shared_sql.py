"""Shared DuckDB SQL expressions and CTEs used to build the jobs' reference queries."""

from barcast.schemas import OHLCV_COLUMNS, PRICE_COLUMNS, RETURN_COLUMNS


def join_formatted(template: str, names, separator: str = ", ") -> str:
    """Format the template with each name and join the results."""
    return separator.join(template.format(name) for name in names)


RETURN_COLUMNS_SQL = ", ".join(RETURN_COLUMNS)
_WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_WHITESPACE_PATTERN = rf"[{_WHITESPACE_CHARS}\x{{1c}}-\x{{1f}}]"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def strip_whitespace_sql(text_expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text_expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace_sql(text_expr: str) -> str:
    """Return SQL that trims a string and collapses repeated whitespace to a single space."""
    return f"regexp_replace({strip_whitespace_sql(text_expr)}, '{_WHITESPACE_PATTERN}{{2,}}', ' ', 'g')"


def parse_date_sql(text_expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string as a date, or null if it is invalid."""
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    date_text = f"regexp_extract({text_expr}, '^[{_WHITESPACE_CHARS}]*({date_pattern})[{_WHITESPACE_CHARS}]*$', 1)"
    return (
        f"CASE WHEN {date_text} NOT LIKE '0000%' THEN try_cast({date_text} AS DATE) END"
    )


def add_weekdays_sql(date_expr: str, n_weekdays: str) -> str:
    """Return SQL that adds weekdays to a date by enumerating dates and filtering out weekends."""
    dates = f"list_transform(range(0, 2 * ({n_weekdays}) + 7), lambda n: {date_expr} + n::INT)"
    return f"list_filter({dates}, lambda d: isodow(d) <= 5)[({n_weekdays}) + 1]"


def round_to_cents_sql(price_expr: str) -> str:
    """Return SQL that rounds a price to two decimal places using half-even rounding."""
    return f"round_even(({price_expr}) * 100, 0) / 100"


def build_series_ctes(
    bars_table: str = "daily_bars", trim_on: tuple[str, ...] = RETURN_COLUMNS
) -> str:
    """Build the ``returns``, ``kept``, ``labelled``, ``samples`` and ``windows`` CTEs from bars."""
    log_return_template = """CASE WHEN {0} > 0 AND lag({0}) OVER w > 0
        THEN ln({0}::DOUBLE / (lag({0}) OVER w)::DOUBLE) END AS {0}_r"""
    bounds_template = (
        "quantile_cont({0}, 0.001) AS {0}_low, quantile_cont({0}, 0.999) AS {0}_high"
    )
    return f"""
    returns AS (
        SELECT symbol, date, {join_formatted("{0}::DOUBLE AS {0}", PRICE_COLUMNS)}, volume,
            lag(date) OVER w AS previous_date, {join_formatted(log_return_template, OHLCV_COLUMNS)}
        FROM {bars_table} WINDOW w AS (PARTITION BY symbol ORDER BY date)),
    kept AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS nth,
            row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS age,
            count(*) OVER (PARTITION BY symbol) AS n_kept
        FROM returns WHERE {join_formatted("{0} IS NOT NULL", RETURN_COLUMNS, " AND ")}),
    labelled AS (
        SELECT *, list(close_r) OVER w AS targets, list(date) OVER w AS target_dates FROM kept
        WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
        QUALIFY len(targets) = 5),
    bounds AS (SELECT symbol, {join_formatted(bounds_template, RETURN_COLUMNS)} FROM labelled GROUP BY symbol),
    trimmed AS (
        SELECT labelled.*, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place,
            count(*) OVER (PARTITION BY symbol) AS n
        FROM labelled JOIN bounds USING (symbol)
        WHERE {join_formatted("{0} > {0}_low AND {0} < {0}_high", trim_on, " AND ")}),
    assigned AS (
        SELECT *, CASE WHEN place <= floor(0.8 * n) THEN 'train'
            WHEN place <= floor(0.8 * n) + floor(0.1 * n) THEN 'validation' ELSE 'test' END AS split
        FROM trimmed),
    samples AS (
        SELECT *, (row_number() OVER (PARTITION BY symbol, split ORDER BY date) - 1)::INT AS row_no
        FROM assigned),
    windows AS (
        SELECT symbol, split, row_no AS window_no, date AS start_date,
            last_value(date) OVER w AS end_date, list(date) OVER w AS dates,
            targets AS start_targets, last_value(targets) OVER w AS end_targets,
            target_dates AS start_target_dates, last_value(target_dates) OVER w AS end_target_dates,
            avg(close_r) OVER w AS naive, last_value(close_r) OVER w AS last_return
        FROM samples
        WINDOW w AS (
            PARTITION BY symbol, split ORDER BY date ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
        QUALIFY count(*) OVER w = 100)
    """


def unpivot_returns_sql(table: str, features: tuple[str, ...] = RETURN_COLUMNS) -> str:
    """Build a subquery that unpivots the return columns into ``feature`` and ``value``."""
    select_template = (
        f"SELECT symbol, date, close_r, '{{0}}' AS feature, {{0}} AS value FROM {table}"
    )
    return f"({join_formatted(select_template, features, ' UNION ALL ')})"


SERIES_CTES = build_series_ctes()

BASELINE_CTES = """
    baseline AS (
        SELECT symbol, avg(close_r) AS mean_return, max(date) AS last_date,
            arg_max(close, date) AS last_close
        FROM kept WHERE age <= 100 AND n_kept >= 100 GROUP BY symbol)
"""

_DAY_COUNT_TEMPLATE = r"""CASE WHEN {0} IS NULL THEN {1} WHEN regexp_full_match({0}, ' *\+?[0-9]+ *')
    THEN nullif(try_cast(trim({0}) AS INT), 0) END AS n_days_{0}"""

REQUEST_CTES = f"""
    requests AS (
        SELECT DISTINCT request_id, received_at::DATE AS date, symbol,
            {_DAY_COUNT_TEMPLATE.format("backward", 100)}, {_DAY_COUNT_TEMPLATE.format("forward", 5)},
            CASE WHEN n_days_backward IS NULL OR n_days_forward IS NULL THEN 'bad_days'
                WHEN coalesce(symbol, '') = '' THEN 'no_symbol' ELSE 'ok' END AS status
        FROM forecast_requests)
"""

UNSTORABLE_PREDICATES = {
    price: f"(isnan({price}) OR abs(round({price}, 6)) >= 1e9)"
    for price in PRICE_COLUMNS
} | {"volume": "(isnan(volume) OR abs(volume) >= pow(2, 63))"}
IS_UNSTORABLE_SQL = f"coalesce({' OR '.join(UNSTORABLE_PREDICATES.values())}, false)"
IS_NEGATIVE_SQL = f"coalesce({join_formatted('{0} < 0', OHLCV_COLUMNS, ' OR ')}, false)"
# Cast via VARCHAR so that ties are rounded from the decimal value, not its binary approximation.
STORAGE_CASTS_SQL = f"""{join_formatted("try_cast({0}::VARCHAR AS DECIMAL(15, 6)) AS {0}", PRICE_COLUMNS)},
    try_cast(round(volume) AS BIGINT) AS volume"""


def build_record_ctes(companies_table: str = "companies") -> str:
    """Build the CTEs ``records`` (with rejection reasons) and ``incoming`` (valid, typed rows)."""
    return f"""
    records AS (
        SELECT *, {parse_date_sql("date")} AS day, list_filter([
            CASE WHEN symbol IS NULL THEN 'no_symbol' END,
            CASE WHEN symbol NOT IN (SELECT symbol FROM {companies_table}) AND symbol IS NOT NULL
                THEN 'unknown_symbol' END,
            CASE WHEN {parse_date_sql("date")} IS NULL THEN 'bad_date' END,
            CASE WHEN {IS_NEGATIVE_SQL} THEN 'negative' END,
            CASE WHEN {IS_UNSTORABLE_SQL} THEN 'unfit' END], lambda reason: reason IS NOT NULL) AS reasons
        FROM (SELECT DISTINCT * FROM bar_feed)),
    incoming AS (
        SELECT symbol, day AS date, {STORAGE_CASTS_SQL}, fetched_at, record_id AS source_id
        FROM records WHERE len(reasons) = 0)
    """


RECORD_CTES = build_record_ctes()

BAR_MERGE_CTES = f"""
    winners AS (
        SELECT * FROM incoming QUALIFY row_number() OVER (
            PARTITION BY symbol, date ORDER BY fetched_at DESC, source_id DESC) = 1),
    merged AS (
        SELECT symbol, date, {", ".join(OHLCV_COLUMNS)}, source_id FROM winners
        UNION ALL
        SELECT symbol, date, {", ".join(OHLCV_COLUMNS)}, NULL
        FROM daily_bars ANTI JOIN winners USING (symbol, date))
"""

LISTING_CTES = f"""
    listings AS (
        SELECT DISTINCT listing_id, fetched_at, {normalize_whitespace_sql("symbol")} AS symbol,
            {normalize_whitespace_sql("name")} AS name, {normalize_whitespace_sql("gics")} AS gics
        FROM company_feed)
"""

_BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "6. volume")
_FIELD_VALUES_SQL = ", ".join(
    f"""try_cast(regexp_extract(json_extract_string(entry.value, '$."{field}"'),
        '^ *({NUMBER_PATTERN}) *$', 1) AS DOUBLE) AS {column}"""
    for column, field in zip(OHLCV_COLUMNS, _BAR_FIELDS)
)

API_RESPONSE_CTES = f"""
    documents AS (
        SELECT DISTINCT response_id, fetched_at, symbol, output_size,
            CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document
        FROM api_responses),
    responses AS (
        SELECT *, json_extract(document, '$."Time Series (Daily)"') AS series, CASE
            WHEN json_type(document) != 'OBJECT' THEN 'malformed'
            WHEN list_contains(json_keys(document), 'Information') THEN 'retry'
            WHEN list_contains(json_keys(document), 'Error Message') THEN 'not_found'
            WHEN json_type(series) = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status
        FROM documents),
    entries AS (
        SELECT response_id, fetched_at, entry.key AS date_text, symbol,
            {parse_date_sql("entry.key")} AS date, {_FIELD_VALUES_SQL}
        FROM responses, json_each(series) AS entry WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY response_id, entry.key ORDER BY entry.id DESC) = 1)
"""

PREDICTION_KEY_SQL = "date, config, symbol, n_days_backward, n_days_forward"

ATTEMPT_CTES = f"""
    attempts AS (
        SELECT DISTINCT *, coalesce(date IS NOT NULL AND config IS NOT NULL AND value IS NOT NULL
            AND length(symbol) <= 10 AND n_days_backward > 0 AND n_days_forward > 0,
            false) AS is_valid
        FROM prediction_feed),
    inserted AS (
        SELECT {PREDICTION_KEY_SQL}, min(attempt_id) AS winner_id
        FROM attempts ANTI JOIN predictions USING ({PREDICTION_KEY_SQL}) WHERE is_valid GROUP BY ALL)
"""

"""Schemas, keys and length limits for the store and landing tables."""

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
PRICE_RETURN_COLUMNS = tuple(f"{column}_r" for column in PRICE_COLUMNS)
RETURN_COLUMNS = tuple(f"{column}_r" for column in OHLCV_COLUMNS)
Z_SCORE_COLUMNS = tuple(f"{column}_z" for column in OHLCV_COLUMNS)

BAR_KEY = ("symbol", "date")
BAR_COLUMNS = (*BAR_KEY, *OHLCV_COLUMNS)
COMPANY_COLUMNS = ("symbol", "name", "gics")
DAY_COUNT_COLUMNS = ("n_days_backward", "n_days_forward")
PREDICTION_KEY = ("date", "config", "symbol", *DAY_COUNT_COLUMNS)

PRICE_TYPE = "decimal(15,6)"
# Maximum string length that the store accepts in each column, in code points.
MAX_LENGTH = {"symbol": 10, "name": 100, "gics": 50}

_PREDICTION_SCHEMA = "date date, config string, symbol string, n_days_backward int, n_days_forward int, value string"
_BAR_SCHEMA = (
    f"symbol string, date date, open {PRICE_TYPE}, high {PRICE_TYPE}, low {PRICE_TYPE}, "
    f"close {PRICE_TYPE}, volume bigint"
)

SCHEMAS = {
    "companies": "symbol string, name string, gics string",
    "daily_bars": _BAR_SCHEMA,
    "archive_bars": _BAR_SCHEMA,
    "predictions": f"prediction_id bigint, {_PREDICTION_SCHEMA}",
    "bar_feed": (
        "record_id bigint, fetch_id bigint, fetched_at timestamp_ntz, symbol string, date string, "
        "open double, high double, low double, close double, volume double"
    ),
    "api_responses": (
        "response_id bigint, fetched_at timestamp_ntz, symbol string, output_size string, "
        "body string"
    ),
    "company_pages": "page_id bigint, fetched_at timestamp_ntz, html string",
    "company_feed": (
        "listing_id bigint, batch_id bigint, fetched_at timestamp_ntz, symbol string, "
        "name string, gics string"
    ),
    "prediction_feed": f"attempt_id bigint, created_at timestamp_ntz, {_PREDICTION_SCHEMA}",
    "forecast_requests": (
        "request_id bigint, received_at timestamp_ntz, symbol string, backward string, "
        "forward string"
    ),
    "csv_lines": "line_id bigint, file_id bigint, line string",
}

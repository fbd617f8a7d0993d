"""DuckDB reference queries for the ``quality`` jobs."""

from barcast.plans.shared_sql import (
    LISTING_CTES,
    RECORD_CTES,
    UNSTORABLE_PREDICATES,
    parse_date_sql,
    join_formatted,
    strip_whitespace_sql,
)
from barcast.schemas import DAY_COUNT_COLUMNS, OHLCV_COLUMNS, PREDICTION_KEY

_RANGE_RULES = [
    *(("bar_feed", column, 0) for column in OHLCV_COLUMNS),
    *(("prediction_feed", column, 1) for column in DAY_COUNT_COLUMNS),
]

RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_null, count(*) FILTER ({column} < {min_value}) AS n_violations
    FROM {table}""" for table, column, min_value in _RANGE_RULES
)

_DOMAIN_RULES = [
    ("company_feed", "symbol", "not_null", "symbol IS NULL"),
    ("company_feed", "symbol", "max_length", "length(symbol) > 10"),
    ("company_feed", "name", "max_length", "length(name) > 100"),
    ("company_feed", "gics", "max_length", "length(gics) > 50"),
    ("bar_feed", "symbol", "not_null", "symbol IS NULL"),
    ("bar_feed", "date", "not_null", "date IS NULL"),
    ("bar_feed", "symbol", "max_length", "length(symbol) > 10"),
    (
        "bar_feed",
        "date",
        "type",
        f"date IS NOT NULL AND {parse_date_sql('date')} IS NULL",
    ),
    *(
        ("bar_feed", column, "type", predicate)
        for column, predicate in UNSTORABLE_PREDICATES.items()
    ),
    ("prediction_feed", "date", "not_null", "date IS NULL"),
    ("prediction_feed", "config", "not_null", "config IS NULL"),
    ("prediction_feed", "value", "not_null", "value IS NULL"),
    ("prediction_feed", "symbol", "max_length", "length(symbol) > 10"),
]
_NORMALIZED_FEED_SUBQUERY = (
    "(SELECT listings.* FROM company_feed JOIN listings USING (listing_id))"
)

DOMAIN_VIOLATIONS_SQL = f"WITH {LISTING_CTES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count(*) FILTER ({predicate}) AS n_violations
    FROM {_NORMALIZED_FEED_SUBQUERY if table == "company_feed" else table}"""
    for table, column, rule, predicate in _DOMAIN_RULES
)

_UNIQUE_KEY_RULES = [
    ("company_feed", "listing_id", ("batch_id", strip_whitespace_sql("symbol"))),
    ("bar_feed", "record_id", ("fetch_id", "symbol", strip_whitespace_sql("date"))),
    ("prediction_feed", "attempt_id", PREDICTION_KEY),
]

KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, min({id_column}) AS first_id, max({id_column}) AS last_id,
        count(DISTINCT {id_column}) AS n_ids
    FROM {table} WHERE {join_formatted("{0} IS NOT NULL", key_columns, " AND ")}
    GROUP BY {", ".join(key_columns)} HAVING n_ids > 1"""
    for table, id_column, key_columns in _UNIQUE_KEY_RULES
)

ORPHANS_SQL = join_formatted(
    """SELECT '{0}' AS table_name, symbol, count(*) AS n_rows
    FROM {0} ANTI JOIN companies USING (symbol) WHERE symbol IS NOT NULL GROUP BY symbol""",
    ("daily_bars", "bar_feed", "api_responses"),
    " UNION ALL ",
)

QUARANTINED_BARS_SQL = f"""WITH {RECORD_CTES}
SELECT record_id, fetch_id, reasons FROM records WHERE len(reasons) > 0
"""

FETCH_VALIDATION_SQL = f"""WITH {RECORD_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, symbol, day, reasons) AS nth FROM records)
SELECT fetch_id, count(*) AS n_records, count(*) FILTER (len(reasons) > 0) AS n_invalid,
    count(*) FILTER (len(reasons) = 0 AND nth = 2) AS n_repeated_keys,
    n_invalid = 0 AND n_repeated_keys = 0 AS accepted
FROM numbered GROUP BY fetch_id
"""

_CHANGED_COLUMN_TEMPLATE = "CASE WHEN {0} IS DISTINCT FROM old_{0} THEN '{0}' END"

BAR_CORRECTIONS_SQL = f"""WITH {RECORD_CTES},
versions AS (
    SELECT *, row_number() OVER w AS nth, {join_formatted("lag({0}) OVER w AS old_{0}", OHLCV_COLUMNS)}
    FROM (SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM daily_bars)
    WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at NULLS FIRST, source_id))
SELECT source_id AS record_id, symbol, date,
    list_filter([{join_formatted(_CHANGED_COLUMN_TEMPLATE, OHLCV_COLUMNS)}], lambda name: name IS NOT NULL) AS changed_columns,
    old_close, close AS new_close, old_volume, volume AS new_volume
FROM versions WHERE nth > 1 AND ({join_formatted("{0} IS DISTINCT FROM old_{0}", OHLCV_COLUMNS, " OR ")})
"""

"""Classify price API responses and parse the bars they contain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    from_json,
    get,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
)

from barcast.functions.columns import let
from barcast.functions.json_text import object_keys
from barcast.functions.text import parse_day, parse_decimal, parse_number
from barcast.schemas import PRICE_TYPE, PRICE_COLUMNS

# JSON keys in the API response. Field 5, the adjusted close, is ignored.
RATE_LIMIT_KEY = "Information"
UNKNOWN_SYMBOL_KEY = "Error Message"
SERIES_KEY = "Time Series (Daily)"
BAR_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "6. volume",
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` and, where it is ``ok``, ``series``: a map from date string to bar JSON.

    The presence of an error key takes precedence over any bars: first rate limit (``retry``), then
    unknown symbol (``not_found``). Any other response without a series is ``malformed``.
    """
    parsed = responses.select(
        "*",
        object_keys(col("body")).alias("keys"),
        from_json("body", f"`{SERIES_KEY}` map<string,string>")[SERIES_KEY].alias(
            "series"
        ),
    )
    status = (
        when(array_contains("keys", RATE_LIMIT_KEY), "retry")
        .when(array_contains("keys", UNKNOWN_SYMBOL_KEY), "not_found")
        .when(expr("keys IS NOT NULL AND series IS NOT NULL"), "ok")
        .otherwise("malformed")
    )
    return parsed.withColumn("status", status).selectExpr(
        *responses.columns, "status", "if(status = 'ok', series, NULL) AS series"
    )


def _deduplicate_map_entries(series: Column) -> Column:
    """Return the map's entries, keeping only the last occurrence of each key."""
    indexed_entries = transform(
        map_entries(series),
        lambda entry, index: struct(
            entry.key.alias("key"), index, entry.value.alias("value")
        ),
    )
    return let(
        sort_array(indexed_entries),
        lambda entries: F.filter(
            entries,
            lambda entry, index: ~entry.key.eqNullSafe(get(entries, index + 1).key),
        ),
    )


def _cast_to_storage_types(raw_bar: Column) -> Column:
    prices = (
        parse_decimal(raw_bar[BAR_FIELDS[name]], PRICE_TYPE).alias(name)
        for name in PRICE_COLUMNS
    )
    volume = parse_decimal(raw_bar[BAR_FIELDS["volume"]], "decimal(20,0)").try_cast(
        "bigint"
    )
    return struct(*prices, volume.alias("volume")).alias("stored")


def parse_series_bars(series: Column, for_store: bool = False) -> Column:
    """Parse ``series`` into an array of bars; unparseable dates and numbers become null.

    ``for_store`` adds ``stored``: the values cast to the bar table's types, null on overflow.
    They are rounded from the raw strings, since a double cannot represent every volume exactly.
    """
    bar_schema = ", ".join(f"`{field}` string" for field in BAR_FIELDS.values())

    def parse_bar(entry: Column) -> Column:
        return let(
            from_json(entry.value, bar_schema),
            lambda raw_bar: struct(
                entry.key.alias("date_text"),
                parse_day(entry.key).alias("date"),
                *(
                    parse_number(raw_bar[field]).alias(name)
                    for name, field in BAR_FIELDS.items()
                ),
                *([_cast_to_storage_types(raw_bar)] if for_store else []),
            ),
        )

    return transform(_deduplicate_map_entries(series), parse_bar)

"""Validation of each input type against the store's constraints.

Parquet does not enforce constraints, so rows are validated before writing. Each ``validate_*``
function adds ``reasons`` (all rules the row violates) and ``is_valid``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, transform

from barcast.functions.columns import any_of, format_each, matching_labels
from barcast.functions.text import parse_day, tidy
from barcast.operators.skew import lookup, hint_sort_merge_join, with_membership
from barcast.schemas import (
    COMPANY_COLUMNS,
    DAY_COUNT_COLUMNS,
    MAX_LENGTH,
    OHLCV_COLUMNS,
    PREDICTION_KEY,
    PRICE_TYPE,
    PRICE_COLUMNS,
)
from barcast.sources.pages import extract_page_members
from barcast.sources.responses import classify_responses, parse_series_bars

# Smallest absolute values that overflow decimal(15,6) and bigint.
_OVERFLOW_THRESHOLDS = dict.fromkeys(PRICE_COLUMNS, "999999999.9999995D") | {
    "volume": f"{2**63}D"
}


def is_unrepresentable(column: str, prefix: str = "") -> str:
    """Return a SQL predicate for a double that is NaN or overflows its bar table column."""
    return f"(isnan({prefix}{column}) OR abs({prefix}{column}) >= {_OVERFLOW_THRESHOLDS[column]})"


def is_too_long(column: str, prefix: str = "") -> str:
    """Return a SQL predicate for a string that exceeds the column's maximum length."""
    return f"length({prefix}{column}) > {MAX_LENGTH[column]}"


def is_out_of_range(column: str, prefix: str = "") -> str:
    """Return a SQL predicate for a negative price or volume, or a day count below one."""
    return f"{prefix}{column} < {1 if column in DAY_COUNT_COLUMNS else 0}"


def _value_rules(prefix: str = "") -> dict[str, str]:
    return {
        "negative": any_of(is_out_of_range(column, prefix) for column in OHLCV_COLUMNS),
        "unfit": any_of(is_unrepresentable(column, prefix) for column in OHLCV_COLUMNS),
    }


def _any_too_long(prefix: str = "") -> str:
    return any_of(is_too_long(column, prefix) for column in COMPANY_COLUMNS)


def _has_duplicates(array_expr: str) -> str:
    return f"size(array_distinct(array_compact({array_expr}))) < size(array_compact({array_expr}))"


def _apply_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    is_valid = expr(f"NOT {any_of(rules.values())} AS is_valid")
    return df.select("*", matching_labels(rules).alias("reasons"), is_valid)


def _with_listed_flag(df: DataFrame, companies: DataFrame) -> DataFrame:
    return with_membership(df, companies, "symbol", flag="is_listed")


def validate_bar_records(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Validate ``bar_feed`` records and add the parsed date as ``day``. OHLCV may be null."""
    parsed = records.withColumn("day", parse_day(records["date"]))
    rules = {
        "no_symbol": "symbol IS NULL",
        "unknown_symbol": "symbol IS NOT NULL AND NOT is_listed",
        "bad_date": "day IS NULL",
    }
    return _apply_rules(_with_listed_flag(parsed, companies), rules | _value_rules())


def cast_to_bar_schema(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast valid rows to the bar table schema, rounding half up, and append ``extra_columns``."""
    prices = format_each(f"try_cast({{0}} AS {PRICE_TYPE}) AS {{0}}", PRICE_COLUMNS)
    volume = "try_cast(round(volume) AS bigint) AS volume"
    return df.selectExpr("symbol", "day AS date", *prices, volume, *extra_columns)


def validate_responses(responses: DataFrame, companies: DataFrame) -> DataFrame:
    """Validate each price API response as a whole, adding ``status`` and a ``bars`` array."""
    classified = classify_responses(_with_listed_flag(responses, companies))
    bars = parse_series_bars(classified["series"], for_store=True)
    parsed = classified.withColumn("bars", bars).drop("series")
    bar_rules = {
        "bad_date": "bar.date IS NULL",
        "missing_value": any_of(format_each("bar.{0} IS NULL", OHLCV_COLUMNS)),
        "negative": _value_rules("bar.")["negative"],
        "unfit": any_of(
            format_each("bar.{0} IS NOT NULL AND bar.stored.{0} IS NULL", OHLCV_COLUMNS)
        ),
    }
    rules = {
        **{
            status: f"status = '{status}'"
            for status in ("retry", "not_found", "malformed")
        },
        "unknown_symbol": "NOT is_listed",
        "repeated_date": _has_duplicates("bars.date"),
        **{
            name: f"exists(bars, bar -> {predicate})"
            for name, predicate in bar_rules.items()
        },
    }
    return _apply_rules(parsed, rules)


def with_normalized_company(listings: DataFrame) -> DataFrame:
    """Add a ``company`` struct of the listing's three string fields with whitespace normalized."""
    normalized = (tidy(column).alias(column) for column in COMPANY_COLUMNS)
    return listings.withColumn("company", struct(*normalized))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Normalize ``company_feed`` listings into a ``company`` struct and validate its fields."""
    rules = {
        "no_symbol": "coalesce(company.symbol, '') = ''",
        "too_long": _any_too_long("company."),
    }
    return _apply_rules(with_normalized_company(listings), rules)


def validate_pages(pages: DataFrame) -> DataFrame:
    """Validate each member-list page as a whole, adding a normalized ``members`` array."""
    members = transform(
        extract_page_members("html"),
        lambda row: struct(
            *(tidy(row[column]).alias(column) for column in COMPANY_COLUMNS)
        ),
    )
    rules = {
        "short_row": "exists(members, member -> member.gics IS NULL)",
        "repeated_symbol": _has_duplicates("members.symbol"),
        "too_long": f"exists(members, member -> {_any_too_long('member.')})",
    }
    return _apply_rules(pages.withColumn("members", members), rules)


_PREDICTION_RULES = {
    "bad_days": any_of(map(is_out_of_range, DAY_COUNT_COLUMNS)),
    "too_long": is_too_long("symbol"),
}


def validate_prediction_attempts(attempts: DataFrame) -> DataFrame:
    """Validate prediction writes. Keys with nulls are rejected, as they bypass conflict checks."""
    is_incomplete = any_of(format_each("{0} IS NULL", (*PREDICTION_KEY, "value")))
    return _apply_rules(attempts, {"incomplete": is_incomplete} | _PREDICTION_RULES)


def validate_stored_companies(companies: DataFrame) -> DataFrame:
    """Validate companies that are imported unchanged."""
    return _apply_rules(companies, {"too_long": _any_too_long()})


def validate_stored_bars(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Validate typed bars that are imported unchanged."""
    rules = {"unknown_symbol": "NOT is_listed", "negative": _value_rules()["negative"]}
    return _apply_rules(_with_listed_flag(bars, companies), rules)


def get_existing_keys(predictions: DataFrame) -> DataFrame:
    """Return each distinct prediction key with its lowest ``prediction_id`` as ``existing_id``."""
    existing_id = F.min("prediction_id").alias("existing_id")
    return hint_sort_merge_join(predictions.groupBy(*PREDICTION_KEY).agg(existing_id))


def validate_stored_predictions(predictions: DataFrame) -> DataFrame:
    """Validate imported predictions, rejecting all but the lowest ID per fully non-null key."""
    joined = lookup(
        predictions, get_existing_keys(predictions), PREDICTION_KEY, "prediction_id"
    )
    return _apply_rules(
        joined, _PREDICTION_RULES | {"repeated_key": "prediction_id > existing_id"}
    )
